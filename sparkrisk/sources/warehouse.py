"""Queries against the data warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Warehouse(Protocol):
    """Interface for sources that run a SQL query and return a DataFrame."""

    def query(self, spark: SparkSession, sql: str) -> DataFrame: ...


@dataclass(frozen=True)
class JdbcWarehouse:
    """A JDBC source read in parallel over ``partitions`` connections.

    Each connection reads a range of ``partition_column``. The bounds only determine the partition ranges and
    don't filter rows. ``settings`` holds additional JDBC options, such as the user and password.
    """

    url: str
    partition_column: str
    lower_bound: str
    upper_bound: str
    partitions: int
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, sql: str) -> dict[str, str]:
        # Use a subquery because Spark's ``query`` option can't be combined with ``partitionColumn``.
        return {
            "fetchsize": "10000",
            **self.settings,
            "url": self.url,
            "dbtable": f"({sql}) source_rows",
            "partitionColumn": self.partition_column,
            "lowerBound": str(self.lower_bound),
            "upperBound": str(self.upper_bound),
            "numPartitions": str(self.partitions),
        }

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self.options(sql)).load()


@dataclass(frozen=True)
class SparkWarehouse:
    """Queries the session catalog and DataFrames referenced by placeholder, as in ``SELECT * FROM {orders}``."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.sql(sql, **self.tables)
