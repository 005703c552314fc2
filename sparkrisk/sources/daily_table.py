"""Transactions stored as a date-partitioned Parquet table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, to_date

from sparkrisk.files import overwrite_parquet
from sparkrisk.frames import collect_aggregates
from sparkrisk.schemas import TRANSACTION_FIELDS, to_ddl
from sparkrisk.scratch import store
from sparkrisk.session import configure


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``tx_date``, the date of ``tx_datetime``. Null timestamps get their own partition."""

    spark: SparkSession
    path: str

    def create(self, transactions: DataFrame) -> None:
        """Create the table, failing if it already exists."""
        self._writer(transactions).parquet(self.path)

    def read(self) -> DataFrame:
        df = (
            configure(self.spark)
            .read.schema(f"{to_ddl(TRANSACTION_FIELDS)}, tx_date date")
            .parquet(self.path)
        )
        return df.select("tx_date", *TRANSACTION_FIELDS)

    def read_day(self, day: date) -> DataFrame:
        """Read one day's transactions, using partition pruning to skip all other days."""
        return self.read().where(col("tx_date") == day)

    def replace_day(self, day: date, transactions: DataFrame) -> None:
        """Overwrite the day's partition with ``transactions``, which may be derived from that same partition."""
        staged_df = store(transactions)
        counts = collect_aggregates(
            staged_df,
            n_rows="count(1)",
            strays=f"count_if(NOT date(tx_datetime) <=> DATE '{day.isoformat()}')",
        )
        if counts["strays"]:
            raise ValueError(f"{counts['strays']} of the rows aren't from {day}")
        if counts["n_rows"]:
            self._writer(staged_df).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        else:
            # Dynamic partition overwrite is a no-op for empty input, so overwrite the partition directly.
            overwrite_parquet(
                staged_df.select(*TRANSACTION_FIELDS),
                f"{self.path}/tx_date={day.isoformat()}",
            )

    @staticmethod
    def _writer(transactions: DataFrame) -> DataFrameWriter:
        dated_df = transactions.select(
            *TRANSACTION_FIELDS, to_date("tx_datetime").alias("tx_date")
        )
        # Rebalance to avoid small files while still splitting skewed dates across tasks.
        return dated_df.hint("rebalance", "tx_date").write.partitionBy("tx_date")
