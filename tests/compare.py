"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

from __future__ import annotations

import io
import math
import os
import re
from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkrisk.schemas import SCHEMAS, to_ddl
from sparkrisk.sources.tables import table_path


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(str(data_dir), name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    # Sort by float columns last and at reduced precision, so rounding errors don't misalign the rows.
    column_order = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same column names and rows, ignoring row order."""
    assert list(actual.schema.names) == list(expected.schema.names)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def format_schema(df: DataFrame) -> str:
    """Return the schema as a DDL string."""
    return to_ddl(dict(df.dtypes))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_scalable(plans: Sequence[str]) -> None:
    """Assert that no plan contains a Cartesian product, nested loop join, Python UDF or unpartitioned window."""
    assert plans
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
        ), plan
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        )


def count_scans(plans: Sequence[str], table: str) -> int:
    """Count the file scans of the given input table across all plans."""
    return len(re.findall(rf"FileScan .*/{table}\.parquet", "\n".join(plans)))


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in df.selectExpr("spark_partition_id()").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def pairwise_auc(fraud_scores: Sequence[float], legit_scores: Sequence[float]) -> float:
    """Compute AUC as the fraction of correctly ranked (fraud, legitimate) pairs, counting ties as half."""
    return float(
        (
            np.sign(
                np.subtract.outer(np.asarray(fraud_scores), np.asarray(legit_scores))
            ).mean()
            + 1
        )
        / 2
    )


def ks_statistic(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    """Compute the Kolmogorov-Smirnov statistic: the maximum distance between two empirical CDFs."""
    values = np.union1d(sample_a, sample_b)
    cdfs = [
        np.searchsorted(np.sort(sample), values, side="right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())


def student_t_tail(t: float, dof: int) -> float:
    """Compute the two-sided p-value by integrating the density after substituting ``t = sqrt(dof) * tan(angle)``."""
    angles = np.linspace(0, math.atan(abs(t) / math.sqrt(dof)), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(1 - 2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def pooled_t_test(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    """Return the two-sided p-value of a pooled-variance t-test for a difference in means."""
    n, m = len(sample_a), len(sample_b)
    variance = (n * np.var(sample_a) + m * np.var(sample_b)) / (n + m - 2)
    return student_t_tail(
        (np.mean(sample_a) - np.mean(sample_b)) / math.sqrt(variance * (1 / n + 1 / m)),
        n + m - 2,
    )


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (value is not None,)
    return 2, float(f"{value:.9g}") if isinstance(value, float) else value


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
