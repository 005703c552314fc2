"""Jobs that clean daily files from the landing folder and merge them into a single table."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparkrisk.frames import create_local_dataframe
from sparkrisk.operators.cleaning import (
    clean_lines,
    parse_complete_lines,
    filter_data_lines,
)
from sparkrisk.sources.day_files import LandingFolder, OutputFolder
from sparkrisk.sources.keyed_table import KeyedTable

_log = logging.getLogger(__name__)


def clean_files(
    landing: LandingFolder,
    output: OutputFolder,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Clean the given files (all by default), overwrite their outputs and return the written rows."""
    file_names = landing.names() if file_names is None else file_names
    output.write(clean_lines(landing.read(file_names)), file_names)
    _log.info("Cleaned %d day files into %s", len(file_names), output.path)
    return output.read(file_names)


def clean_new_files(
    landing: LandingFolder, output: OutputFolder, inventory: DataFrame | None = None
) -> DataFrame:
    """Clean files that have no output yet, and return each file's status and row counts before and after cleaning.

    A file is also skipped if an ``object_key`` in the bucket's ``inventory`` has the same name up to the first dot.
    The next run completes an interrupted one, leaving existing outputs unchanged.
    """
    file_names = landing.names()
    new_files = output.lacking(file_names)
    if inventory is not None:
        inventory_stems = inventory.selectExpr(
            "substring_index(object_key, '.', 1) AS stem"
        ).distinct()
        candidates = _create_file_names_df(landing.spark, new_files).selectExpr(
            "*", "substring_index(file_name, '.', 1) AS stem"
        )
        new_files = [
            row.file_name
            for row in candidates.join(inventory_stems, "stem", "left_anti").collect()
        ]

    cleaned = clean_files(landing, output, new_files)
    # Skipped files only have a null placeholder row, so their sums stay null.
    row_counts = (
        _create_file_names_df(landing.spark, file_names)
        .selectExpr("file_name", "int(NULL) AS read", "int(NULL) AS written")
        .union(
            _create_file_names_df(landing.spark, new_files).selectExpr(
                "file_name", "0", "0"
            )
        )
        .union(
            filter_data_lines(landing.read(new_files)).selectExpr("file_name", "1", "0")
        )
        .union(cleaned.selectExpr("file_name", "0", "1"))
    )
    return row_counts.groupBy("file_name").agg(
        expr("if(count(read) > 0, 'cleaned', 'skipped') AS status"),
        expr("sum(read) AS rows_before"),
        expr("sum(written) AS rows_after"),
    )


def get_transaction_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table of ``merge_lines``: one row per transaction, with its source file and line."""
    return KeyedTable(spark, folder, ["transaction_id"])


def merge_lines(lines: DataFrame, table: KeyedTable) -> None:
    """Upsert a batch of raw lines into the table returned by ``get_transaction_table``.

    Duplicates resolve to the last line of the file whose name sorts last. The table stores each row's source, so
    loads are idempotent and can arrive in any order.
    """
    table.upsert(parse_complete_lines(lines), precedence=["file_name", "line_id"])


def _create_file_names_df(
    spark: SparkSession, file_names: Collection[str]
) -> DataFrame:
    return create_local_dataframe(
        spark, [(name,) for name in file_names], "file_name string"
    )
