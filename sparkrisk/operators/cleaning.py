"""Parsing, validation, deduplication and repair of raw transaction data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkrisk.functions.fields import is_well_formed_record, parse_text
from sparkrisk.functions.numeric import day_number
from sparkrisk.operators.rows import with_columns_no_pushdown, deduplicate_by_max
from sparkrisk.schemas import TRANSACTION_FIELDS

UNKNOWN_TERMINAL = 0

IS_USABLE = "customer_id > 0 AND tx_amount > 0 AND tx_amount < double('inf')"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Keep the rows whose ``line_text`` is neither blank nor a ``#`` comment."""
    return lines.where("ltrim(line_text) != '' AND NOT startswith(line_text, '#')")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line and add the nine transaction fields as columns.

    Fields are comma-separated, unquoted and unpadded. An empty, missing or malformed field becomes null without
    affecting the others. Fields beyond the ninth are ignored.
    """
    split_df = filter_data_lines(lines).selectExpr(
        "*",
        f"split(line_text, ',', {len(TRANSACTION_FIELDS) + 1}) AS _fields",
        f"{is_well_formed_record('line_text', TRANSACTION_FIELDS.values())} AS _is_plain",
    )
    parsed_columns = {
        name: parse_text(f"get(_fields, {position})", sql_type, vouched="_is_plain")
        for position, (name, sql_type) in enumerate(TRANSACTION_FIELDS.items())
    }
    return with_columns_no_pushdown(split_df, parsed_columns).drop(
        "_fields", "_is_plain"
    )


def drop_incomplete(transactions: DataFrame) -> DataFrame:
    """Drop the rows with a null or NaN in any transaction field."""
    return transactions.dropna(subset=list(TRANSACTION_FIELDS))


def parse_complete_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the parsed transaction fields, keeping the lines that have all nine."""
    return drop_incomplete(parse_lines(lines)).drop("line_text")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse complete transactions and deduplicate by ``file_name`` and id. Which row is kept is nondeterministic."""
    transactions = parse_complete_lines(lines).select("file_name", *TRANSACTION_FIELDS)
    return transactions.dropDuplicates(["file_name", "transaction_id"])


def clean_lines_keep_last(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate like ``clean_lines``, but always keep the row with the highest ``line_id``."""
    return deduplicate_by_max(
        parse_complete_lines(lines), ["file_name", "transaction_id"], ["line_id"]
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return incomplete data lines with their invalid field count, first invalid field and its rejection reason."""
    null_checks = ", ".join(f"{name} IS NULL" for name in TRANSACTION_FIELDS)
    field_names = ", ".join(f"'{name}'" for name in TRANSACTION_FIELDS)
    first_invalid_text = "try_element_at(split(line_text, ','), _first)"
    return (
        parse_lines(lines)
        .selectExpr(*lines.columns, f"array({null_checks}) AS _bad")
        .where("array_contains(_bad, true)")
        .withColumn("_first", expr("int(array_position(_bad, true))"))
        .selectExpr(
            *lines.columns,
            "size(array_remove(_bad, false)) AS bad_fields",
            f"elt(_first, {field_names}) AS first_bad_field",
            f"""CASE
                WHEN {first_invalid_text} IS NULL THEN 'absent'
                WHEN {first_invalid_text} = '' THEN 'empty'
                ELSE 'malformed'
            END AS reason""",
        )
    )


def get_latest_complete_records(transactions: DataFrame) -> DataFrame:
    """Return the latest complete record per id, with that id's number of complete records as ``copies``."""
    return deduplicate_by_max(
        drop_incomplete(transactions),
        ["transaction_id"],
        ["tx_datetime"],
        copies="count(1)",
    )


def count_retained_rows(transactions: DataFrame) -> DataFrame:
    """Count total, complete and deduplicated rows per ``tx_date``, with the retained fraction as ``kept_share``."""
    is_complete = " AND ".join(
        [
            *(f"{name} IS NOT NULL" for name in TRANSACTION_FIELDS),
            "NOT isnan(tx_amount)",
        ]
    )
    return (
        transactions.selectExpr(
            "date(tx_datetime) AS tx_date",
            f"if({is_complete}, transaction_id, NULL) AS id",
        )
        .groupBy("tx_date")
        .agg(
            expr("count(1) AS n_rows"),
            expr("count(id) AS n_complete"),
            expr("count(DISTINCT id) AS n_kept"),
        )
        .selectExpr("*", "n_kept / n_rows AS kept_share")
    )


def repair(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp, and fix null terminal ids, negative customer ids and incorrect day numbers."""
    has_time_fields = "tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL"
    return transactions.where("tx_datetime IS NOT NULL").withColumns(
        {
            "terminal_id": expr(f"coalesce(terminal_id, {UNKNOWN_TERMINAL})"),
            "customer_id": expr(
                "if(customer_id < 0, try_subtract(0, customer_id), customer_id)"
            ),
            "tx_time_days": expr(
                f"if({has_time_fields}, {day_number('tx_time_seconds')}, tx_time_days)"
            ),
        }
    )


def filter_usable(transactions: DataFrame) -> DataFrame:
    """Keep the rows valid for training and evaluation: a positive customer id and a finite, positive amount."""
    return transactions.where(IS_USABLE)


def downcast_for_training(transactions: DataFrame) -> DataFrame:
    """Project to the compact training schema: 32-bit amount and label, the timestamp as a string, and its hour."""
    return transactions.selectExpr(
        "transaction_id",
        "date_format(tx_datetime, 'yyyy-MM-dd HH:mm:ss') AS tx_datetime",
        "hour(tx_datetime) AS hour_tx_datetime",
        "customer_id",
        "terminal_id",
        "float(tx_amount) AS tx_amount",
        "try_cast(tx_fraud AS int) AS tx_fraud",
    )
