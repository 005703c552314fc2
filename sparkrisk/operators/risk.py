"""Terminal risk: the percentage of each terminal's transactions that are fraudulent.

``cnt_frauds`` and ``percent_fraud_on_terminal`` are null, not 0, for a terminal without fraud. Calculations use the
percentage as a double rounded to two decimals; ``cast_percent_to_float`` casts it to a 32-bit float for reporting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, hour, to_date

from sparkrisk.functions.numeric import percent
from sparkrisk.operators.joins import Lookup, lookup_join

FRAUD_PERCENT_COLUMN = "percent_fraud_on_terminal"

# Input features of the fraud classifier, in coefficient order.
FEATURES = ("terminal_id", "hour_tx_datetime", "tx_amount", FRAUD_PERCENT_COLUMN)
FEATURE_SHORT_NAMES = dict(zip(FEATURES, ("terminal", "hour", "amount", "percent")))


def count_frauds(
    transactions: DataFrame, keys: Sequence[str] = ("terminal_id",), **aggregates: str
) -> DataFrame:
    """Compute ``cnt_transactions``, ``cnt_frauds`` and extra SQL aggregates per key. Counts are additive across loads."""
    agg_exprs = {
        "cnt_transactions": "count(1)",
        "cnt_frauds": "count_if(tx_fraud = 1)",
        **aggregates,
    }
    return transactions.groupBy(*keys).agg(
        *(expr(sql).alias(name) for name, sql in agg_exprs.items())
    )


def risk_from_counts(counts: DataFrame) -> DataFrame:
    """Add the fraud percentage. A null ``terminal_id`` keeps its transaction count but gets null fraud metrics."""
    fraud_count = expr(
        "if(terminal_id IS NOT NULL AND cnt_frauds > 0, cnt_frauds, NULL)"
    )
    fraud_percent = expr(percent("cnt_frauds", "cnt_transactions"))
    return counts.withColumn("cnt_frauds", fraud_count).withColumn(
        FRAUD_PERCENT_COLUMN, fraud_percent
    )


def risk_by_terminal(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, fraud count and fraud percentage for each terminal."""
    return risk_from_counts(count_frauds(transactions))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Build a risk table by summing partial counts per terminal, such as stored counts and those of a new load."""
    totals = counts.groupBy("terminal_id").agg(
        expr("sum(cnt_transactions) AS cnt_transactions"),
        expr("sum(cnt_frauds) AS cnt_frauds"),
    )
    return risk_from_counts(totals)


def build_risk_lookup(risk: DataFrame) -> Lookup:
    """Build a join lookup from a risk table, using its transaction counts to detect hot keys."""
    return Lookup.of(risk, ["terminal_id"], traffic="cnt_transactions")


def attach_risk(transactions: DataFrame) -> DataFrame:
    """Join each transaction to its terminal's counts and fraud percentage, computed from the same input."""
    return build_risk_lookup(risk_by_terminal(transactions)).join_to(transactions)


def with_hour(transactions: DataFrame) -> DataFrame:
    """Add the hour of day, 0 to 23."""
    return transactions.withColumn("hour_tx_datetime", hour("tx_datetime"))


def with_in_sample_features(
    transactions: DataFrame, risk: Lookup | None = None
) -> DataFrame:
    """Add in-sample model features, reusing a precomputed ``risk`` lookup if given.

    Rows with a null timestamp or fraud percentage are dropped, including all rows of terminals without fraud.
    """
    enriched = attach_risk(transactions) if risk is None else risk.join_to(transactions)
    return with_hour(enriched).where(
        f"{FRAUD_PERCENT_COLUMN} IS NOT NULL AND tx_datetime IS NOT NULL"
    )


def with_lookup_features(transactions: DataFrame, risk: Lookup) -> DataFrame:
    """Add model features from a separately built risk table. The percentage defaults to 0 if no fraud is known."""
    return with_hour(risk.join_to(transactions)).fillna({FRAUD_PERCENT_COLUMN: 0.0})


def attach_prior_risk(transactions: DataFrame) -> DataFrame:
    """Add ``prior_transactions``, ``prior_frauds`` and ``prior_percent`` from the terminal's earlier days.

    The window runs over daily aggregates, so partition size is bounded by the number of days regardless of the
    terminal's transaction volume.
    """
    join_keys = ["terminal_id", "_day"]
    dated = transactions.withColumn("_day", to_date("tx_datetime"))
    prior_window = (
        Window.partitionBy("terminal_id")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = count_frauds(dated, join_keys).select(
        *join_keys,
        col("cnt_transactions").alias("_traffic"),
        expr("sum(if(_day IS NULL, 0, cnt_transactions))")
        .over(prior_window)
        .alias("prior_transactions"),
        expr("sum(if(_day IS NULL, 0, cnt_frauds))")
        .over(prior_window)
        .alias("prior_frauds"),
    )
    return (
        lookup_join(dated, history, join_keys, traffic="_traffic")
        .drop("_day", "_traffic")
        .fillna({"prior_transactions": 0, "prior_frauds": 0})
        .withColumn(
            "prior_percent",
            expr(percent("nullif(prior_frauds, 0)", "prior_transactions")),
        )
    )


def cast_percent_to_float(
    df: DataFrame, column: str = FRAUD_PERCENT_COLUMN
) -> DataFrame:
    """Cast a percentage column to a 32-bit float for reporting."""
    return df.withColumn(column, col(column).cast("float"))
