"""Deterministic class balancing, train/test splitting and row limits for training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from sparkrisk.functions.draws import binomial, uniform
from sparkrisk.functions.numeric import double
from sparkrisk.operators.rows import coalesce_for_merge
from sparkrisk.session import shuffle_partitions

_COPIES_PER_BLOCK = 1_000


class MissingClassError(ValueError):
    """Raised when the training data lacks either fraud or non-fraud rows."""


def count_classes(transactions: DataFrame) -> DataFrame:
    """Return one row with the class counts, the fraud rate and the oversampling ``factor`` that balances the classes."""
    return transactions.selectExpr(
        "count_if(tx_fraud = 0) AS n_good",
        "count_if(tx_fraud = 1) AS n_fraud",
        "count(1) AS n_all",
    ).selectExpr(
        "n_good",
        "n_fraud",
        "n_all - n_good - n_fraud AS n_other",
        "try_divide(n_fraud, n_good + n_fraud) AS fraud_share",
        "if(n_fraud > 0, greatest(1, n_good div n_fraud), NULL) AS factor",
    )


def compute_balancing_factor(transactions: DataFrame) -> int:
    """Return the oversampling factor that makes the fraud count roughly match the non-fraud count."""
    counts = count_classes(transactions).first()
    return balancing_factor_from_counts(counts.n_good, counts.n_fraud)


def balancing_factor_from_counts(n_good: int, n_fraud: int) -> int:
    """Return the oversampling factor from precomputed class counts. See ``compute_balancing_factor``."""
    if not n_fraud:
        raise MissingClassError(
            "Cannot balance the classes: there is no fraud row (tx_fraud = 1)"
        )
    return max(1, n_good // n_fraud)


def filter_labelled(transactions: DataFrame) -> DataFrame:
    """Keep rows labelled as non-fraud (0) or fraud (1)."""
    return transactions.where("tx_fraud IN (0, 1)")


def oversample(transactions: DataFrame, factor: int) -> DataFrame:
    """Emit non-fraud rows once and fraud rows ``factor`` times, with a 1-based ``copy_no``. Drop other labels."""
    if factor <= _COPIES_PER_BLOCK:
        copy_no_expr = (
            f"explode(if(tx_fraud = 1, sequence(1L, {factor}), array(1L))) AS copy_no"
        )
        return filter_labelled(transactions).selectExpr("*", copy_no_expr)
    # A few fraud rows will explode into half of the data, so repartition their copies in blocks to avoid skew.
    fraud_blocks = (
        transactions.where("tx_fraud = 1")
        .selectExpr(
            "*", f"explode(sequence(1L, {factor}, {_COPIES_PER_BLOCK})) AS _first"
        )
        .repartition(
            shuffle_partitions(transactions.sparkSession),
            "_first",
            *transactions.columns,
        )
    )
    copy_no_expr = f"explode(sequence(_first, least(_first + {_COPIES_PER_BLOCK - 1}, {factor}))) AS copy_no"
    non_fraud = transactions.where("tx_fraud = 0").selectExpr("*", "1L AS copy_no")
    return non_fraud.unionByName(
        fraud_blocks.selectExpr("*", copy_no_expr).drop("_first")
    )


def with_sample_weights(transactions: DataFrame, factor: int) -> DataFrame:
    """Return labelled rows with a sample weight in ``copies``: like ``oversample``, without replicating rows."""
    return filter_labelled(transactions).selectExpr(
        "*", f"if(tx_fraud = 1, {factor}L, 1L) AS copies"
    )


def assign_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``side``, 'train' or 'test'. The assignment depends only on the key and seed, so it is stable across runs."""
    return df.selectExpr(
        "*",
        f"if({uniform(keys, seed)} < {double(test_fraction)}, 'test', 'train') AS side",
    )


def split_copies(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``side`` to the output of ``with_sample_weights``, dividing each row's weight between train and test.

    Each copy is assigned independently, so a row may appear in both splits.
    """
    split_expr = (
        "stack(2, 'train', copies - _tested, 'test', _tested) AS (side, copies)"
    )
    return (
        df.selectExpr("*", f"{uniform(keys, seed)} AS _luck")
        .selectExpr("*", f"{binomial('copies', test_fraction, '_luck')} AS _tested")
        .selectExpr(*(name for name in df.columns if name != "copies"), split_expr)
        .where("copies > 0")
    )


def sort_and_limit(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by all columns, nulls last.

    A cutoff is computed from the first column alone; filtering on it lets the scan skip nearly all other rows.
    """
    first_column = df.columns[0]
    smallest_values = (
        coalesce_for_merge(df.select(first_column).dropna())
        .orderBy(first_column)
        .limit(limit)
    )
    n_found, cutoff = smallest_values.agg(
        count(first_column), F.max(first_column)
    ).first()
    candidates = df.where(col(first_column) <= cutoff) if n_found == limit else df
    return (
        coalesce_for_merge(candidates)
        .orderBy(*map(asc_nulls_last, df.columns))
        .limit(limit)
    )
