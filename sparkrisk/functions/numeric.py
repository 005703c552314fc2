"""SQL expression builders for numeric operations that behave consistently on all inputs, including extreme values."""

from collections.abc import Iterable

SECONDS_PER_DAY = 86_400


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a Python number as an exact DOUBLE literal; a bare ``0.1`` would be parsed as a DECIMAL."""
    return f"double('{float(value)!r}')"


def integers(values: Iterable[int]) -> str:
    """Format Python integers as a BIGINT array literal, which may be empty."""
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is true unless the value is NaN or infinite. Null input yields null."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for ``100 * numerator / denominator`` on counts, rounded half up to two decimals.

    Rounding uses integer arithmetic, because floating-point error can put a value just below an exact half.
    """
    return f"((20000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0) / 100D)"


def day_number(seconds: str) -> str:
    """Return SQL for ``floor(seconds / 86400)``, exact over the full 64-bit range."""
    return f"({seconds} div {SECONDS_PER_DAY} - if({seconds} % {SECONDS_PER_DAY} < 0, 1, 0))"


def logistic(margin: str) -> str:
    """Return SQL that converts a log-odds margin to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return SQL for the zero-based bin of a value in ``[low, high]``, preserving nulls. The last bin includes ``high``."""
    bin_index = f"floor({n_bins}D * ({value} - {low}) / ({high} - {low}))"
    return f"int(CASE WHEN {value} = {low} THEN 0 WHEN {value} > {low} THEN least({n_bins - 1}, {bin_index}) END)"
