"""Statistical tests for drift, and a registry for custom tests.

Tests don't operate on raw rows. Each is defined in SQL over one column's distribution, a table with one row per
distinct ``value``:

- ``in_reference``, ``in_current``: the value's frequency in each sample
- ``reference_through``, ``current_through``: each sample's cumulative count, up to and including the value
- ``previous_value``: the next smaller value in either sample; null for the smallest
- ``n_reference``, ``n_current``, ``reference_mean``: constant across rows

Tests are only applied when both samples are non-empty, so dividing by the sample sizes is safe.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from sparkrisk.functions.distributions import (
    ANDERSON_CRITICAL_VALUES,
    anderson_p_value,
    anderson_variance,
    chi_square_p_value,
    kolmogorov_p_value,
)

NUMERIC, CATEGORICAL = "numeric", "categorical"


@dataclass(frozen=True)
class DriftTest:
    """A drift test defined in three SQL steps.

    ``aggregates`` maps names to aggregate function calls over the distribution. ``statistic`` combines them, and may
    also use ``n_reference``, ``n_current`` and ``n_values``. ``score`` may use all of these and ``statistic``.

    A column has drifted when its score is a p-value below the threshold, or a distance at or above the threshold.
    ``highest_score`` is the upper bound on the score.
    """

    name: str
    kinds: tuple[str, ...]
    aggregates: Mapping[str, str]
    statistic: str
    score: str
    is_p_value: bool
    threshold: float
    highest_score: float = float("inf")


# The maximum difference between the empirical CDFs, scaled to the limiting Kolmogorov distribution.
SCALED_KS_STATISTIC = (
    "(statistic * sqrt(double(n_reference) * n_current / (n_reference + n_current)))"
)

_CDF_DIFFERENCE = "abs(reference_through / n_reference - current_through / n_current)"
_P = "(in_reference / n_reference)"
_Q = "(in_current / n_current)"

KOLMOGOROV_SMIRNOV = DriftTest(
    name="ks",
    kinds=(NUMERIC,),
    aggregates={"largest_gap": f"max({_CDF_DIFFERENCE})"},
    statistic="largest_gap",
    score=kolmogorov_p_value(SCALED_KS_STATISTIC),
    is_p_value=True,
    threshold=0.05,
)

# The area between the empirical CDFs. The score normalizes it by the reference standard deviation.
WASSERSTEIN = DriftTest(
    name="wasserstein",
    kinds=(NUMERIC,),
    aggregates={
        "area": """sum((value - previous_value) * abs(
            (reference_through - in_reference) / n_reference - (current_through - in_current) / n_current
        ))""",
        "reference_variance": f"sum({_P} * pow(value - reference_mean, 2))",
    },
    statistic="coalesce(area, 0D)",
    score="statistic / greatest(0.001D, sqrt(reference_variance))",
    is_p_value=False,
    threshold=0.1,
)

# Pearson's test of independence between sample and category, without continuity correction.
CHI_SQUARE = DriftTest(
    name="chisquare",
    kinds=(NUMERIC, CATEGORICAL),
    aggregates={
        "squared_gaps": f"sum(pow({_P} - {_Q}, 2) / (in_reference + in_current))"
    },
    statistic="squared_gaps * n_reference * n_current",
    score=chi_square_p_value("statistic", "(n_values - 1)"),
    is_p_value=True,
    threshold=0.05,
)

JENSEN_SHANNON = DriftTest(
    name="jensenshannon",
    kinds=(NUMERIC, CATEGORICAL),
    aggregates={
        "reference_divergence": f"sum(if(in_reference > 0, {_P} * ln(2 * {_P} / ({_P} + {_Q})), 0D))",
        "current_divergence": f"sum(if(in_current > 0, {_Q} * ln(2 * {_Q} / ({_P} + {_Q})), 0D))",
    },
    statistic="sqrt(greatest(0D, (reference_divergence + current_divergence) / 2))",
    score="statistic",
    is_p_value=False,
    threshold=0.1,
)


def anderson_darling() -> DriftTest:
    """Build the standardized two-sample Anderson-Darling midrank test (Scholz and Stephens, equation 7).

    It isn't registered by default; call ``register`` to use it by name. It is undefined for fewer than four
    observations or a single distinct value.
    """
    n_ties = "double(in_reference + in_current)"
    n_below = f"(reference_through + current_through - {n_ties})"
    n_above = "double(n_reference + n_current - reference_through - current_through)"
    cdf_diff = "((reference_through - in_reference / 2) / n_reference - (current_through - in_current / 2) / n_current)"
    n_total = "(n_reference + n_current)"
    raw_statistic = (
        f"weighted_gaps * n_reference * n_current * ({n_total} - 1) / {n_total}"
    )
    standardized = (
        f"({raw_statistic} - 1) / sqrt({anderson_variance('n_reference', 'n_current')})"
    )
    # The paper's B * (N - B) - N * l / 4, expanded to avoid catastrophic cancellation.
    denominator = f"{n_below} * {n_above} + {n_ties} * ({n_below} + {n_above}) / 4"
    return DriftTest(
        name="anderson",
        kinds=(NUMERIC,),
        aggregates={
            "weighted_gaps": f"sum(try_divide({n_ties} * pow({cdf_diff}, 2), {denominator}))"
        },
        statistic=f"if({n_total} >= 4 AND n_values > 1, {standardized}, NULL)",
        score=anderson_p_value("statistic"),
        is_p_value=True,
        threshold=0.05,
        highest_score=max(ANDERSON_CRITICAL_VALUES),
    )


_REGISTRY = {
    test.name: test
    for test in (KOLMOGOROV_SMIRNOV, WASSERSTEIN, CHI_SQUARE, JENSEN_SHANNON)
}


def register(test: DriftTest) -> str:
    """Register a test and return its name. Raise ``ValueError`` if a different test already has that name."""
    if _REGISTRY.setdefault(test.name, test) != test:
        raise ValueError(f"Another drift test is already registered as {test.name!r}")
    return test.name


def get_registered_test(name: str, kind: str) -> DriftTest:
    """Look up a test by name and validate that it supports the given column kind."""
    if name not in _REGISTRY:
        raise ValueError(f"Unknown drift test {name!r}; known are {sorted(_REGISTRY)}")
    if kind not in _REGISTRY[name].kinds:
        raise ValueError(f"The drift test {name!r} doesn't apply to {kind} columns")
    return _REGISTRY[name]
