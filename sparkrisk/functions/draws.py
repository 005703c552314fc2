"""Deterministic, hash-based random sampling.

``rand()`` depends on partitioning and row order, so a retried task may produce different values. These functions
hash a key and a seed instead, so results are reproducible across clusters, row orders and retries.

Counts are sampled from their exact distribution at any scale, and the cost doesn't depend on the mean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from sparkrisk.functions.numeric import double

# Each attempt is accepted with probability at least 0.23, so the probability that all of them fail is below 1e-22.
# Spark can't exit a loop early, so the first few attempts run in a separate loop.
_ATTEMPT_RANGES = ((1, 5), (6, 200))


def uniform(keys: Sequence[str], seed: int) -> str:
    """Sample uniformly from the open interval (0, 1). Equal keys, including nulls, produce equal values."""
    return f"((shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 12) + 0.5D) / {2**52}D)"


def is_poisson_zero(mean: str, u: str) -> str:
    """Check whether ``poisson`` would return 0, without the cost of computing the full sample."""
    return f"({u} <= exp(-{mean}))"


def poisson(mean: str, u: str) -> str:
    """Sample a Poisson count, determined by the ``uniform`` sample ``u``.

    Counts the arrivals of a unit-rate Poisson process in an interval of length ``mean``. The first two arrivals are
    simulated individually, which covers most bootstrap samples; the remaining count is drawn by rejection sampling.
    """
    remaining_time = f"({mean} + ln({u} * {uniform([u], seed=0)}))"
    log_ratio = (
        f"(k - floor(rest)) * ln(rest) - {_log_factorial_ratio('k', 'floor(rest)')}"
    )
    return f"""CASE
        WHEN {is_poisson_zero(mean, u)} THEN 0L
        WHEN {remaining_time} <= 0 THEN 1L
        ELSE 2 + transform(array({remaining_time}), rest -> {_rejection_sample('rest', 'rest', log_ratio, u)})[0]
    END"""


def binomial(trials: str, probability: float, u: str) -> str:
    """Sample a binomial count for ``trials`` >= 1. The ``uniform`` sample ``u`` decides trial 1 and seeds the rest."""
    if probability in (0, 1):
        return f"bigint({trials} * {int(probability)})"
    p = double(probability)
    remaining_trials = f"({trials} - 1)"
    mode = f"floor({trials} * {p})"
    log_ratio = f"""if(k <= {remaining_trials}, (k - {mode}) * {double(math.log(probability / (1 - probability)))}
        - {_log_factorial_ratio('k', mode)} - {_log_factorial_ratio(f'{remaining_trials} - k', f'{remaining_trials} - {mode}')}, NULL)"""
    sample = _rejection_sample(
        f"{remaining_trials} * {p}",
        f"{remaining_trials} * {p} * (1 - {p})",
        log_ratio,
        u,
    )
    return f"(bigint({u} < {p}) + if({remaining_trials} > 0, {sample}, 0))"


def _rejection_sample(mean: str, variance: str, log_ratio: str, u: str) -> str:
    """Sample a count using the ratio-of-uniforms method, with the bounding box from Stadlober (1990).

    ``log_ratio`` is a SQL expression for ``ln(P(k) / P(mode))``, where ``k`` is the proposed count.
    """
    half_width = f"(sqrt({double(2 / math.e)} * ({variance} + 0.5D)) + {double(1.5 - math.sqrt(3 / math.e))})"
    u1, u2 = (uniform([u, "attempt"], seed) for seed in (1, 2))
    proposal = f"floor({mean} + 0.5D + {half_width} * (2 * {u2} - 1) / {u1})"
    accepted_sample = f"transform(array({proposal}), k -> if(k >= 0 AND 2 * ln({u1}) <= {log_ratio}, k, NULL))[0]"
    attempt_ranges = ", ".join(
        f"sequence({first}, {last})" for first, last in _ATTEMPT_RANGES
    )
    first_accepted = f"aggregate(attempts, bigint(NULL), (found, attempt) -> coalesce(found, {accepted_sample}))"
    return f"aggregate(array({attempt_ranges}), bigint(NULL), (earlier, attempts) -> coalesce(earlier, {first_accepted}))"


def _log_factorial_ratio(a: str, b: str) -> str:
    """Compute ``ln(a! / b!)`` in a form that avoids catastrophic cancellation when both counts are large."""
    x, y = f"({a} + 1D)", f"({b} + 1D)"
    leading_terms = (
        f"({x} - 0.5D) * log1p(({x} - {y}) / {y}) + ({x} - {y}) * (ln({y}) - 1)"
    )
    return f"({leading_terms} + {_stirling_error(x)} - {_stirling_error(y)})"


def _stirling_error(x: str) -> str:
    """Compute the error of Stirling's approximation to ``ln((x - 1)!)``, to within 1e-9 for integer ``x`` >= 1."""
    approximation = (
        f"({x} - 0.5D) * ln({x}) - {x} + {double(math.log(2 * math.pi) / 2)}"
    )
    return f"if({x} <= 20, ln(factorial(int({x}) - 1)) - ({approximation}), (1 - 1 / (30 * {x} * {x})) / (12 * {x}))"
