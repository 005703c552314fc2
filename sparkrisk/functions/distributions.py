"""Tail probabilities for the statistical tests.

Series and continued fractions are numbered as in Abramowitz and Stegun, Handbook of Mathematical Functions.
The formulas repeat their arguments many times, so pass column names rather than long expressions.
"""

import numpy as np

from sparkrisk.functions.numeric import double

# Significance levels and critical values of the standardized two-sample Anderson-Darling statistic
# (Scholz and Stephens, K-Sample Anderson-Darling Tests, 1987).
ANDERSON_CRITICAL_VALUES = {
    0.25: 0.325,
    0.1: 1.226,
    0.05: 1.961,
    0.025: 2.718,
    0.01: 3.752,
    0.005: 4.592,
    0.001: 6.546,
}

# Offset that shifts gamma function arguments into the range where the asymptotic series are accurate.
_SHIFT = 16
_EXACT_HARMONIC_TERMS = 100


def _series_sum(first: int, last: int | str, term: str) -> str:
    return f"aggregate(sequence({first}, {last}), 0D, (total, k) -> total + {term})"


def _log_gamma(z: str) -> str:
    """Approximate the log-gamma function using Stirling's series (6.1.41)."""
    w = f"({z} + {_SHIFT}D)"
    series = f"1 / (12 * {w}) - 1 / (360 * pow({w}, 3)) + 1 / (1260 * pow({w}, 5)) - 1 / (1680 * pow({w}, 7))"
    shifted_log_gamma = f"({w} - 0.5D) * ln({w}) - {w} + ln(2 * pi()) / 2 + {series}"
    return f"({shifted_log_gamma} - {_series_sum(0, _SHIFT - 1, f'ln({z} + k)')})"


def _log_beta_with_half(a: str) -> str:
    """Compute ``ln B(a, 1/2)`` by direct expansion to avoid cancellation between two large log-gamma values."""
    w = f"({a} + {_SHIFT}D)"
    series = f"1 / (8 * {w}) - 1 / (192 * pow({w}, 3)) + 1 / (640 * pow({w}, 5)) - 17 / (14336 * pow({w}, 7))"
    return f"(ln(pi() / {w}) / 2 + {series} + {_series_sum(0, _SHIFT - 1, f'log1p(0.5D / ({a} + k))')})"


def _beta_continued_fraction(x: str, a: str, b: str, depth: str) -> str:
    """Evaluate the denominator of the incomplete beta continued fraction (26.5.8) by backward recurrence."""
    odd_term = (
        f"({a} + m) * ({a} + {b} + m) * {x} / (({a} + 2 * m) * ({a} + 2 * m + 1))"
    )
    even_term = (
        f"(m + 1) * ({b} - m - 1) * {x} / (({a} + 2 * m + 1) * ({a} + 2 * m + 2))"
    )
    return f"({a} * aggregate(sequence({depth}, 0), 1D, (rest, m) -> 1 - {odd_term} / (1 + {even_term} / rest)))"


def student_t_p_value(t: str, dof: str) -> str:
    """Compute the two-sided p-value of a t statistic using the incomplete beta function (26.7.1)."""
    a = f"({dof} / 2D)"
    ratio = f"({t} * {t} / {dof})"
    x = f"(1 / (1 + {ratio}))"
    one_minus_x = f"({ratio} / (1 + {ratio}))"
    depth = f"int(least(12 + {dof}, 80))"
    prefactor = (
        f"exp(-{a} * log1p({ratio}) - {_log_beta_with_half(a)}) * sqrt({one_minus_x})"
    )
    return f"""CASE
        WHEN {t} IS NULL OR {dof} < 1 THEN NULL
        WHEN {x} = 0 THEN 0D
        WHEN {x} < ({a} + 1) / ({a} + 2.5D) THEN {prefactor} / {_beta_continued_fraction(x, a, '0.5D', depth)}
        ELSE 1 - {prefactor} / {_beta_continued_fraction(one_minus_x, '0.5D', a, depth)}
    END"""


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Compute the chi-square upper tail, using series 6.5.29 below ``dof + 2``, otherwise continued fraction 6.5.31."""
    a, x = f"({dof} / 2D)", f"({statistic} / 2D)"
    depth = f"int(100 + 8 * sqrt({dof}))"
    prefactor = f"exp({a} * ln({x}) - {x} - {_log_gamma(a)})"
    series = (
        f"aggregate(sequence({depth}, 1), 1D, (rest, m) -> 1 + rest * {x} / ({a} + m))"
    )
    fraction = f"aggregate(sequence({depth}, 1), {x}, (rest, m) -> {x} + 2 * m - 1 - {a} + m * ({a} - m) / rest)"
    return f"""CASE
        WHEN {statistic} IS NULL THEN NULL
        WHEN {statistic} <= 0 OR {dof} < 1 THEN 1D
        WHEN {x} < {a} + 1 THEN 1 - {prefactor} * {series} / {a}
        ELSE {prefactor} / {fraction}
    END"""


def kolmogorov_p_value(x: str) -> str:
    """Compute the upper tail of the limiting Kolmogorov distribution, using the faster-converging theta series."""
    small_x_series = _series_sum(1, 4, f"exp(-pow((2 * k - 1) * pi() / {x}, 2) / 8)")
    large_x_series = _series_sum(1, 6, f"pow(-1, k - 1) * exp(-2 * pow(k * {x}, 2))")
    return f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} < 1 THEN 1 - sqrt(2 * pi()) / {x} * {small_x_series} ELSE 2 * {large_x_series} END"


def anderson_variance(n: str, m: str) -> str:
    """Compute the variance of the two-sample Anderson-Darling statistic for sample sizes ``n`` and ``m``.

    This is equation 4 of Scholz and Stephens for two samples. Its double sum ``g`` equals
    ``sum(1 / k^2) - 2 * h / N`` over ``k < N``, so the cost doesn't depend on the sample sizes.
    """
    total = f"double({n} + {m})"
    use_exact = f"{total} <= {_EXACT_HARMONIC_TERMS}"
    num_terms = f"int({total} - 1)"
    h_approx = f"ln({total}) + {double(np.euler_gamma)} - 1 / (2 * {total}) - 1 / (12 * pow({total}, 2))"
    inverse_square_approx = f"pi() * pi() / 6 - 1 / {total} - 1 / (2 * pow({total}, 2)) - 1 / (6 * pow({total}, 3))"
    h = f"if({use_exact}, {_series_sum(1, num_terms, '1D / k')}, {h_approx} + 1 / (120 * pow({total}, 4)))"
    inverse_square_sum = f"if({use_exact}, {_series_sum(1, num_terms, '1D / (k * k)')}, {inverse_square_approx} + 1 / (30 * pow({total}, 5)))"
    g = f"({inverse_square_sum} - 2 * h / {total})"
    inverse_size_sum = f"(1D / {n} + 1D / {m})"
    polynomial = f"""
        (4 * g - 6 + (10 - 6 * g) * {inverse_size_sum}) * pow({total}, 3)
        + (12 * g + 8 * h - 22 + (2 * g - 14 * h - 4) * {inverse_size_sum}) * pow({total}, 2)
        + (36 * h + 4 + (2 * h - 6) * {inverse_size_sum}) * {total}
        + 24"""
    variance = f"({polynomial}) / (({total} - 1) * ({total} - 2) * ({total} - 3))"
    return f"transform(array({h}), h -> transform(array({g}), g -> {variance})[0])[0]"


def anderson_p_value(statistic: str) -> str:
    """Compute the p-value of a standardized Anderson-Darling statistic.

    The log p-value is a quadratic fitted to the tabulated critical values. Outside the table's range, the p-value is
    clamped to the nearest tabulated significance level, 0.25 or 0.001.
    """
    significance_levels = list(ANDERSON_CRITICAL_VALUES)
    critical_values = list(ANDERSON_CRITICAL_VALUES.values())
    quadratic, linear, constant = map(
        double, np.polyfit(critical_values, np.log(significance_levels), 2)
    )
    return f"""CASE
        WHEN {statistic} < {double(critical_values[0])} THEN {double(significance_levels[0])}
        WHEN {statistic} > {double(critical_values[-1])} THEN {double(significance_levels[-1])}
        ELSE exp(({quadratic} * {statistic} + {linear}) * {statistic} + {constant})
    END"""
