"""Tests for the SQL expression builders against their reference definitions."""

import math

import numpy as np
import pytest

from sparkrisk.frames import create_local_dataframe
from sparkrisk.functions.distributions import (
    ANDERSON_CRITICAL_VALUES,
    anderson_p_value,
    anderson_variance,
    chi_square_p_value,
    kolmogorov_p_value,
    student_t_p_value,
)
from sparkrisk.functions.draws import binomial, poisson, uniform
from sparkrisk.functions.fields import (
    parse_json_object,
    parse_text,
    extract_canonical_json_values,
)
from sparkrisk.functions.numeric import day_number, double, percent
from tests.compare import ks_statistic, student_t_tail
from tests.odd_tables import (
    INVALID_AMOUNTS,
    INVALID_INTEGERS,
    INVALID_TIMESTAMPS,
    HIGHEST,
    LOWEST,
    EDGE_CASE_AMOUNTS,
    EDGE_CASE_INTEGERS,
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(sql: str, schema: str, rows: list[tuple]) -> list:
        return [
            value
            for (value,) in create_local_dataframe(spark, rows, schema)
            .selectExpr(sql)
            .collect()
        ]

    return evaluate_expression


@pytest.fixture
def draw(spark):
    def draw_samples(sql: str) -> np.ndarray:
        uniform_df = spark.range(20_000).selectExpr(f"{uniform(['id'], seed=1)} AS u")
        return uniform_df.selectExpr(sql).toArrow().column(0).to_numpy()

    return draw_samples


def test_student_t_p_value_matches_numerical_integration(evaluate):
    cases = [
        (t, dof)
        for t in (0.0, 0.01, -0.7, 1.7, 2.99382, 8.0, 60.0)
        for dof in (1, 2, 8, 33, 500, 100_000)
    ]
    actual = evaluate(student_t_p_value("t", "dof"), "t double, dof bigint", cases)
    assert actual == pytest.approx([student_t_tail(*case) for case in cases], abs=1e-8)


def test_student_t_p_value_is_null_for_null_statistic_or_zero_dof(evaluate):
    cases = [(None, 3), (1.0, 0), (math.inf, 3)]
    assert evaluate(student_t_p_value("t", "dof"), "t double, dof bigint", cases) == [
        None,
        None,
        0.0,
    ]


def test_chi_square_p_value_matches_closed_form(evaluate):
    def reference_p_value(statistic: float, dof: int) -> float:
        x = statistic / 2
        terms = (
            math.exp(a * math.log(x) - x - math.lgamma(a + 1))
            for a in np.arange(dof % 2 / 2, dof / 2)
        )
        return sum(terms) + dof % 2 * math.erfc(math.sqrt(x))

    cases = [
        (ratio * dof, dof)
        for ratio in (0.001, 0.5, 1.0, 1.2, 3.0, 40.0)
        for dof in (1, 2, 3, 10, 201)
    ]
    actual = evaluate(chi_square_p_value("x", "dof"), "x double, dof bigint", cases)
    assert actual == pytest.approx(
        [reference_p_value(*case) for case in cases], abs=1e-10
    )


def test_kolmogorov_p_value_matches_series_expansion(evaluate):
    points = [0.2, 0.6, 0.999, 1.0, 1.3581, 3.0, 50.0]
    expected = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 200))
        for x in points
    ]
    actual = evaluate(
        kolmogorov_p_value("x"), "x double", [(x,) for x in [0.0, *points]]
    )
    assert actual == pytest.approx([1.0, *expected], abs=1e-12)


def test_anderson_variance_matches_published_polynomial(evaluate):
    def reference_variance(n: int, m: int, k: int = 2) -> float:
        total, reciprocal_sum = n + m, 1 / n + 1 / m
        h = sum(1 / i for i in range(1, total))
        g = sum(
            1 / ((total - i) * j)
            for i in range(1, total - 1)
            for j in range(i + 1, total)
        )
        a = (4 * g - 6) * (k - 1) + (10 - 6 * g) * reciprocal_sum
        b = (
            (2 * g - 4) * k**2
            + 8 * h * k
            + (2 * g - 14 * h - 4) * reciprocal_sum
            - 8 * h
            + 4 * g
            - 6
        )
        c = (
            (6 * h + 2 * g - 2) * k**2
            + (4 * h - 4 * g + 6) * k
            + (2 * h - 6) * reciprocal_sum
            + 4 * h
        )
        d = (2 * h + 6) * k**2 - 4 * h * k
        return np.polyval([a, b, c, d], total) / (
            (total - 1) * (total - 2) * (total - 3)
        )

    sample_sizes = [(2, 2), (1, 9), (50, 50), (50, 51), (700, 190)]
    actual = evaluate(anderson_variance("n", "m"), "n bigint, m bigint", sample_sizes)
    assert actual == pytest.approx(
        [reference_variance(*pair) for pair in sample_sizes], rel=1e-10
    )


def test_anderson_p_value_matches_table_and_clamps_to_its_range(evaluate):
    statistics = [-3.0, *ANDERSON_CRITICAL_VALUES.values(), 40.0]
    actual = evaluate(anderson_p_value("x"), "x double", [(x,) for x in statistics])
    assert (actual[0], actual[-1]) == (0.25, 0.001)
    assert actual[1:-1] == pytest.approx(list(ANDERSON_CRITICAL_VALUES), rel=0.03)


def test_uniform_samples_are_evenly_distributed_on_unit_interval(draw):
    samples = draw("u")
    assert 0 < samples.min() and samples.max() < 1
    assert ks_statistic(samples, np.linspace(0, 1, 100_000)) < 0.015


@pytest.mark.parametrize("mean", [0.2, 7.0, 499.0, 1e6, 1e13])
def test_poisson_samples_have_expected_mean_and_variance(draw, mean):
    samples = draw(poisson(double(mean), "u"))
    assert samples.mean() == pytest.approx(mean, abs=4 * math.sqrt(mean / len(samples)))
    assert samples.var() == pytest.approx(mean, rel=0.08)


@pytest.mark.parametrize("trials", [1, 30, 10**9])
def test_binomial_samples_have_expected_mean_and_variance(draw, trials):
    samples = draw(binomial(f"{trials}L", 0.2, "u"))
    variance = trials * 0.2 * 0.8
    assert 0 <= samples.min() and samples.max() <= trials
    assert samples.mean() == pytest.approx(
        trials * 0.2, abs=4 * math.sqrt(variance / len(samples))
    )
    assert samples.var() == pytest.approx(variance, rel=0.08)


@pytest.mark.parametrize("size", [1, 2, 3, 9, 40, 3_000, 20_000])
def test_poisson_and_binomial_samples_match_exact_cdf(draw, size):
    counts, mean = np.arange(size + 30), 0.7 * size
    log_factorials = np.array([math.lgamma(count + 1) for count in counts])
    log_binom_coeffs = (
        log_factorials[size] - log_factorials[: size + 1] - log_factorials[size::-1]
    )
    log_pmfs = {
        poisson(double(mean), "u"): counts * math.log(mean) - mean - log_factorials,
        binomial(f"{size}L", 0.2, "u"): log_binom_coeffs
        + counts[: size + 1] * math.log(0.25)
        + size * math.log(0.8),
    }
    for sql, log_pmf in log_pmfs.items():
        observed = np.bincount(draw(sql), minlength=len(log_pmf))
        assert np.abs(
            np.cumsum(observed / observed.sum() - np.exp(log_pmf))
        ).max() < 1.95 / math.sqrt(observed.sum())


def test_percent_rounds_half_up(evaluate):
    cases = [
        (1, 800),
        (23, 160),
        (201, 20_000),
        (1, 3),
        (5, 5),
        (1, 0),
        (10**12, 3 * 10**12),
    ]
    actual = evaluate(percent("part", "whole"), "part bigint, whole bigint", cases)
    assert actual == [0.13, 14.38, 1.01, 33.33, 100.0, None, 33.33]


def test_day_number_floors_across_bigint_range(evaluate):
    seconds = [LOWEST, -86_401, -86_400, -1, 0, 86_399, 86_400, HIGHEST]
    assert evaluate(day_number("s"), "s bigint", [(s,) for s in seconds]) == [
        s // 86_400 for s in seconds
    ]


@pytest.mark.parametrize(
    ("sql_type", "texts"),
    [
        ("bigint", INVALID_INTEGERS),
        ("double", INVALID_AMOUNTS),
        ("timestamp", INVALID_TIMESTAMPS),
    ],
)
def test_malformed_fields_become_null(evaluate, sql_type, texts):
    assert set(
        evaluate(
            parse_text("text", sql_type), "text string", [(text,) for text in texts]
        )
    ) == {None}


@pytest.mark.parametrize(
    ("sql_type", "texts", "read"),
    [("bigint", EDGE_CASE_INTEGERS, int), ("double", EDGE_CASE_AMOUNTS, float)],
)
def test_valid_edge_case_numbers_are_parsed(evaluate, sql_type, texts, read):
    assert evaluate(
        parse_text("text", sql_type), "text string", [(text,) for text in texts]
    ) == list(map(read, texts))


def test_json_parser_accepts_only_single_complete_object(evaluate):
    # The malformed inputs are synthetic test data.
    accepted = [
        '{"a": 1}',
        ' \n{"b": {"a": 2}, "a": 1} ',
        '{"a": 5, "a": 1}',
        '{"A": 2, "a": "1"}',
    ]
    rejected = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        "null",
        "",
        None,
    ]
    actual = evaluate(
        parse_json_object("text", ["a"], "string"),
        "text string",
        [(text,) for text in accepted + rejected],
    )
    assert [row and row.a for row in actual] == ["1"] * len(accepted) + [None] * len(
        rejected
    )


def test_malformed_value_invalidates_entire_json_object(evaluate):
    # The malformed inputs are synthetic test data.
    rows = [('{"a": [1, "b": ], "c": 2}',), ('{"a": "unclosed\n, "c": 2}',)]
    assert evaluate(
        f"{parse_json_object('text', ['a', 'c'], 'variant')} IS NULL",
        "text string",
        rows,
    ) == [True, True]


def test_json_fast_path_returns_null_for_non_canonical_input(evaluate):
    # The malformed inputs are synthetic test data.
    canonical = '{"n": -7, "at": "2024-03-01T10:00:00","x":0.5}'
    edits = [
        ("-7", "07"),
        ("-7", "+7"),
        ("-7", '"7"'),
        ("0.5", ".5"),
        ("T", " "),
        ("10:", "24:"),
        ('"n"', '"N"'),
    ]
    non_canonical = [
        *(canonical.replace(*edit) for edit in edits),
        canonical + "\n",
        canonical[:-1] + ', "n": 1}',
        "-7,1,2",
        None,
    ]
    sql = extract_canonical_json_values(
        "text", {"n": "bigint", "at": "timestamp", "x": "double"}
    )
    actual = evaluate(
        sql, "text string", [(text,) for text in [canonical, *non_canonical]]
    )
    assert actual == [
        ["-7", "2024-03-01 10:00:00", "0.5"],
        *[None] * len(non_canonical),
    ]
