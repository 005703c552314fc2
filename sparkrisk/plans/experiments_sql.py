"""DuckDB reference queries for ``experiments``."""

_RUN_SCORE_STATS = """
SELECT run_id, experiment_id, started_at, count(*) AS n, avg(metric_value) AS mean,
    var_samp(metric_value) AS variance, count(DISTINCT metric_value) > 1 AS varies
FROM model_runs JOIN run_metrics USING (run_id)
WHERE metric_key = 'roc_auc' AND isfinite(metric_value) GROUP BY ALL
"""
_BEST_RUN_ORDER = "round(best.mean, 9) DESC, best.run_id"


def _t_tests(pairs_sql: str) -> str:
    """Build SQL for a pooled t-test on each pair of ``own`` and ``best`` runs.

    The p-value uses the finite series for integer degrees of freedom.
    """
    return f"""
    WITH statistics AS (
        SELECT *, own.n + best.n - 2 AS dof,
            ((own.n - 1) * coalesce(own.variance, 0) + (best.n - 1) * coalesce(best.variance, 0)) / dof AS pooled,
            CASE WHEN own.varies OR best.varies
                THEN (own.mean - best.mean) / sqrt(pooled * (1 / own.n + 1 / best.n)) END AS t,
            atan(abs(t) / sqrt(dof)) AS angle
        FROM ({pairs_sql})
    )
    SELECT *, 1 - dof % 2 * 2 * angle / pi() - sin(angle) / sqrt(pi()) * coalesce(list_sum([
        exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * pow(cos(angle), k) FOR k IN range(dof % 2, dof - 1, 2)
    ]), 0) AS p
    FROM statistics
    """


def _first_param(key: str) -> str:
    return f"[entry.param_value FOR entry IN params IF entry.param_key = '{key}'][1] AS {key}"


def _latest_metric(key: str) -> str:
    return f"""(
        SELECT metric_value FROM run_metrics m WHERE m.run_id = r.run_id AND metric_key = '{key}'
            AND isfinite(metric_value) ORDER BY metric_step DESC, logged_at DESC, metric_value DESC LIMIT 1
    ) AS {key}"""


RUN_OVERVIEW = f"""
SELECT run_id, experiment_id, run_status, {_first_param("reg_param")}, {_first_param("elastic_net")},
    {_latest_metric("train_accuracy")}, {_latest_metric("train_roc_auc")},
    (SELECT count(*) FROM run_metrics m WHERE m.run_id = r.run_id) AS n_metrics
FROM model_runs r
"""

METRIC_HISTORY = """
SELECT run_id, metric_key,
    row_number() OVER (PARTITION BY run_id, metric_key ORDER BY metric_step, logged_at, metric_value) AS position,
    metric_value, metric_step, logged_at
FROM run_metrics
"""

BEST_RUNS = f"""
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_runs, run_id,
    n AS n_scores, mean AS auc_mean, round(sqrt(variance), 9) AS auc_std
FROM ({_RUN_SCORE_STATS}) best QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY {_BEST_RUN_ORDER}) = 1
"""

_RUNS_WITH_BEST = f"""
SELECT own, best FROM ({_RUN_SCORE_STATS}) own JOIN ({_RUN_SCORE_STATS}) best ON own.experiment_id = best.experiment_id
QUALIFY row_number() OVER (PARTITION BY own.run_id ORDER BY {_BEST_RUN_ORDER}) = 1 AND own.run_id != best.run_id
"""

T_TESTS_AGAINST_BEST = f"""
SELECT own.run_id AS run_id, own.experiment_id AS experiment_id, best.run_id AS best_run_id, dof,
    round(t, 6) AS t_statistic, round(p, 6) AS p_value, coalesce(p < 0.05, false) AS significant
FROM ({_t_tests(_RUNS_WITH_BEST)})
"""

_RUNS_WITH_PRIOR_BEST = f"""
SELECT own, best FROM ({_RUN_SCORE_STATS}) own LEFT JOIN ({_RUN_SCORE_STATS}) best
    ON own.experiment_id = best.experiment_id AND (best.started_at, best.run_id) < (own.started_at, own.run_id)
QUALIFY row_number() OVER (PARTITION BY own.run_id ORDER BY {_BEST_RUN_ORDER}) = 1
"""

PROMOTION_DECISIONS = f"""
SELECT own.run_id AS run_id, own.experiment_id AS experiment_id, own.mean AS auc_mean, best.run_id AS best_run_id,
    round(p, 6) AS p_value, coalesce(p < 0.05, false) AS significant,
    best.run_id IS NULL OR (significant AND own.mean > best.mean) AS promoted
FROM ({_t_tests(_RUNS_WITH_PRIOR_BEST)})
"""
