"""Tests for train/test splitting, class balancing and fraud classifier training."""

import math
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Row

from sparkrisk.frames import create_local_dataframe, collect_aggregates
from sparkrisk.jobs.training import fit_on_full_dataset, train_and_promote
from sparkrisk.operators.fraud_model import (
    FitSettings,
    as_linear_model,
    scaled_coefficients,
    with_probability,
)
from sparkrisk.operators.risk import with_in_sample_features
from sparkrisk.operators.sampling import (
    MissingClassError,
    sort_and_limit,
    oversample,
    split_copies,
    with_sample_weights,
)
from sparkrisk.operators.scoring import score
from sparkrisk.plans import service_sql, training, training_sql, transactions_sql
from sparkrisk.plans.inputs import read_valid_transactions
from sparkrisk.plans.transactions_sql import VALID_TRANSACTIONS
from sparkrisk.schemas import SCHEMAS
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog
from sparkrisk.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    count_scans,
    query_duckdb,
    largest_task_share,
    pairwise_auc,
    pooled_t_test,
    to_sorted_rows,
)
from tests.odd_tables import BASE_TIME, NAN, write_tables


def make_transaction(
    transaction_id: int, terminal: int | None, amount: float, label: int | None
) -> tuple:
    return (
        transaction_id,
        BASE_TIME + timedelta(hours=transaction_id % 24),
        1,
        terminal,
        amount,
        0,
        0,
        label,
        0,
    )


@pytest.fixture(scope="module")
def learnable() -> list[tuple]:
    """Generate transactions where fraud correlates with amount and terminal, plus a few incomplete or duplicate rows."""
    rng, rows = Random(5), []
    for transaction_id in range(3_000):
        terminal = rng.choice([1, 1, 1, 2, 3, 4, 5, 6])
        is_fraud = rng.random() < {2: 0.4, 6: 0.0}.get(terminal, 0.04)
        rows.append(
            make_transaction(
                transaction_id,
                terminal,
                rng.uniform(1, 100) + 60 * is_fraud,
                int(is_fraud),
            )
        )
    incomplete_rows = [
        make_transaction(1, None, 5.0, 1),
        make_transaction(2, 1, NAN, 1),
        make_transaction(3, 2, 5.0, None),
    ]
    return [
        *rows,
        *incomplete_rows,
        *rows[:20],
        (None, *rows[0][1:]),
        (None, *rows[1][1:]),
        (4, None, *rows[4][2:]),
    ]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory, learnable, odd_rows) -> str:
    return write_tables(
        tmp_path_factory.mktemp("history"),
        **{**odd_rows, "card_transactions": learnable},
    )


def load_oversampled_data(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels, with fraud rows replicated rather than weighted."""
    factor = query_duckdb(data_dir, training_sql.CLASS_BALANCE)["factor"][0].as_py()
    features_sql = transactions_sql.with_features(transactions_sql.VALID_TRANSACTIONS)
    sql = f"SELECT terminal_id, hour_tx_datetime, tx_amount, fraud_percent, tx_fraud FROM ({features_sql})"
    rows = (
        query_duckdb(data_dir, f"{sql} WHERE tx_fraud IN (0, 1)")
        .to_pandas()
        .to_numpy(float)
    )
    rows = rows.repeat(np.where(rows[:, -1] == 1, factor, 1), axis=0)
    return rows[:, :-1], rows[:, -1]


def fit_elastic_net(
    features: np.ndarray, labels: np.ndarray, lasso: float, ridge: float
) -> list[float]:
    """Fit by proximal gradient descent and return the intercept and coefficients for min-max scaled features."""
    scaled = (features - features.min(axis=0)) / np.ptp(features, axis=0)
    means = scaled.mean(axis=0)
    stddevs = scaled.std(axis=0, ddof=1)
    standardized = (scaled - means) / stddevs
    intercept = 0.0
    weights = np.zeros(features.shape[1])
    for _ in range(500):
        residuals = 1 / (1 + np.exp(-intercept - standardized @ weights)) - labels
        updated_weights = (
            weights - standardized.T @ residuals / len(labels) - ridge * weights
        )
        intercept = intercept - residuals.mean()
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - lasso, 0
        )
    return [intercept - (weights * means / stddevs).sum(), *(weights / stddevs)]


class TestSampling:
    def test_splits_are_disjoint_by_id_and_hold_out_about_20_percent(
        self, spark, data_dir
    ):
        split_df = training.train_test_split(spark, data_dir)
        assert_same_rows(
            split_df.drop("side"), query_duckdb(data_dir, "FROM card_transactions")
        )
        assignments = set(split_df.select("transaction_id", "side").collect())
        assert len(assignments) == len(dict(assignments))
        assert abs(
            Counter(dict(assignments).values())["test"] - 0.2 * len(assignments)
        ) <= 2 * math.sqrt(len(assignments))

    def test_split_assignment_is_stable_when_other_rows_change(
        self, spark, tmp_path, history, learnable
    ):
        def get_assignments(data_dir: str, **options: int) -> set:
            return set(
                training.train_test_split(spark, data_dir, **options)
                .select("transaction_id", "side")
                .collect()
            )

        assert get_assignments(
            write_tables(tmp_path, card_transactions=learnable[::-3])
        ) < get_assignments(history)
        assert get_assignments(history, seed=1) != get_assignments(history)

    def test_oversampling_rare_fraud_is_distributed_across_tasks(self, spark):
        df = create_local_dataframe(
            spark, [(1, 1), (2, 0), (3, None)], "transaction_id bigint, tx_fraud bigint"
        )
        oversampled_df = oversample(df, 25_001)
        assert to_sorted_rows(oversampled_df) == [
            *((1, 1, copy_number) for copy_number in range(1, 25_002)),
            (2, 0, 1),
        ]
        assert largest_task_share(oversampled_df) < 0.35

    def test_oversampling_without_fraud_raises_missing_class_error(self, spark, empty):
        with pytest.raises(MissingClassError, match="no fraud"):
            training.oversample_fraud(spark, empty)

    def test_split_copies_preserves_total_weight_per_id(self, spark):
        weighted_df = with_sample_weights(
            spark.range(2_000).selectExpr("id", "id % 2 AS tx_fraud"), 30
        )
        split_pdf = split_copies(weighted_df, ["id"], 0.2, seed=1).toPandas()
        assert split_pdf.groupby("id").copies.sum().tolist() == [1, 30] * 1_000
        assert split_pdf[
            split_pdf.side == "test"
        ].copies.sum() / split_pdf.copies.sum() == pytest.approx(0.2, abs=0.01)

    @pytest.mark.parametrize("count", [1, 100, 735, 5_000])
    def test_sort_and_limit_handles_duplicates_and_nulls_at_cutoff(
        self, spark, odd, count
    ):
        expected = query_duckdb(
            odd, f"FROM card_transactions ORDER BY ALL NULLS LAST LIMIT {count}"
        )
        assert_same_rows(
            sort_and_limit(read_table(spark, odd, "card_transactions"), count), expected
        )


class TestFit:
    @pytest.mark.parametrize("tables", ["history", "odd", "tiny"])
    def test_converged_coefficients_match_reference_fit_on_oversampled_data(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        expected = fit_elastic_net(
            *load_oversampled_data(data_dir), lasso=0.2 * 0.8, ridge=0.2 * 0.2
        )
        coefficients = dict(
            training.fit_fraud_model_converged(spark, data_dir).collect()
        )
        assert list(coefficients) == [
            "intercept",
            "terminal",
            "hour",
            "amount",
            "percent",
        ]
        assert list(coefficients.values()) == pytest.approx(
            expected, rel=1e-5, abs=1e-6
        )
        assert [value == 0 for value in coefficients.values()] == [
            value == 0 for value in expected
        ]

    @pytest.mark.parametrize("labels", [[], [0, 0], [1, 1, None]])
    def test_returns_no_coefficients_when_a_class_is_missing(
        self, spark, tmp_path, labels
    ):
        rows = [
            make_transaction(transaction_id, 1, 5.0, label)
            for transaction_id, label in enumerate(labels)
        ]
        assert training.fit_fraud_model_converged(
            spark, write_tables(tmp_path, card_transactions=rows)
        ).isEmpty()

    def test_linear_model_matches_pipeline_scores_with_constant_features(
        self, spark, history
    ):
        single_terminal_df = read_valid_transactions(spark, history).where(
            "terminal_id = 2"
        )
        pipeline = fit_on_full_dataset(
            single_terminal_df, FitSettings(max_iterations=20, reg_param=0.001)
        )
        assert (
            scaled_coefficients(pipeline)["terminal"]
            == scaled_coefficients(pipeline)["percent"]
            == 0
        )
        scored_df = score(
            with_probability(
                with_in_sample_features(single_terminal_df), pipeline, "piped"
            ),
            as_linear_model(pipeline),
        )
        stats = collect_aggregates(
            scored_df, largest="max(abs(piped - probability))", spread="stddev(piped)"
        )
        assert stats["largest"] < 1e-12 < 0.1 < stats["spread"]

    def test_holdout_auc_is_high_without_label_leakage(
        self, spark, tmp_path, history, learnable
    ):
        scored_df = training.train_without_leakage(spark, history)
        test_rows = scored_df.where("side = 'test'").collect()
        assert scored_df.count() == len(learnable) - 4
        assert (
            pairwise_auc(
                *(
                    [row.probability for row in test_rows if row.tx_fraud == label]
                    for label in (1, 0)
                )
            )
            > 0.9
        )

        test_ids = {row.transaction_id for row in test_rows}
        flipped_rows = [
            (
                (*row[:7], 1 - row[7], 0)
                if row[0] in test_ids and row[7] is not None
                else row
            )
            for row in learnable
        ]
        rescored_df = training.train_without_leakage(
            spark, write_tables(tmp_path, card_transactions=flipped_rows)
        )
        assert_same_rows(rescored_df.drop("tx_fraud"), scored_df.drop("tx_fraud"))

    def test_reloaded_model_scores_all_valid_requests_identically(self, spark, history):
        predictions = training.save_reload_and_serve_model(spark, history).toPandas()
        assert sorted(predictions.request_id) == sorted(
            query_duckdb(history, service_sql.VALID_REQUESTS)["request_id"].to_pylist()
        )
        assert predictions.probability_before.equals(predictions.probability_after)
        assert (predictions.pred == (predictions.probability_after > 0.5)).all()
        assert set(predictions.pred) == {0, 1}

    def test_save_pipeline_overwrites_existing_pipeline(self, spark, tmp_path, history):
        model_store = ModelStore(spark, str(tmp_path))
        for iterations in (1, 5):
            pipeline = fit_on_full_dataset(
                read_valid_transactions(spark, history), FitSettings(iterations)
            )
            model_store.save_pipeline("candidate", pipeline)
        assert as_linear_model(
            model_store.load_pipeline("candidate")
        ) == as_linear_model(pipeline)


class TestPromotion:
    @pytest.fixture
    def train(self, spark, tmp_path, history):
        def run_training(*baseline_aucs: float) -> Row:
            baseline_df = create_local_dataframe(
                spark,
                [(7, "roc_auc", auc, 0, BASE_TIME) for auc in baseline_aucs],
                SCHEMAS["run_metrics"],
            )
            model_store = ModelStore(spark, str(tmp_path / "models"))
            run_log = RunLog(spark, str(tmp_path / "log"))
            return train_and_promote(
                read_table(spark, history, "card_transactions"),
                model_store,
                run_log,
                baseline_df,
            ).first()

        return run_training

    def test_promotes_first_run_but_not_identical_second_run(
        self, spark, tmp_path, train
    ):
        model_store = ModelStore(spark, str(tmp_path / "models"))
        run_log = RunLog(spark, str(tmp_path / "log"))
        first = train()
        [run] = run_log.runs().collect()
        assert (first.best_run_id, first.p_value, first.promoted) == (None, None, True)
        assert (run.run_status, dict(run.params)["reg_param"]) == ("FINISHED", "0.2")
        assert (
            as_linear_model(model_store.load_pipeline(f"run-{run.run_id}"))
            == model_store.in_service()
        )

        second = train()
        assert (second.best_run_id, second.p_value, second.promoted) == (
            run.run_id,
            pytest.approx(1),
            False,
        )
        assert to_sorted_rows(model_store.table().select("model_id")) == [(1,)]
        metric_counts = Counter(
            row.metric_key
            for row in run_log.metrics().collect()
            if row.run_id != run.run_id
        )
        assert metric_counts == {
            "train_accuracy": 1,
            "train_roc_auc": 1,
            "roc_auc": 5,
            "roc_auc_mean": 1,
            "p_value": 1,
        }

    @pytest.mark.parametrize(
        ("rival", "promoted"),
        [((0.6, 0.61, 0.62), True), ((0.999, 1.0, 0.998, 1.0), False)],
    )
    def test_significant_difference_promotes_only_the_better_model(
        self, spark, tmp_path, train, rival, promoted
    ):
        summary = train(*rival, NAN)
        assert summary.p_value == pytest.approx(
            pooled_t_test(summary.bootstrap_aucs, rival), abs=1e-8
        )
        assert (summary.p_value < 0.05, summary.promoted) == (True, promoted)
        assert ModelStore(spark, str(tmp_path / "models")).table().count() == promoted

    def test_logs_model_before_publishing_and_excludes_failed_run_from_baseline(
        self, spark, tmp_path, train, monkeypatch
    ):
        run_log = RunLog(spark, str(tmp_path / "log"))

        def fail_to_publish(
            model_store: ModelStore, model: object, model_id: int
        ) -> None:
            assert run_log.run_that_made(model_id) == run_log.metrics().first().run_id
            raise OSError("full on purpose")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
            patch.setattr(ModelStore, "publish", fail_to_publish)
            train()
        assert run_log.runs().first().run_status == "FAILED"
        second = train()
        assert (second.best_run_id, second.promoted, run_log.run_that_made(1)) == (
            None,
            True,
            second.run_id,
        )

    def test_training_metrics_match_published_model(
        self, spark, tmp_path, history, train
    ):
        summary = train()
        model = ModelStore(spark, str(tmp_path / "models")).in_service()
        features, labels = load_oversampled_data(history)
        margins = model.intercept + features @ model.weights
        # The training set is a random 80% of these rows, so the metrics match only approximately.
        assert summary.train_accuracy == pytest.approx(
            np.mean((margins > 0) == labels), abs=0.01
        )
        assert summary.train_auc == pytest.approx(
            pairwise_auc(margins[labels == 1], margins[labels == 0]), abs=0.01
        )

    def test_summary_covers_full_oversampled_dataset(self, spark, history, plans):
        [summary] = training.train_and_promote_fraud_model(spark, history).collect()
        assert count_scans(plans, "card_transactions") == 2
        best_run_sql = """
            SELECT run_id FROM run_metrics WHERE metric_key = 'roc_auc' AND isfinite(metric_value)
            GROUP BY run_id ORDER BY round(avg(metric_value), 9) DESC, run_id
        """
        assert summary.n_rows == len(load_oversampled_data(history)[1])
        assert (
            summary.best_run_id
            == query_duckdb(history, best_run_sql)["run_id"][0].as_py()
        )
        assert summary.train_auc > 0.9
        assert len(set(summary.bootstrap_aucs)) == 5
        assert summary.auc_mean == pytest.approx(np.mean(summary.bootstrap_aucs))
        assert summary.auc_mean == pytest.approx(summary.train_auc, abs=0.05)


class TestTuning:
    def test_fold_auc_matches_model_trained_on_other_folds(
        self, spark, tmp_path, history
    ):
        sql = f"SELECT transaction_id % 3 AS fold, terminal_id, hour(tx_datetime), tx_amount, tx_fraud FROM ({VALID_TRANSACTIONS})"
        pdf = query_duckdb(history, sql).to_pandas().dropna()
        cv_results = training.tune_fraud_model(
            spark, history, [0.2, 5.0], [0.8], str(tmp_path)
        ).collect()
        expected = [
            (reg_param, fold, reg_param == 0.2)
            for reg_param in (0.2, 5.0)
            for fold in range(3)
        ]
        assert [(row.reg_param, row.fold, row.chosen) for row in cv_results] == expected
        assert [row.auc for row in cv_results[3:]] == [0.5] * 3

        for row in cv_results[:3]:
            fraud_percents = (
                100 * pdf[pdf.fold != row.fold].groupby("terminal_id").tx_fraud.mean()
            ).round(2)
            features_pdf = pdf.assign(percent=pdf.terminal_id.map(fraud_percents))
            train, test = (
                features_pdf[pdf.fold != row.fold],
                features_pdf[pdf.fold == row.fold],
            )
            factor = (train.tx_fraud == 0).sum() // train.tx_fraud.sum()
            train = train.loc[
                train.index.repeat(np.where(train.tx_fraud == 1, factor, 1).astype(int))
            ]
            x_train, x_test = (
                split.drop(columns=["fold", "tx_fraud"]).to_numpy()
                for split in (train, test)
            )
            _, *weights = fit_elastic_net(
                x_train, train.tx_fraud.to_numpy(), lasso=0.2 * 0.8, ridge=0.2 * 0.2
            )
            margins = x_test / np.ptp(x_train, axis=0) @ weights
            assert row.n_rows == len(test)
            expected_auc = pairwise_auc(
                margins[test.tx_fraud == 1], margins[test.tx_fraud == 0]
            )
            assert row.auc == pytest.approx(expected_auc, abs=1e-4)

        run_log = RunLog(spark, str(tmp_path))
        assert {("reg_param", "0.2"), ("elastic_net", "0.8")} <= set(
            run_log.runs().first().params
        )
        assert run_log.metrics().first().metric_value == pytest.approx(
            np.mean([row.auc for row in cv_results[:3]])
        )

    def test_selects_no_params_if_no_fold_has_both_classes_in_train_and_test(
        self, spark, tmp_path
    ):
        rows = [
            make_transaction(transaction_id, 1, 5.0 + transaction_id, label)
            for transaction_id, label in ((0, 1), (3, 0), (-2, 0))
        ]
        result_df = training.tune_fraud_model(
            spark, write_tables(tmp_path, card_transactions=rows), [0.2], [0.0]
        )
        assert [row[2:] for row in to_sorted_rows(result_df)] == [
            (0, 2, None, False),
            (1, 1, None, False),
            (2, 0, None, False),
        ]
