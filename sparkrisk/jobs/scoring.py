"""Model serving jobs: batch and stream scoring, initial deployment from raw files, and rollback."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sparkrisk.files import FileSystem
from sparkrisk.jobs.training import load_run_model, train_and_promote
from sparkrisk.operators.cleaning import clean_lines_keep_last, filter_usable
from sparkrisk.operators.risk import (
    FRAUD_PERCENT_COLUMN,
    cast_percent_to_float,
    with_in_sample_features,
)
from sparkrisk.operators.scoring import LinearModel, score
from sparkrisk.operators.service import REQUEST_FIELDS, parse_requests
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.day_files import LandingFolder, OutputFolder
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog
from sparkrisk.sources.topics import Topic
from sparkrisk.streaming.scoring import EXPERIMENT, PollScorer

REVERSAL_SCHEMA = (
    "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
    "from_model_id bigint, to_model_id bigint, decision string, probability double"
)

_log = logging.getLogger(__name__)


def score_history(transactions: DataFrame, model: LinearModel) -> DataFrame:
    """Return the fraud probability and prediction for every usable transaction with no missing features."""
    scored = cast_percent_to_float(
        score(with_in_sample_features(filter_usable(transactions)), model)
    )
    transaction_columns = ["transaction_id", "tx_datetime", "terminal_id", "tx_amount"]
    return scored.select(
        *transaction_columns, FRAUD_PERCENT_COLUMN, "probability", "prediction"
    )


def answer_requests(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Score logged requests, returning each with either a prediction or a validation error."""
    scored = score(parse_requests(requests), model)
    return scored.selectExpr(
        "request_id", "valid", *REQUEST_FIELDS, "prediction AS pred", "error"
    )


@contextmanager
def scoring_run(
    models: ModelStore,
    output: BatchLog,
    log: RunLog,
    topic: Topic | None = None,
    model_id: int | None = None,
    model_run_id: int | None = None,
) -> Iterator[PollScorer]:
    """Yield a stream scorer, logging the ``with`` block as a single run that records the model used.

    The model is resolved from the training run ``model_run_id``, then ``model_id``, and defaults to the active model.
    """
    with log.run(EXPERIMENT, {"output": output.folder}) as run:
        if model_run_id is None:
            model_id, model = models.find(model_id)
            model_run_id = log.run_that_made(model_id)
        else:
            model = load_run_model(models, model_run_id)
        run.add_input(0)
        run.log_params(model_id=model_id, model_run_id=model_run_id)
        yield PollScorer(model, output, run, topic)


def clean_and_train_once(
    landing: LandingFolder,
    cleaned_folder: OutputFolder,
    models: ModelStore,
    log: RunLog,
    output: BatchLog,
) -> int:
    """Return the ID of the training run whose model scores ``output``. Only the first call cleans the files and trains.

    The run ID is stored with the output, so a restarted stream uses the same model.
    """
    fs = FileSystem(output.spark, output.folder)
    path = f"{output.folder}/_model.json"
    if not fs.exists(path):
        file_names = landing.names()
        cleaned_folder.write(
            clean_lines_keep_last(landing.read(file_names)), file_names
        )
        fs.write_json(
            path,
            {
                "run_id": train_and_promote(
                    cleaned_folder.read(file_names), models, log
                )
                .first()
                .run_id
            },
        )
    return fs.read_json(path)["run_id"]


def roll_back(models: ModelStore, model_id: int) -> int:
    """Activate the given saved model and return the ID of the previously active one."""
    previous_id = models.id_in_service()
    models.choose(model_id)
    _log.info("Model %d replaces model %d", model_id, previous_id)
    return previous_id


def find_reversed_decisions(
    transactions: DataFrame, models: ModelStore, from_id: int, to_id: int
) -> DataFrame:
    """Return usable transactions on which two models disagree, with the ``decision`` and probability from ``to_id``."""
    scored = score(
        with_in_sample_features(filter_usable(transactions)), models.in_service(to_id)
    )
    return scored.where(
        f"(margin > 0) != ({models.in_service(from_id).margin()} > 0)"
    ).selectExpr(
        "transaction_id",
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        f"{from_id}L AS from_model_id",
        f"{to_id}L AS to_model_id",
        "if(margin > 0, 'flagged', 'released') AS decision",
        "probability",
    )
