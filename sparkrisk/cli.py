"""Run the library's jobs. Locations may be anything that Spark can read and write."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.files import FileSystem
from sparkrisk.jobs import (
    cleaning,
    features,
    monitoring,
    scoring,
    training,
    transactions,
    tuning,
)
from sparkrisk.jobs.report import build_report, write_forest_reports
from sparkrisk.operators.experiments import get_run_lifecycles
from sparkrisk.operators.fraud_model import FitSettings
from sparkrisk.operators.periods import Batches, Period
from sparkrisk.operators.scoring import LinearModel
from sparkrisk.plans.catalog import named_queries
from sparkrisk.scratch import store
from sparkrisk.session import build_session
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.day_files import LandingFolder, OutputFolder
from sparkrisk.sources.hourly_files import read_hourly_files
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog
from sparkrisk.sources.tables import read_with_schema
from sparkrisk.sources.topics import MAX_MESSAGES_PER_BATCH, resolve_topic
from sparkrisk.sources.warehouse import JdbcWarehouse
from sparkrisk.streaming import runner
from sparkrisk.streaming.day_files import clean_arriving_files
from sparkrisk.streaming.stored_risk import score_with_stored_risk

_TOPIC_HELP = "kafka://SERVERS/TOPIC, or a folder of Parquet files"
_MAX_DISPLAY_ROWS = 100
_FEATURE_SERVICES = {
    service.name: service for service in (features.DAILY_SALES, features.RECENT_SALES)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name, and show its summary if it has one."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, function in named_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sparkrisk").setLevel(logging.INFO)
    summary = arguments.job(build_session(f"sparkrisk {arguments.command}"), arguments)
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=False)


def clean(spark: SparkSession, arguments: Namespace) -> None:
    """Clean day files into one Parquet output each, replacing existing outputs."""
    cleaning.clean_files(
        LandingFolder(spark, arguments.input),
        OutputFolder(spark, arguments.output),
        arguments.files,
    )


def clean_new(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Clean only the day files that have no output yet."""
    inventory = (
        read_with_schema(spark, arguments.inventory, "result_objects")
        if arguments.inventory
        else None
    )
    landing = LandingFolder(spark, arguments.input)
    output = OutputFolder(spark, arguments.output)
    return cleaning.clean_new_files(landing, output, inventory)


def watch(spark: SparkSession, arguments: Namespace) -> None:
    """Clean day files as they land."""
    _run_stream(
        clean_arriving_files(LandingFolder(spark, arguments.input), arguments.output),
        arguments,
    )


def merge(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert day files into a table with one row per transaction."""
    lines = LandingFolder(spark, arguments.input).read(arguments.files)
    cleaning.merge_lines(lines, cleaning.get_transaction_table(spark, arguments.table))


def update_risk(spark: SparkSession, arguments: Namespace) -> None:
    """Count a load of transactions into the terminal risk table, unless that load has been counted."""
    load = read_with_schema(spark, arguments.input, "card_transactions")
    transactions.add_load_to_risk_table(
        transactions.get_risk_table(spark, arguments.table), arguments.name, load
    )


def train(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Train the fraud classifier, log the run, and promote it if it is significantly the best."""
    settings = FitSettings(
        arguments.max_iterations, arguments.reg_param, arguments.elastic_net
    )
    history = read_with_schema(spark, arguments.input, "card_transactions")
    models = ModelStore(spark, arguments.models)
    return training.train_and_promote(
        history, models, RunLog(spark, arguments.log), settings=settings
    )


def tune(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Choose the classifier's penalty and mix by cross-validation, and log the winner."""
    history = read_with_schema(spark, arguments.input, "card_transactions")
    candidates = tuning.build_param_grid(arguments.reg_params, arguments.elastic_nets)
    return tuning.cross_validate(
        history, candidates, RunLog(spark, arguments.log), arguments.folds
    )


def runs(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the newest runs with their status, their model and the run that made it."""
    return get_run_lifecycles(RunLog(spark, arguments.log).runs()).orderBy(
        "started_at", ascending=False
    )


def roll_back(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Put another saved model into service; with --input, show the decisions that this reverses."""
    models = ModelStore(spark, arguments.models)
    replaced = scoring.roll_back(models, arguments.model_id)
    if arguments.input is None:
        return None
    history = read_with_schema(spark, arguments.input, "card_transactions")
    return scoring.find_reversed_decisions(
        history, models, replaced, arguments.model_id
    )


def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score stored transactions."""
    history = read_with_schema(spark, arguments.input, "card_transactions")
    scoring.score_history(history, _load_model(spark, arguments)).write.parquet(
        arguments.output
    )


def answer(spark: SparkSession, arguments: Namespace) -> None:
    """Validate and answer a log of scoring requests."""
    requests = read_with_schema(spark, arguments.input, "scoring_requests")
    scoring.answer_requests(requests, _load_model(spark, arguments)).write.parquet(
        arguments.output
    )


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Send stored transactions to a topic as keyed JSON messages."""
    history = read_with_schema(spark, arguments.input, "card_transactions")
    transactions.publish(
        history,
        resolve_topic(arguments.topic, _load_connection_settings(spark, arguments)),
    )


def score_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Score a topic's transactions with terminal risk from each poll, continuing where the last run stopped."""
    _score_polls(spark, arguments, model_id=arguments.model_id)


def go_live(spark: SparkSession, arguments: Namespace) -> None:
    """Clean day files, train on them and score a topic with that model; a restart goes on without retraining."""
    run_id = scoring.clean_and_train_once(
        LandingFolder(spark, arguments.input),
        OutputFolder(spark, arguments.cleaned),
        ModelStore(spark, arguments.models),
        RunLog(spark, arguments.log),
        BatchLog(spark, arguments.output),
    )
    _score_polls(spark, arguments, model_run_id=run_id)


def answer_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Answer a topic's transactions with terminal risk from the risk table as it is at the start."""
    settings = _load_connection_settings(spark, arguments)
    writer = score_with_stored_risk(
        resolve_topic(arguments.source, settings, arguments.max_messages).subscribe(
            spark
        ),
        store(transactions.get_risk_table(spark, arguments.risk).read()),
        _load_model(spark, arguments),
        resolve_topic(arguments.topic, settings),
    )
    _run_stream(writer, arguments)


def export_features(spark: SparkSession, arguments: Namespace) -> None:
    """Copy the result of a warehouse query into a Parquet feature source."""
    warehouse = JdbcWarehouse(
        arguments.url,
        *arguments.split_by,
        arguments.partitions,
        _load_connection_settings(spark, arguments),
    )
    features.export_source(spark, warehouse, arguments.sql, arguments.output)


def retrieve(spark: SparkSession, arguments: Namespace) -> None:
    """Give each row of an entity frame the features that were known at its moment."""
    feature_store = features.build_order_feature_store(
        read_with_schema(spark, arguments.input, "order_items")
    )
    entities = read_with_schema(spark, arguments.entities, "feature_requests")
    feature_store.historical(entities, arguments.features).write.parquet(
        arguments.output
    )


def materialize(spark: SparkSession, arguments: Namespace) -> None:
    """Bring the table of each customer's newest feature values up to date."""
    features.materialize(
        arguments.input, features.get_online_table(spark, arguments.table)
    )


def serve(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Answer lookups from the table of newest feature values alone, and log what was served."""
    table = features.get_online_table(spark, arguments.table)
    service = _FEATURE_SERVICES[arguments.service]
    requests = read_with_schema(spark, arguments.lookups, "feature_requests").drop(
        "event_timestamp"
    )
    return features.serve_online(
        table,
        service,
        requests,
        arguments.at or datetime.now(timezone.utc),
        arguments.log,
    )


def forecast(spark: SparkSession, arguments: Namespace) -> None:
    """Fit the demand forest to the reference period, and write the complete readings with its forecast."""
    forecasts = monitoring.fit_and_forecast(
        _load_readings(spark, arguments), Period(*arguments.reference)
    )
    forecasts.write.parquet(arguments.output)


def forest_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Write the demand forest's reports: train against test, and the reference period against the current one."""
    periods = Period(*arguments.reference), Period(*arguments.current)
    write_forest_reports(_load_readings(spark, arguments), *periods, arguments.output)


def monitor(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Check logged forecasts for error and drift, and log one run per time batch."""
    results = monitoring.evaluate_batches(**_build_monitoring_kwargs(spark, arguments))
    return monitoring.log_batches(results, RunLog(spark, arguments.log)).drop(
        "strict_share"
    )


def report(spark: SparkSession, arguments: Namespace) -> None:
    """Write the complete quality and drift report on logged forecasts."""
    build_report(**_build_monitoring_kwargs(spark, arguments)).write.parquet(
        arguments.output
    )


def query(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Run one of the listed queries over a folder of input tables."""
    result = named_queries()[arguments.name](spark, arguments.tables)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return None


def _score_polls(
    spark: SparkSession, arguments: Namespace, **model: int | None
) -> None:
    settings = _load_connection_settings(spark, arguments)
    source = resolve_topic(arguments.source, settings, arguments.max_messages)
    topic = resolve_topic(arguments.topic, settings) if arguments.topic else None
    models = ModelStore(spark, arguments.models)
    output = BatchLog(spark, arguments.output)
    with scoring.scoring_run(
        models, output, RunLog(spark, arguments.log), topic, **model
    ) as scorer:
        _run_stream(
            scorer.score(source.subscribe(spark), source.delivers_whole_polls),
            arguments,
        )
        if arguments.input_complete:
            scorer.finish()


def _load_model(spark: SparkSession, arguments: Namespace) -> LinearModel:
    return ModelStore(spark, arguments.models).in_service(arguments.model_id)


def _load_readings(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.text_files:
        return read_hourly_files(spark, arguments.input)
    return read_with_schema(spark, arguments.input, "rental_hours")


def _run_stream(writer: DataStreamWriter, arguments: Namespace) -> None:
    if arguments.until_caught_up:
        runner.run_available(writer, arguments.progress)
        return
    stream = runner.start(writer, arguments.progress, arguments.interval)
    try:
        stream.awaitTermination()
    except KeyboardInterrupt:
        stream.stop()


def _load_connection_settings(
    spark: SparkSession, arguments: Namespace
) -> dict[str, str]:
    return (
        FileSystem(spark, arguments.settings).read_json(arguments.settings)
        if arguments.settings
        else {}
    )


def _build_monitoring_kwargs(
    spark: SparkSession, arguments: Namespace
) -> dict[str, Any]:
    monitoring.register_anderson_darling()
    return {
        "readings": _load_readings(spark, arguments),
        "predicted": monitoring.LOGGED_FORECAST,
        "batches": Batches(
            read_with_schema(spark, arguments.batches, "monitor_batches")
        ),
        "reference": Period(*arguments.reference),
        "test": arguments.test,
        "threshold": arguments.threshold,
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sparkrisk", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        job: Callable, *shared: Callable[[ArgumentParser], None], **required: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name, meaning in required.items():
            options.add_argument(f"--{name}", required=True, help=meaning)
        for add_options in shared:
            add_options(options)
        return options

    landing = "landing folder"
    cleaned = "folder of cleaned outputs"
    history = "Parquet transactions"
    models = "model folder"
    log = "run log folder"
    source = "Parquet feature source"
    new_folder = "new Parquet folder"

    command(clean, _file_options, input=landing, output=cleaned)
    options = command(clean_new, input=landing, output=cleaned)
    options.add_argument(
        "--inventory", help="Parquet listing of outputs that are kept elsewhere"
    )
    command(watch, _stream_options, input=landing, output=cleaned)
    command(
        merge, _file_options, input=landing, table="folder of the transaction table"
    )
    command(
        update_risk,
        input=history,
        name="what the load is called",
        table="folder of the risk table",
    )
    command(train, _fit_options, input=history, models=models, log=log)
    command(tune, _tuning_options, input=history, log=log)
    command(runs, log=log)
    options = command(roll_back, models=models)
    options.add_argument(
        "--model-id", required=True, type=int, help="the model to put into service"
    )
    options.add_argument("--input", help=history)
    command(score, _model_options, input=history, output=new_folder)
    command(answer, _model_options, input="Parquet request log", output=new_folder)

    predictions = "folder for predictions"
    command(publish, _connection_options, input=history, topic=_TOPIC_HELP)
    command(score_stream, _poll_options, _model_options, output=predictions, log=log)
    command(
        go_live,
        _poll_options,
        input=landing,
        cleaned=cleaned,
        models=models,
        output=predictions,
        log=log,
    )
    command(
        answer_stream,
        _subscription_options,
        _model_options,
        risk="folder of the risk table",
        topic=_TOPIC_HELP,
    )

    command(export_features, _warehouse_options, output=source)
    options = command(
        retrieve,
        input=source,
        entities="Parquet customers and moments",
        output=new_folder,
    )
    options.add_argument("--features", nargs="+", required=True, metavar="VIEW:FEATURE")
    command(materialize, input=source, table="folder of the table")
    options = command(
        serve,
        table="folder of the table",
        lookups="Parquet customers",
        log="folder for served rows",
    )
    options.add_argument(
        "--service", choices=_FEATURE_SERVICES, default=features.DAILY_SALES.name
    )
    options.add_argument(
        "--at", type=datetime.fromisoformat, help="time of serving; by default now"
    )

    command(forecast, _series_options, output=new_folder)
    options = command(forest_reports, _series_options, output=new_folder)
    options.add_argument(
        "--current",
        nargs=2,
        required=True,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    )
    command(monitor, _monitoring_options, log=log).set_defaults(test="anderson")
    command(report, _monitoring_options, output=new_folder)

    options = command(query, tables="folder of input tables")
    options.add_argument("name", choices=named_queries(), metavar="NAME")
    options.add_argument(
        "--output",
        help="new Parquet folder for the whole result; by default its start is shown",
    )
    commands.add_parser("list", help="List the queries.")
    return parser


def _file_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--files", nargs="+", metavar="NAME", help="file names; by default all"
    )


def _fit_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--max-iterations", type=int, default=FitSettings.max_iterations
    )
    options.add_argument(
        "--reg-param",
        type=float,
        default=FitSettings.reg_param,
        help="strength of the penalty",
    )
    options.add_argument(
        "--elastic-net",
        type=float,
        default=FitSettings.elastic_net,
        help="its share of lasso",
    )


def _tuning_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--reg-params",
        nargs="+",
        type=float,
        required=True,
        help="strengths of the penalty to try",
    )
    options.add_argument(
        "--elastic-nets",
        nargs="+",
        type=float,
        required=True,
        help="shares of lasso to try",
    )
    options.add_argument("--folds", type=int, default=3)


def _model_options(options: ArgumentParser) -> None:
    options.add_argument("--models", required=True, help="model folder")
    options.add_argument("--model-id", type=int, help="by default the model in service")


def _connection_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--settings",
        help="JSON file of connection settings, to keep secrets off the command line",
    )


def _stream_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--progress", required=True, help="folder for the stream's progress"
    )
    options.add_argument(
        "--interval", help="time between batches, such as '5 seconds'; by default none"
    )
    options.add_argument(
        "--until-caught-up", action="store_true", help="stop when no input is left"
    )


def _subscription_options(options: ArgumentParser) -> None:
    options.add_argument("--source", required=True, help=_TOPIC_HELP)
    options.add_argument(
        "--max-messages",
        type=int,
        default=MAX_MESSAGES_PER_BATCH,
        help="the most in one Kafka batch",
    )
    _connection_options(options)
    _stream_options(options)


def _poll_options(options: ArgumentParser) -> None:
    _subscription_options(options)
    options.add_argument("--topic", help=f"also send the predictions to {_TOPIC_HELP}")
    options.add_argument(
        "--input-complete",
        action="store_true",
        help="on stopping, score a folder's last poll too",
    )


def _warehouse_options(options: ArgumentParser) -> None:
    options.add_argument("--url", required=True, help="JDBC address")
    options.add_argument("--sql", required=True, help="source query")
    options.add_argument(
        "--split-by", nargs=3, required=True, metavar=("COLUMN", "LOW", "HIGH")
    )
    options.add_argument(
        "--partitions", type=int, default=16, help="connections to read over"
    )
    _connection_options(options)


def _series_options(options: ArgumentParser) -> None:
    options.add_argument("--input", required=True, help="folder of hourly readings")
    options.add_argument(
        "--text-files",
        action="store_true",
        help="they are comma-separated text, not Parquet",
    )
    options.add_argument(
        "--reference",
        nargs=2,
        required=True,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    )


def _monitoring_options(options: ArgumentParser) -> None:
    _series_options(options)
    options.add_argument("--batches", required=True, help="Parquet time ranges")
    options.add_argument(
        "--test", help="anderson, ks, wasserstein, chisquare or jensenshannon"
    )
    options.add_argument("--threshold", type=float, help="by default the test's own")
