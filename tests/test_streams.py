"""Tests that streaming jobs match an uninterrupted run regardless of batch boundaries, restarts and failures."""

import json
import time
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from sparkrisk.frames import create_local_dataframe
from sparkrisk.jobs.features import CUSTOMER, get_online_table, build_order_source
from sparkrisk.jobs.scoring import scoring_run
from sparkrisk.jobs.transactions import get_risk_table
from sparkrisk.operators.experiments import get_run_lifecycles
from sparkrisk.operators.regression import forecast_errors
from sparkrisk.operators.risk import cast_percent_to_float, risk_by_terminal
from sparkrisk.plans import (
    features_sql,
    messages,
    messages_sql,
    quality_sql,
    service_sql,
)
from sparkrisk.plans.inputs import read_monitoring_batches, read_valid_transactions
from sparkrisk.schemas import SCHEMAS
from sparkrisk.scratch import store
from sparkrisk.session import BATCH_BYTES_PER_CORE_KEY, total_cores, shuffle_partitions
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog
from sparkrisk.sources.tables import read_table, stream_table, table_path
from sparkrisk.sources.topics import FolderTopic
from sparkrisk.streaming import polls
from sparkrisk.streaming.aggregates import track_batch_quality, track_latest_features
from sparkrisk.streaming.counters import track_counters
from sparkrisk.streaming.messages import (
    write_transaction_batches,
    deduplicate_within_watermark,
    deduplicate_transactions,
    quarantine_rejected,
    write_parsed_messages,
)
from sparkrisk.streaming.runner import TableReplay, run_available
from sparkrisk.streaming.scoring import read_predictions
from sparkrisk.streaming.stored_risk import decode_responses, score_with_stored_risk
from tests.compare import (
    assert_same_rows,
    query_duckdb,
    get_file_mtimes,
    pairwise_auc,
    to_sorted_rows,
)
from tests.feeds import FileStreamFeed, split_rows
from tests.odd_tables import BASE_TIME


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamFeed:
    return FileStreamFeed(spark, tmp_path, "tx_messages")


@pytest.fixture
def output(spark, tmp_path) -> BatchLog:
    return BatchLog(spark, str(tmp_path / "output"))


@pytest.fixture
def log(spark, tmp_path) -> RunLog:
    return RunLog(spark, str(tmp_path / "log"))


@pytest.fixture
def deliveries(odd_rows) -> list[Sequence[tuple]]:
    """Split the sorted messages into three batches, with both boundaries inside the third poll."""
    return split_rows(sorted(odd_rows["tx_messages"]), 230, 270)


def test_parsed_messages_are_written_exactly_once(feed, output, deliveries, odd):
    feed.run_roughly(lambda stream: write_parsed_messages(stream, output), *deliveries)
    mtimes_before = get_file_mtimes(Path(output.folder))
    feed.run(lambda stream: write_parsed_messages(stream, output))
    assert_same_rows(
        output.read().drop("batch"), query_duckdb(odd, messages_sql.PARSED_MESSAGES)
    )
    assert get_file_mtimes(Path(output.folder)) == mtimes_before


def test_batch_that_fails_after_write_is_not_duplicated(feed, output, deliveries, odd):
    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        output.write(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        feed.run(
            lambda stream: write_transaction_batches(stream, write_and_fail),
            deliveries[0],
        )
    feed.run(
        lambda stream: write_transaction_batches(stream, output.write),
        [*deliveries[1], *deliveries[2]],
    )
    expected = query_duckdb(
        odd,
        f"SELECT message_id, topic_partition, msg_offset FROM ({messages_sql.WELL_FORMED})",
    )
    assert_same_rows(output.read().select(expected.column_names), expected)


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, tmp_path, feed, output, deliveries
):
    feed.run(output.sink, deliveries[0])
    with pytest.raises(StreamingQueryException, match="other saved progress"):
        FileStreamFeed(spark, tmp_path / "anew", "tx_messages").run(
            output.sink, deliveries[1]
        )


def test_quarantine_preserves_raw_payloads(feed, output, deliveries, odd):
    feed.run_roughly(lambda stream: quarantine_rejected(stream, output), *deliveries)
    rejected_sql = (
        f"({messages_sql.REJECTED_MESSAGES}) JOIN tx_messages USING (message_id)"
    )
    expected = query_duckdb(
        odd, f"SELECT message_id, reason, msg_value FROM {rejected_sql}"
    )
    assert_same_rows(output.read().select(expected.column_names), expected)
    assert set(expected["reason"].to_pylist()) == {
        "empty",
        "encoding",
        "bad_json",
        "field_count",
        "bad_field",
    }


def test_deduplication_state_persists_across_restarts(feed, output, odd_rows, odd):
    batches = split_rows(sorted(odd_rows["tx_messages"]), 30, 90)
    feed.run_roughly(lambda stream: deduplicate_transactions(stream, output), *batches)
    assert_same_rows(
        output.read().drop("batch"),
        query_duckdb(odd, messages_sql.DEDUPLICATED_MESSAGES),
    )


def test_watermark_deduplication_drops_duplicates_and_evicts_expired_ids(feed, output):
    def make_message(message_id: int, transaction_id: int, minutes: int) -> tuple:
        payload = f"{transaction_id},2001-01-01 00:00:00,1,1,5,0,0,0,0".encode()
        return (
            message_id,
            0,
            0,
            message_id,
            BASE_TIME + timedelta(minutes=minutes),
            None,
            payload,
        )

    feed.run_roughly(
        lambda stream: deduplicate_within_watermark(stream, output),
        [
            make_message(1, transaction_id=7, minutes=0),
            make_message(2, transaction_id=8, minutes=58),
        ],
        [
            make_message(3, transaction_id=7, minutes=59),
            make_message(4, transaction_id=9, minutes=300),
        ],
        [make_message(5, transaction_id=9, minutes=301)],
    )
    feed.run(
        lambda stream: deduplicate_within_watermark(stream, output),
        [make_message(6, transaction_id=7, minutes=302)],
    )
    assert to_sorted_rows(output.read().select("message_id")) == [
        (1,),
        (2,),
        (4,),
        (6,),
    ]


def test_watermark_deduplication_keeps_new_id_from_lagging_partition(feed, output):
    for index, hours in enumerate((9, 10, 0)):
        payload = f"{index},2024-03-31 10:00:00,1,1,5,0,0,0,0".encode()
        message = index, 0, 0, index, BASE_TIME + timedelta(hours=hours), None, payload
        feed.run(lambda stream: deduplicate_within_watermark(stream, output), [message])
    assert to_sorted_rows(output.read().select("transaction_id")) == [(0,), (1,), (2,)]


def test_watermark_deduplication_keeps_pre_epoch_message(feed, output):
    message = (
        1,
        0,
        0,
        1,
        datetime(1969, 12, 31),
        None,
        b"7,2024-03-31 10:00:00,1,1,5,0,0,0,0",
    )
    feed.run(lambda stream: deduplicate_within_watermark(stream, output), [message])
    assert to_sorted_rows(output.read().select("transaction_id", "sent_at")) == [
        (7, datetime(1969, 12, 31))
    ]


def test_bounded_deduplication_preserves_all_transaction_ids(spark, data_dir):
    deduplicated_df = messages.stream_dedup_bounded_memory(spark, data_dir)
    input_rows = to_sorted_rows(
        query_duckdb(
            data_dir,
            f"SELECT {', '.join(deduplicated_df.columns)} FROM ({messages_sql.WELL_FORMED})",
        )
    )
    output_rows = to_sorted_rows(deduplicated_df)
    times_by_id = defaultdict(list)
    assert len(set(output_rows)) == len(output_rows) and set(output_rows) <= set(
        input_rows
    )
    for _, sent_at, transaction_id, *_ in input_rows:
        times_by_id[transaction_id].append(sent_at)
    counts_by_id = Counter(row[2] for row in output_rows)
    assert counts_by_id.keys() == times_by_id.keys()
    assert all(
        counts_by_id[key] == 1
        for key in times_by_id
        if max(times_by_id[key]) - min(times_by_id[key]) < timedelta(hours=1)
    )


def read_published_predictions(spark, topic: FolderTopic) -> list[tuple]:
    records = [
        (int(key), json.loads(value)) for key, value in topic.sent(spark).collect()
    ]
    assert not any("tx_fraud" in value for _, value in records)
    return sorted(
        (value["poll_id"], key, value["message_id"], value["prediction"])
        for key, value in records
    )


def test_poll_split_across_batches_is_fully_scored_and_published_once(
    spark, tmp_path, feed, output, log, deliveries, odd
):
    topic = FolderTopic(str(tmp_path / "topic"))
    expected = query_duckdb(odd, messages_sql.POLL_PREDICTIONS)
    with scoring_run(ModelStore(spark, odd), output, log, topic) as scorer:
        feed.run_roughly(scorer.score, *deliveries)
        assert read_predictions(output).count() < expected.num_rows
        for _ in range(2):
            scorer.finish()
    assert_same_rows(output.read().select(expected.column_names), expected)
    published_columns = ["poll_id", "transaction_id", "message_id", "prediction"]
    assert read_published_predictions(spark, topic) == to_sorted_rows(
        expected.select(published_columns)
    )

    [run] = get_run_lifecycles(log.runs()).collect()
    assert (run.run_status, run.n_input, run.model_id) == (
        "FINISHED",
        sum(map(len, deliveries)),
        9,
    )
    rates_df = log.metrics().selectExpr("metric_key", "metric_step", "metric_value > 0")
    assert to_sorted_rows(rates_df) == [
        (polls.RATE_KEY, batch_id, True) for batch_id in range(3)
    ]
    assert len(log.metrics().inputFiles()) == 1


def make_poll_message(message_id: int, poll_id: int, transaction_id: int) -> tuple:
    """Build a message row with a synthetic transaction payload."""
    return (
        message_id,
        poll_id,
        0,
        0,
        BASE_TIME,
        None,
        f"{transaction_id},2024-03-31 10:00:00,1,1,5,0,0,1,0".encode(),
    )


def test_late_messages_for_published_poll_add_only_new_transactions(
    spark, feed, output, log, odd
):
    with scoring_run(ModelStore(spark, odd), output, log) as scorer:
        feed.run(
            scorer.score, [make_poll_message(1, 1, 70), make_poll_message(2, 2, 70)]
        )
        scorer.finish()
        feed.run(
            scorer.score,
            [
                make_poll_message(3, 1, 70),
                make_poll_message(4, 1, 71),
                make_poll_message(5, 2, 72),
            ],
        )
        feed.run(
            scorer.score, [make_poll_message(6, 2, 70), make_poll_message(7, 2, 72)]
        )
        scorer.finish()
    assert to_sorted_rows(read_predictions(output).select("message_id")) == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_late_message_does_not_scan_predictions_before_its_poll(
    spark, feed, output, log, odd
):
    with scoring_run(ModelStore(spark, odd), output, log) as scorer:
        feed.run(
            scorer.score, [make_poll_message(1, 1, 70), make_poll_message(2, 2, 70)]
        )
        feed.run(
            scorer.score, [make_poll_message(3, 3, 70), make_poll_message(4, 4, 70)]
        )
        # Add a corrupt file so that any read of the first batch's predictions fails.
        Path(output.folder, "batch=0", "part-damaged.parquet").write_bytes(
            b"not a Parquet file"
        )
        feed.run(
            scorer.score, [make_poll_message(5, 3, 70), make_poll_message(6, 3, 71)]
        )
    assert to_sorted_rows(output.read([4]).select("message_id")) == [(6,)]


def test_stream_failure_marks_run_as_failed(
    spark, tmp_path, feed, output, log, deliveries, odd
):
    feed.run(output.sink, deliveries[0])
    with pytest.raises(StreamingQueryException), scoring_run(
        ModelStore(spark, odd), output, log
    ) as scorer:
        FileStreamFeed(spark, tmp_path / "anew", "tx_messages").run(
            scorer.score, deliveries[1]
        )
    [run] = get_run_lifecycles(log.runs()).collect()
    assert run.run_status == "FAILED" and "other saved progress" in run.error


def test_clean_train_and_score_end_to_end(spark, small):
    predictions = messages.clean_train_and_score_stream(spark, small)
    common_columns = [
        "poll_id",
        "transaction_id",
        "message_id",
        "tx_amount",
        "percent_fraud_on_terminal",
    ]
    assert_same_rows(
        predictions.select(common_columns),
        query_duckdb(small, messages_sql.POLL_PREDICTIONS).select(common_columns),
    )
    predictions = predictions.collect()
    assert all(
        (row.probability is None) == (row.percent_fraud_on_terminal is None)
        for row in predictions
    )
    scores_by_class = (
        [
            row.probability
            for row in predictions
            if row.tx_fraud == label and row.probability
        ]
        for label in (1, 0)
    )
    assert pairwise_auc(*scores_by_class) > 0.75


def test_running_risk_publishes_only_changed_terminals(
    spark, feed, output, deliveries, odd
):
    table = get_risk_table(spark, output.folder)
    feed.run_roughly(
        lambda stream: polls.track_terminal_risk(stream, table), *reversed(deliveries)
    )
    assert_same_rows(
        cast_percent_to_float(table.read()),
        query_duckdb(odd, messages_sql.STREAM_TERMINAL_RISK),
    )

    new_message = (
        9_000,
        90,
        0,
        9_000,
        BASE_TIME,
        None,
        b"1,2024-03-31 10:00:00,1,77,5,0,0,1,1",
    )
    feed.run(lambda stream: polls.track_terminal_risk(stream, table), [new_message])
    assert to_sorted_rows(table.changes.read([3]).drop("batch")) == [(77, 1, 1, 100.0)]


def test_throughput_counts_poll_split_across_batches_once(
    feed, output, log, deliveries, odd
):
    with log.run("throughput", {}) as run:
        feed.run_roughly(
            lambda stream: polls.measure_throughput(stream, output, run), *deliveries
        )
    expected = query_duckdb(odd, messages_sql.POLL_COUNTS)
    assert_same_rows(
        polls.read_throughput(output).select(expected.column_names), expected
    )
    assert {row.metric_step for row in log.metrics().collect()} == set(
        expected["poll_id"].to_pylist()
    )


def test_stream_with_new_checkpoint_appends_to_existing_run_log(
    spark, tmp_path, output, log, deliveries
):
    for attempt in ("first", "second"):
        feed = FileStreamFeed(spark, tmp_path / attempt, "tx_messages")
        with log.run("throughput", {}) as run:
            feed.run(
                partial(polls.measure_throughput, output=output, run=run), deliveries[1]
            )
        Path(output.folder).rename(tmp_path / attempt / "archived output")
    assert log.metrics().count() == 2


def test_throughput_is_consistent_with_wall_clock_time(spark, data_dir):
    start_time = time.perf_counter()
    throughput_df = messages.stream_throughput(spark, data_dir)
    elapsed = time.perf_counter() - start_time
    rows = throughput_df.collect()
    assert_same_rows(
        throughput_df.drop("seconds", "messages_per_second"),
        query_duckdb(data_dir, messages_sql.POLL_COUNTS),
    )
    assert (
        0 < min(row.seconds for row in rows)
        and sum(row.seconds for row in rows) < elapsed
    )
    assert all(row.messages_per_second == row.n_messages / row.seconds for row in rows)


def test_each_message_gets_one_response_keyed_by_transaction_id(
    spark, feed, output, deliveries, odd
):
    risk_df = store(risk_by_terminal(read_valid_transactions(spark, odd)))
    model = ModelStore(spark, odd).in_service()
    topic = FolderTopic(output.folder)
    feed.run_roughly(
        lambda stream: score_with_stored_risk(stream, risk_df, model, topic),
        *deliveries,
    )
    assert_same_rows(
        decode_responses(topic.sent(spark)),
        query_duckdb(odd, messages_sql.STORED_RISK_PREDICTIONS),
    )
    assert all(
        int(key) == json.loads(value)["transaction_id"]
        for key, value in topic.sent(spark).collect()
    )


def test_stream_only_hot_key_is_distributed_across_tasks(
    spark, tmp_path, odd, as_if_huge, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_rows = [
        (n, 0, 0, n, BASE_TIME, None, f"{n},2024-03-31 10:00:00,1,3,5,0,0,0,0".encode())
        for n in range(800)
    ]
    create_local_dataframe(spark, input_rows, SCHEMAS["tx_messages"]).repartition(
        64
    ).write.parquet(str(tmp_path / "in"))
    setting("spark.sql.files.minPartitionNum", 64)
    risk_df = risk_by_terminal(read_valid_transactions(spark, odd))
    model = ModelStore(spark, odd).in_service()
    stream = FolderTopic(str(tmp_path / "in")).subscribe(spark)
    topic = FolderTopic(str(tmp_path / "out"))
    run_available(
        score_with_stored_risk(stream, risk_df, model, topic),
        str(tmp_path / "progress"),
    )
    rows_per_file = Counter(topic.sent(spark).select(input_file_name()).collect())
    assert rows_per_file.total() == len(input_rows)
    assert max(rows_per_file.values()) < 2 * len(input_rows) / shuffle_partitions(spark)


@pytest.mark.parametrize("arrange", [sorted, list], ids=["as logged", "shuffled"])
def test_late_requests_are_counted_in_event_time_order(
    spark, tmp_path, output, odd_rows, odd, arrange
):
    model = ModelStore(spark, odd).in_service()
    table = KeyedTable(spark, output.folder, ["pod"])
    batches = split_rows(arrange(odd_rows["scoring_requests"]), 300, 480)
    FileStreamFeed(spark, tmp_path, "scoring_requests").run_roughly(
        partial(track_counters, model=model, table=table), *batches
    )
    expected = query_duckdb(odd, service_sql.FINAL_COUNTERS)
    counters_df = table.read().selectExpr(
        "*", "last_reset.received_at AS last_reset_at"
    )
    assert_same_rows(counters_df.select(expected.column_names), expected)


def test_stale_reset_does_not_scan_earlier_batches(spark, tmp_path, output, odd, plans):
    def make_request(request_id: int, terminal_id: int) -> tuple:
        body = {
            "terminal_id": terminal_id,
            "hour_tx_datetime": 1,
            "tx_amount": 1,
            "percent_fraud_on_terminal": 1,
        }
        return (
            request_id,
            BASE_TIME + timedelta(seconds=request_id),
            "pod",
            json.dumps(body),
        )

    table = KeyedTable(spark, output.folder, ["pod"])
    feed = FileStreamFeed(spark, tmp_path, "scoring_requests")
    for batch in (
        [make_request(2, 1), make_request(3, 13), make_request(4, 1)],
        [make_request(1, 13), make_request(5, 1)],
    ):
        plans.clear()
        feed.run(
            partial(
                track_counters, model=ModelStore(spark, odd).in_service(), table=table
            ),
            batch,
        )
    assert "_journal/batch=1" in "".join(plans) and "_journal/batch=0" not in "".join(
        plans
    )
    assert table.read().first().alert_counter == 2


def test_latest_features_handle_restarts_and_out_of_order_input(
    spark, tmp_path, output, odd_rows, odd
):
    table = get_online_table(spark, output.folder)
    batches = split_rows(odd_rows["order_items"], 100, 105)
    feed = FileStreamFeed(spark, tmp_path, "order_items")
    feed.run_roughly(
        lambda stream: track_latest_features(
            build_order_source(stream), CUSTOMER, table
        ),
        *batches,
    )
    expected = query_duckdb(odd, features_sql.LATEST_FEATURES)
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert {row.customer_id for row in table.changes.read([1]).collect()} <= {
        row[1] for row in batches[1]
    }


def test_batch_quality_counts_every_reading_once(
    spark, tmp_path, output, odd_rows, odd
):
    table = KeyedTable(spark, output.folder, ["batch_id"])
    monitoring_batches = read_monitoring_batches(spark, odd)
    FileStreamFeed(spark, tmp_path, "rental_hours").run_roughly(
        lambda stream: track_batch_quality(
            forecast_errors(stream, "cnt", "forecast"), monitoring_batches, table
        ),
        *split_rows(odd_rows["rental_hours"], 10, 500),
    )
    assert_same_rows(table.read(), query_duckdb(odd, quality_sql.BATCH_QUALITY))


def test_replay_delivers_all_rows_in_order(spark, output, odd):
    source_df = read_table(spark, odd, "tx_messages")
    replay = TableReplay(source_df, "message_id", n_deliveries=4)
    replay.run(output.sink(replay.stream))
    assert_same_rows(output.read().drop("batch"), source_df)
    batch_ids = [
        batch_id
        for _, batch_id in to_sorted_rows(output.read().select("message_id", "batch"))
    ]
    assert batch_ids == sorted(batch_ids) and set(batch_ids) == {0, 1, 2, 3}


def test_small_replay_limits_state_stores_and_preserves_session_config(
    spark, output, odd, setting
):
    setting("spark.sql.shuffle.partitions", 5_000)
    replay = TableReplay(read_table(spark, odd, "tx_messages"), "message_id")
    replay.run(output.sink(replay.stream.dropDuplicates(["message_id"])))
    assert len(list(Path(replay.progress).glob("state/0/[0-9]*"))) == total_cores(spark)
    assert shuffle_partitions(spark) == 5_000


def test_multi_file_table_is_streamed_in_bounded_batches(
    spark, tmp_path, output, odd, setting
):
    source_df = read_table(spark, odd, "tx_messages")
    source_df.repartition(3).write.parquet(table_path(str(tmp_path), "tx_messages"))
    setting(BATCH_BYTES_PER_CORE_KEY, 1)
    run_available(
        output.sink(stream_table(spark, str(tmp_path), "tx_messages")),
        str(tmp_path / "progress"),
    )
    assert_same_rows(output.read().drop("batch"), source_df)
    assert output.numbers() == [0, 1, 2]
