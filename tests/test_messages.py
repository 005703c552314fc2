"""Tests for wire formats, scoring requests and connectors. All hosts and credentials are dummy values."""

import json

import pytest
from pyspark.sql.functions import col

from sparkrisk.frames import create_local_dataframe
from sparkrisk.operators.cleaning import drop_incomplete
from sparkrisk.operators.service import REQUEST_FIELDS, parse_requests
from sparkrisk.operators.wire import (
    JSON_KEYS,
    encode_transactions,
    parse_messages,
    filter_well_formed,
)
from sparkrisk.plans import messages, messages_sql, service, service_sql
from sparkrisk.plans.inputs import read_valid_transactions
from sparkrisk.schemas import SCHEMAS, to_ddl
from sparkrisk.sources.topics import FolderTopic, from_kafka_records, resolve_topic
from sparkrisk.sources.warehouse import JdbcWarehouse
from tests.compare import assert_same_rows, query_duckdb, to_sorted_rows
from tests.odd_tables import BASE_TIME


def test_published_messages_contain_exactly_the_expected_fields(spark, data_dir):
    published = messages.publish_transactions(spark, data_dir)
    assert_same_rows(
        published.drop("msg_value"),
        query_duckdb(data_dir, messages_sql.PUBLISHED_VALUES),
    )
    for _, payload, transaction_id, tx_time, *numbers in to_sorted_rows(published):
        iso_time = tx_time and (
            tx_time.isoformat().rstrip("0")
            if tx_time.microsecond
            else tx_time.isoformat()
        )
        assert list(json.loads(payload).items()) == list(
            zip(JSON_KEYS.values(), [transaction_id, iso_time, *numbers])
        )


def test_transaction_serialization_round_trip(spark, tiny):
    complete_df = drop_incomplete(read_valid_transactions(spark, tiny)).where(
        "unix_micros(tx_datetime) % 1000000 = 0"
    )
    parsed_df = parse_messages(
        encode_transactions(complete_df).withColumnRenamed("value", "msg_value")
    )
    assert_same_rows(
        filter_well_formed(parsed_df).select(*JSON_KEYS), complete_df.select(*JSON_KEYS)
    )


def test_valid_requests_return_predictions_and_invalid_requests_return_errors(
    spark, data_dir
):
    responses = service.score_requests(spark, data_dir)
    columns = [*REQUEST_FIELDS, "pred"]
    expected_sql = f"""
        SELECT request_id, pred IS NOT NULL AS valid, {", ".join(columns)}, nullif(pred IS NULL, false) AS error
        FROM scoring_requests LEFT JOIN ({service_sql.SCORED_REQUESTS}) USING (request_id)
    """
    assert_same_rows(
        responses.withColumn("error", col("error") != ""),
        query_duckdb(data_dir, expected_sql),
    )


def test_error_message_lists_invalid_fields(spark):
    body = json.dumps({"terminal_id": 1.5, "hour_tx_datetime": "3", "tx_amount": 2})
    [result] = parse_requests(
        create_local_dataframe(spark, [(body,)], "request_body string")
    ).collect()
    assert result.error.endswith(": terminal_id, percent_fraud_on_terminal")


def test_kafka_topic_reads_from_earliest_offset_in_bounded_batches():
    topic = resolve_topic(
        "kafka://a.example:9092,b.example:9092/payments",
        {"sasl.jaas.config": "made-up"},
        500,
    )
    client_options = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.sasl.jaas.config": "made-up",
    }
    read_options = {
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.source_options().items() >= {**client_options, **read_options}.items()
    assert int(topic.source_options()["minOffsetsPerTrigger"]) <= 500
    assert topic.sink_options() == {**client_options, "topic": "payments"}
    assert "made-up" not in repr(topic)


def test_resolve_topic_defaults_to_folder_and_requires_kafka_topic_name():
    assert resolve_topic("hdfs:///topics/payments", {}) == FolderTopic(
        "hdfs:///topics/payments"
    )
    with pytest.raises(ValueError, match="TOPIC"):
        resolve_topic("kafka://a.example:9092", {})


def test_kafka_message_ids_are_unique_and_increasing_within_partition(spark):
    records = [
        (None, b"x", partition, offset, BASE_TIME)
        for offset in (0, 1, 2**40)
        for partition in (0, 1, 999)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka_records(create_local_dataframe(spark, records, schema))
    assert to_ddl(dict(messages_df.dtypes)) == SCHEMAS["tx_messages"]
    ids = [row.message_id for row in messages_df.collect()]
    assert ids == sorted(set(ids))


def test_jdbc_warehouse_configures_partitioned_read():
    warehouse = JdbcWarehouse(
        "jdbc:postgresql://db.example/shop", "id", 1, 9_000, 12, {"password": "made-up"}
    )
    assert warehouse.options("SELECT * FROM lines") == {
        "url": "jdbc:postgresql://db.example/shop",
        "dbtable": "(SELECT * FROM lines) source_rows",
        "partitionColumn": "id",
        "lowerBound": "1",
        "upperBound": "9000",
        "numPartitions": "12",
        "fetchsize": "10000",
        "password": "made-up",
    }
    assert "made-up" not in repr(warehouse)
