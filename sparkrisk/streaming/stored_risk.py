"""Stream scoring with terminal risk precomputed from the training history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.operators.joins import Lookup
from sparkrisk.operators.risk import (
    FRAUD_PERCENT_COLUMN,
    cast_percent_to_float,
    with_lookup_features,
)
from sparkrisk.operators.scoring import LinearModel, score
from sparkrisk.operators.wire import as_keyed_json, parse_messages, filter_well_formed
from sparkrisk.schemas import to_ddl
from sparkrisk.sources.topics import Topic

RESPONSE_FIELDS = {
    "message_id": "bigint",
    "transaction_id": "bigint",
    "terminal_id": "bigint",
    FRAUD_PERCENT_COLUMN: "float",
    "probability": "double",
    "prediction": "int",
}


def score_with_stored_risk(
    messages: DataFrame, risk: DataFrame, model: LinearModel, topic: Topic
) -> DataStreamWriter:
    """Score every well-formed message and publish a JSON response keyed by transaction id.

    The model uses the same feature it was trained on, and the stream needs neither labels nor state. Every batch
    reads ``risk``, so it should be a materialized table.
    """
    # Joining per batch lets a table too large to broadcast be salted on that batch's hot terminal keys.
    risk_lookup = Lookup.of_stored(
        risk.select("terminal_id", FRAUD_PERCENT_COLUMN).dropna(), ["terminal_id"]
    )

    def process_batch(transactions: DataFrame, batch_id: int) -> None:
        predictions = cast_percent_to_float(
            score(with_lookup_features(transactions, risk_lookup), model)
        )
        topic.send(
            as_keyed_json(predictions.select(*RESPONSE_FIELDS), "transaction_id"),
            batch_id,
        )

    required_columns = [
        "message_id",
        "transaction_id",
        "terminal_id",
        "tx_datetime",
        "tx_amount",
    ]
    return (
        filter_well_formed(parse_messages(messages))
        .select(required_columns)
        .writeStream.foreachBatch(process_batch)
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse the JSON responses of ``score_with_stored_risk`` into typed rows."""
    return responses.select(
        from_json(col("value").cast("string"), to_ddl(RESPONSE_FIELDS)).alias("row")
    ).select("row.*")
