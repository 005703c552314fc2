"""The two wire formats of the transaction stream: nine comma-separated fields, or a JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from sparkrisk.functions.fields import (
    is_blank,
    is_well_formed_record,
    parse_json_object,
    json_value_as_text,
    starts_with_json_object,
    parse_text,
    extract_canonical_json_values,
)
from sparkrisk.functions.json_members import extract_first_tokens, token_as_text
from sparkrisk.functions.numeric import is_finite
from sparkrisk.operators.rows import with_columns_no_pushdown
from sparkrisk.schemas import TRANSACTION_FIELDS, to_ddl

# The JSON key of each field, in wire order. The misspelled id key matches the producers. Labels are never sent.
JSON_KEYS = {
    "transaction_id": "tranaction_id",
    "tx_datetime": "tx_datetime",
    "customer_id": "customer_id",
    "terminal_id": "terminal_id",
    "tx_amount": "tx_amount",
    "tx_time_seconds": "tx_time_seconds",
    "tx_time_days": "tx_time_days",
}

_JSON_FIELDS = {key: TRANSACTION_FIELDS[name] for name, key in JSON_KEYS.items()}
_REQUIRED_FIELDS = ("transaction_id", "tx_datetime")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the binary ``msg_value`` column, adding ``wire_format``, the transaction fields and ``reason``.

    ``reason`` is null for a well-formed message, and otherwise the first of empty, encoding, bad_json,
    field_count and bad_field that applies. The id and timestamp are required; other missing numeric fields
    default to 0. Padding around the payload or a field is ignored. Malformed payloads never fail the query.
    """
    payload_error_expr = f"""CASE
        WHEN if(_is_json, _fields IS NOT NULL, size(_fields) = {len(TRANSACTION_FIELDS)}) THEN NULL
        WHEN msg_value IS NULL OR {is_blank('_text')} THEN 'empty'
        WHEN _text IS NULL THEN 'encoding'
        WHEN _is_json THEN 'bad_json'
        ELSE 'field_count'
    END"""
    field_exprs = {
        name: _parse_field_sql(name, index)
        for index, name in enumerate(TRANSACTION_FIELDS)
    }
    has_bad_field = " OR ".join(
        f"{name} IS NULL" if name in JSON_KEYS else f"({name} IS NULL AND NOT _is_json)"
        for name in TRANSACTION_FIELDS
    )
    return with_columns_no_pushdown(
        _split_payloads(messages), {"_unreadable": payload_error_expr, **field_exprs}
    ).selectExpr(
        *messages.columns,
        "if(_is_json, 'json', 'text') AS wire_format",
        *TRANSACTION_FIELDS,
        f"coalesce(_unreadable, if({has_bad_field}, 'bad_field', NULL)) AS reason",
    )


def _split_payloads(messages: DataFrame) -> DataFrame:
    """Add ``_fields``, an array of raw field strings from either format; null for malformed JSON or invalid UTF-8."""
    json_values = ", ".join(
        json_value_as_text(f"_json.{key}", sql_type)
        for key, sql_type in _JSON_FIELDS.items()
    )
    token_values = ", ".join(
        token_as_text(f"found[{index}]", sql_type)
        for index, sql_type in enumerate(_JSON_FIELDS.values())
    )
    parse_json_expr = parse_json_object("_text", _JSON_FIELDS, "variant")
    fallback_tokens = extract_first_tokens("_text", _JSON_FIELDS)
    fields_expr = f"""CASE
        WHEN NOT _is_json THEN split(_text, ',', {len(TRANSACTION_FIELDS) + 1})
        WHEN _json IS NOT NULL THEN array({json_values})
        WHEN _usual IS NOT NULL THEN _usual
        ELSE transform(array({fallback_tokens}), found -> if(found IS NULL, NULL, array({token_values})))[0]
    END"""
    return (
        messages.selectExpr("*", "try_validate_utf8(string(msg_value)) AS _text")
        .selectExpr(
            "*",
            f"{is_well_formed_record('_text', TRANSACTION_FIELDS.values())} AS _is_plain",
        )
        .selectExpr(
            "*", f"NOT _is_plain AND {starts_with_json_object('_text')} AS _is_json"
        )
        .selectExpr(
            "*",
            f"{extract_canonical_json_values('if(_is_json, _text, NULL)', _JSON_FIELDS)} AS _usual",
        )
        .selectExpr(
            "*", f"if(_is_json AND _usual IS NULL, {parse_json_expr}, NULL) AS _json"
        )
        .selectExpr("*", f"{fields_expr} AS _fields")
    )


def _parse_field_sql(name: str, index: int) -> str:
    raw_value = f"get(_fields, {index})"
    value = parse_text(
        raw_value,
        TRANSACTION_FIELDS[name],
        padded=True,
        vouched="_is_plain OR _usual IS NOT NULL",
    )
    return (
        value
        if name in _REQUIRED_FIELDS
        else f"coalesce({value}, if({is_blank(raw_value)}, 0, NULL))"
    )


def filter_well_formed(parsed_messages: DataFrame) -> DataFrame:
    """Keep the messages that parsed without errors."""
    return parsed_messages.where("reason IS NULL").drop("reason")


def as_keyed_json(df: DataFrame, key_column: str) -> DataFrame:
    """Serialize each row as a UTF-8 message: ``key`` is ``key_column`` as a string, ``value`` is the row as JSON."""
    value = to_json(struct("*"), {"ignoreNullFields": "false"})
    return df.select(
        col(key_column).cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize transactions as JSON messages keyed by id, dropping rows with a null id.

    JSON doesn't support NaN or infinity, so those values become null.
    """
    overrides = {
        "tx_datetime": "replace(string(tx_datetime), ' ', 'T')",
        "tx_amount": f"if({is_finite('tx_amount')}, tx_amount, NULL)",
    }
    field_exprs = [
        f"{overrides.get(name, name)} AS {key}" for name, key in JSON_KEYS.items()
    ]
    payloads = transactions.where("transaction_id IS NOT NULL").selectExpr(*field_exprs)
    return as_keyed_json(payloads, JSON_KEYS["transaction_id"])


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Losslessly deserialize ``encode_transactions`` output for auditing, preserving nulls and fractional values."""
    decoded = messages.selectExpr(
        "string(key) AS msg_key", "string(value) AS msg_value"
    )
    return decoded.withColumn(
        "_json", from_json("msg_value", to_ddl(_JSON_FIELDS))
    ).selectExpr(
        *decoded.columns, *(f"_json.{key} AS {name}" for name, key in JSON_KEYS.items())
    )
