"""Fuzz tests comparing the parsers with pure Python reference implementations on thousands of synthetic inputs."""

import json
import math
import re
from datetime import datetime
from random import Random

from sparkrisk.frames import create_local_dataframe
from sparkrisk.functions.json_members import extract_first_tokens
from sparkrisk.operators.cleaning import parse_lines
from sparkrisk.operators.service import REQUEST_FIELDS, parse_requests
from sparkrisk.operators.wire import JSON_KEYS, parse_messages
from sparkrisk.schemas import TRANSACTION_FIELDS
from tests.compare import to_sorted_rows
from tests.odd_tables import HIGHEST, LOWEST

FUZZ_FRAGMENTS = [
    *' \t\r\n,"{}[]:+-.0123456789eET#\\',
    "",
    "null",
    "true",
    "NaN",
    "\x00",
    " ",
    "٣",
    "9" * 19,
    '"a":1,',
]
VALID_LINE = "17,2024-02-29 23:59:50,-3,8,120.50,86400,1,0,2"
VALID_MESSAGE = json.dumps(
    dict(zip(JSON_KEYS.values(), [17, "2024-02-29T23:59:50", -3, 8, 120.5, 86_400, 1]))
)
VALID_REQUEST = json.dumps(dict(zip(REQUEST_FIELDS, [13, 7, 120.5, 0.25])))
PADDING = " \t\r\n"


def mutate_texts(*seed_texts: str, count: int = 6_000) -> list[str]:
    """Return copies of the seed texts with up to three random substrings replaced, inserted or deleted."""
    rng, mutated = Random(1), []
    for text in rng.choices(seed_texts, k=count):
        for _ in range(rng.randint(0, 3)):
            numeric_spans = [match.span() for match in re.finditer(r"[-\d.]+", text)]
            position = rng.randint(0, len(text))
            start, end = rng.choice(
                [(position, position + rng.randint(0, 1)), rng.choice(numeric_spans)]
            )
            start, end = rng.choice([(start, end), (start, start), (end, end)])
            text = text[:start] + rng.choice(FUZZ_FRAGMENTS) + text[end:]
        mutated.append(text)
    return mutated


class RawJsonNumber(str):
    """The original text of an unquoted JSON number."""


def parse_json_object(text: str) -> dict | None:
    try:
        # ``int`` raises on the constants NaN and Infinity, which aren't valid JSON.
        value = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_field(text: object, sql_type: str) -> object:
    if not isinstance(text, str) or not re.fullmatch(
        r"[-+.:\deE]+( [:\d]+)?", text, re.ASCII
    ):
        return None
    try:
        if sql_type == "bigint":
            return int(text) if LOWEST <= int(text) <= HIGHEST else None
        if sql_type == "double":
            return float(text) if math.isfinite(float(text)) else None
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return timestamp if str(timestamp) == text else None
    except ValueError:
        return None


def parse_message(payload: str) -> tuple | str:
    """Return the parsed fields, or the rejection reason if the payload is invalid."""
    text = payload.strip(PADDING)
    if text.startswith("{"):
        if (members := parse_json_object(text)) is None:
            return "bad_json"
        values = [members.get(key) for key in JSON_KEYS.values()]
        fields = [
            "" if value is None else value if isinstance(value, RawJsonNumber) else "?"
            for value in values
        ]
        fields[1] = (
            values[1].replace(" ", "?").replace("T", " ")
            if isinstance(values[1], str)
            else ""
        )
    else:
        fields = [part.strip(PADDING) for part in text.split(",")]
        if len(fields) != len(TRANSACTION_FIELDS):
            return "field_count" if text else "empty"
    parsed = list(
        map(
            read_field,
            [*fields[:2], *(part or "0" for part in fields[2:])],
            TRANSACTION_FIELDS.values(),
        )
    )
    return (
        "bad_field"
        if None in parsed
        else (*parsed, None, None)[: len(TRANSACTION_FIELDS)]
    )


def test_parse_lines_matches_reference(spark):
    lines = create_local_dataframe(
        spark, [(text,) for text in mutate_texts(VALID_LINE)], "line_text string"
    )
    for text, *actual in to_sorted_rows(parse_lines(lines)):
        assert actual == list(
            map(read_field, text.split(",") + [None] * 9, TRANSACTION_FIELDS.values())
        ), text


def test_parse_messages_matches_reference(spark):
    payloads = create_local_dataframe(
        spark,
        [
            (text.encode(),)
            for text in mutate_texts(VALID_LINE, VALID_MESSAGE, VALID_MESSAGE)
        ],
        "msg_value binary",
    )
    for payload, _, *actual, reason in to_sorted_rows(parse_messages(payloads)):
        assert (reason or tuple(actual)) == parse_message(payload.decode()), payload


def test_parse_requests_matches_reference(spark):
    bodies = mutate_texts(
        VALID_REQUEST, VALID_REQUEST.replace("13", '"13"').replace("120.5", '"120.5"')
    )
    requests = create_local_dataframe(
        spark, enumerate(bodies), "request_id int, request_body string"
    )
    for body, (_, valid, *actual, _) in zip(
        bodies, to_sorted_rows(parse_requests(requests)), strict=True
    ):
        expected = [
            read_field((parse_json_object(body) or {}).get(key), sql_type)
            for key, sql_type in REQUEST_FIELDS.items()
        ]
        assert (valid, actual) == (
            (False, [None] * 4) if None in expected else (True, expected)
        ), body


def test_extract_first_tokens_matches_reference(spark):
    texts = mutate_texts(
        VALID_MESSAGE,
        '{"a": [1, {"tx_amount": [[], {}]}, "]"], "tx_amount": {"b": null}, "c": -0.5e+3}',
    )
    tokens_df = create_local_dataframe(spark, zip(texts), "text string").selectExpr(
        "text", extract_first_tokens("text", ["tx_amount"])
    )
    for text, actual in tokens_df.collect():
        members = parse_json_object(text)
        assert (actual is None) == (members is None), text
        if members and isinstance(members.get("tx_amount"), RawJsonNumber):
            assert actual == [members["tx_amount"]], text


def test_unused_values_may_exceed_spark_parser_limits(spark):
    fields = (
        17,
        datetime(2024, 2, 29, 23, 59, 50),
        -3,
        8,
        120.5,
        86_400,
        1,
        None,
        None,
    )
    expected = {
        '"tx_amount":{"a":1,"a":2},"tx_\\u0061mount":5': (
            *fields[:4],
            5.0,
            *fields[5:],
        ),
        '"tx_amount":{"a":1,"a":2}': "bad_field",
        f'"other":{"9" * 1200}': fields,
        f'"customer_id":{"9" * 1200}': "bad_field",
        f'"other":{"[" * 1100}{"]" * 1100},"terminal_id":null': (
            *fields[:3],
            0,
            *fields[4:],
        ),
        f'"other":{"[" * 1100}{"]" * 1099}': "bad_json",
    }
    payloads = [
        (index, f"{VALID_MESSAGE[:-1]},{member}}}".encode())
        for index, member in enumerate(expected)
    ]
    parsed = to_sorted_rows(
        parse_messages(
            create_local_dataframe(spark, payloads, "id int, msg_value binary")
        )
    )
    assert [row[-1] or row[3:-1] for row in parsed] == list(expected.values())

    body = f'{VALID_REQUEST[:-1]},"other":{"9" * 1200},"tx_amount":"2.5"}}'
    requests = create_local_dataframe(spark, [(body,)], "request_body string")
    assert to_sorted_rows(parse_requests(requests)) == [
        (True, 13, 7.0, 2.5, 0.25, None)
    ]
