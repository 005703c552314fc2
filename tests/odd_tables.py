"""Small edge-case versions of all input tables, with many ties, duplicates, nulls, extreme values and malformed strings.

All rows are synthetic, including the corrupted lines and payloads.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkrisk.schemas import SCHEMAS
from sparkrisk.sources.tables import table_path

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
BASE_TIME = datetime(2024, 3, 1)

INVALID_INTEGERS = [
    "",
    " 7",
    "7 ",
    "7\r",
    "1.0",
    "1e2",
    "0x1F",
    "٧",
    "12x4",
    "--1",
    "+",
    "NaN",
    str(2**63),
    '"7"',
    "7L",
]
INVALID_AMOUNTS = [
    "",
    " 1.5",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1d",
    "1f",
    "0x1p3",
    ".",
    "1.2.3",
    "1_0",
]
INVALID_TIMESTAMPS = [
    "",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01",
    "2024-3-1 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00.5",
    "2024-03-01 10:00:00Z",
    "0000-01-01 00:00:00",
]
EDGE_CASE_INTEGERS = ["+7", "007", "-0", "-1", str(LOWEST), str(HIGHEST)]
EDGE_CASE_AMOUNTS = ["5", "5.", ".5", "-0.25", "+1.5E3", "1e30"]
FILE_NAMES = [
    "2024-03-01.txt",
    "2024-03-02.txt",
    "2024-03-02.resent.txt",
    "a b+c.txt",
    "über%20.txt",
    "_under.txt",
    "x[1]{2}*:=,.txt",
    "sub/folder.txt",
    "2024-03-03.TXT",
    "2024-03-04.txt.partial",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the input tables with timezone-naive timestamps and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        write_parquet(table_path(str(data_dir), table_name), table_name, rows)
    return str(data_dir)


def write_parquet(path: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the given table's schema."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS[table_name].replace(" timestamp", " timestamp_ntz"))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def generate_all_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "card_transactions": card_transactions(rng),
        "day_file_lines": day_file_lines(rng),
        "result_objects": [
            (key, 1, BASE_TIME)
            for key in ("2024-03-02.parquet/x", "old/2024-03-01.parquet", "a b+c")
        ],
        "tx_messages": tx_messages(rng),
        "scoring_requests": scoring_requests(rng),
        "saved_models": [
            (9, BASE_TIME, -2.0, 0.001, -0.03, 0.01, 0.05),
            (-1, BASE_TIME, 0.0, 0.0, 0.0, 0.0, 0.0),
            (2, BASE_TIME, -1.0, 0.0, 0.0, 0.0, 0.07),
            (5, BASE_TIME, -1.5, 0.0, 0.0, 0.009, 0.0),
        ],
        "order_items": order_items(rng),
        "feature_requests": feature_requests(rng),
        "rental_hours": rental_hours(rng),
        "monitor_batches": [
            (1, datetime(2011, 1, 28, 12), datetime(2011, 2, 14, 5, 30)),
            (2, datetime(2011, 2, 14), datetime(2011, 2, 21, 23)),
            (3, datetime(2012, 1, 1), datetime(2012, 1, 2)),
            (4, datetime(2011, 2, 20), datetime(2011, 2, 10)),
            (-5, datetime(2011, 2, 21, 23), datetime(2011, 2, 21, 23)),
        ],
        "model_runs": model_runs(rng),
        "run_metrics": run_metrics(rng),
        "alert_rules": [
            (1, "alert_counter", 3),
            (2, "alert_counter", 3),
            (3, "zero_answered", 2),
            (4, "Alert_Counter", 1),
            (5, "alert_counter", 0),
            (6, "zero_answered", None),
            (7, None, 1),
        ],
    }


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def card_transactions(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        terminal_id = rng.choice([1, 1, 1, 2, 3, 4, 0, -6])
        is_fraud = terminal_id != 4 and rng.random() < (
            0.5 if terminal_id == 2 else 0.08
        )
        seconds = rng.randrange(10 * 24) * 3600 + rng.choice([0, 3599])
        tx_datetime = BASE_TIME + timedelta(
            seconds=seconds, microseconds=rng.choice([0, 0, 999_999, 120_000])
        )
        rows.append(
            (
                _maybe_edge_case(rng, rng.randrange(400), None, LOWEST, HIGHEST),
                _maybe_edge_case(
                    rng, tx_datetime, None, datetime(1969, 12, 31, 23, 59, 59, 500_000)
                ),
                _maybe_edge_case(rng, rng.randint(1, 9), None, 0, -3, LOWEST),
                _maybe_edge_case(rng, terminal_id, None),
                _maybe_edge_case(
                    rng,
                    rng.randint(1, 20) * (25.0 if is_fraud else 7.5),
                    None,
                    NAN,
                    INF,
                    -INF,
                    0.0,
                    1e60,
                ),
                _maybe_edge_case(rng, seconds, None, -1, -86_400, LOWEST, HIGHEST),
                _maybe_edge_case(rng, seconds // 86_400, None, 99),
                _maybe_edge_case(rng, int(is_fraud), None, 2, -1, 2**40),
                _maybe_edge_case(rng, int(is_fraud), None),
            )
        )
    return (
        rows + rng.choices(rows, k=40) + [(7, BASE_TIME, 1, 1, 7.5, 0, 0, 0, 0)] * 200
    )


def _generate_text_fields(rng: Random) -> list[str]:
    def generate_integer_field(default: int) -> str:
        return (
            rng.choice(INVALID_INTEGERS + EDGE_CASE_INTEGERS)
            if rng.random() < 0.04
            else str(default)
        )

    return [
        generate_integer_field(rng.randrange(60)),
        _maybe_edge_case(
            rng,
            str(BASE_TIME + timedelta(hours=rng.randrange(99))),
            *INVALID_TIMESTAMPS,
        ),
        generate_integer_field(rng.randint(-2, 9)),
        rng.choice(["1", "1", "2", "3", "13", "", "+2"]),
        _maybe_edge_case(
            rng, f"{rng.uniform(1, 300):.2f}", *INVALID_AMOUNTS, *EDGE_CASE_AMOUNTS
        ),
        generate_integer_field(rng.randint(-90_000, 200_000)),
        generate_integer_field(0),
        generate_integer_field(rng.choice([0, 0, 0, 0, 1, 2])),
        generate_integer_field(0),
    ]


def day_file_lines(rng: Random) -> list[tuple]:
    lines = [("comments.txt", "# no data"), ("broken.txt", "nothing,usable")]
    for _ in range(900):
        fields = _generate_text_fields(rng)
        csv_line = ",".join(fields)
        edge_cases = [
            ",".join(fields[: rng.randint(1, 8)]),
            f"{csv_line},extra,",
            f"#{csv_line}",
            f" #{csv_line}",
            "",
            "  ",
            "\t",
        ]
        lines.append(
            (
                rng.choice(FILE_NAMES),
                _maybe_edge_case(rng, csv_line, *edge_cases, ";".join(fields), "," * 8),
            )
        )
    rows = [(3 * index - 50, *line) for index, line in enumerate(lines)]
    return rng.sample(rows, len(rows))


def _generate_json_payload(rng: Random) -> str:
    invalid_timestamps = [None, "2024-03-31 10:00:00", "2024-03-31T24:00:00", 5, ""]
    fields = {
        "tranaction_id": _maybe_edge_case(
            rng, rng.randrange(60), None, "5", 5.5, 2**63
        ),
        "tx_datetime": _maybe_edge_case(
            rng, "2024-03-31T10:00:00", *invalid_timestamps
        ),
        "customer_id": _maybe_edge_case(
            rng, rng.randint(-2, 9), None, "3", 3.0, True, [1], {"a": 1}, LOWEST
        ),
        "terminal_id": _maybe_edge_case(rng, rng.choice([1, 2, 3]), None),
        "tx_amount": _maybe_edge_case(
            rng, round(rng.uniform(1, 300), 2), None, "1.5", 7, 1e30
        ),
        "tx_time_seconds": rng.choice([-1, 0, 86_400]),
        "tx_time_days": 3,
    }
    fields.pop(_maybe_edge_case(rng, "", *fields), None)
    text = json.dumps(fields)
    extra_key_suffixes = [
        ', "terminal_id": 13}',
        ', "terminal_id": null}',
        ', "TX_AMOUNT": "x", "tx_fraud": 1}',
    ]
    suffixes = [*extra_key_suffixes, "} x", "},{}", ""]
    return text if rng.random() < 0.8 else text[:-1] + rng.choice(suffixes)


def tx_messages(rng: Random) -> list[tuple]:
    rows = []
    for index in range(700):
        fields = _generate_text_fields(rng)
        text = _maybe_edge_case(
            rng,
            ",".join(fields),
            " ,\t".join(fields),
            ",".join(fields[:8]),
            ",".join(fields) + ",",
        )
        payload = (_generate_json_payload(rng) if rng.random() < 0.4 else text).encode()
        payload = _maybe_edge_case(
            rng,
            payload,
            None,
            b"",
            b" \r\n\t",
            b"\xff" + payload,
            payload + b"\xc3",
            b"\n" + payload,
        )
        sent_at = BASE_TIME + timedelta(seconds=30 * (index // 2))
        rows.append(
            (index - 5, index // 100, index % 3, index // 3, sent_at, None, payload)
        )
    return rng.sample(rows, len(rows))


def scoring_requests(rng: Random) -> list[tuple]:
    rows = []
    for request_id in range(500):
        pod = rng.choice(["a", "a", "a", "A", "a ", "", "never reset"])
        terminal_id = rng.choice(
            [1, 2, 3, 4] if pod == "never reset" else [1, 2, 3, 4, 5, 6, 13, "13"]
        )
        fields = {
            "terminal_id": _maybe_edge_case(
                rng, terminal_id, None, 13.5, 13.0, "x", 2**63, True, HIGHEST
            ),
            "hour_tx_datetime": _maybe_edge_case(rng, rng.randrange(25), "7", "", [7]),
            "tx_amount": _maybe_edge_case(
                rng, rng.randint(1, 40) * 7.5, "NaN", "1e999", "2.5", -4, None
            ),
            "percent_fraud_on_terminal": rng.choice([0, 0.5, 8.33, 50]),
        }
        text = json.dumps(fields)
        duplicate_key_json = f' \n{text[:-1]},"tx_amount":1}}'
        edge_cases = [
            None,
            "",
            "[]",
            "null",
            f"[{text}]",
            text[:-1],
            text + "}",
            text.upper(),
            duplicate_key_json,
        ]
        received_at = BASE_TIME + timedelta(
            seconds=request_id // 5 + rng.choice([0, 0, -40, 9.999999])
        )
        rows.append(
            (
                request_id,
                received_at,
                pod,
                _maybe_edge_case(
                    rng, text, *edge_cases, json.dumps({"nested": fields})
                ),
            )
        )
    return rng.sample(rows, len(rows))


def _generate_order_time(rng: Random) -> datetime:
    hours = rng.choice([0, 1, 2, 24, 25, 48, 100, -1])
    return datetime(2024, 3, 30, 18) - timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 1])
    )


def order_items(rng: Random) -> list[tuple]:
    rows = [
        (
            order_item_id,
            _maybe_edge_case(rng, rng.choice([1, rng.randrange(60)]), None),
            _maybe_edge_case(rng, _generate_order_time(rng), None),
            rng.choice([None, BASE_TIME, _generate_order_time(rng)]),
            _maybe_edge_case(rng, rng.randint(-2, 9), None),
            _maybe_edge_case(rng, rng.randint(1, 999) / 10, None, NAN),
            rng.choice(["", None, " two\nlines ", "ÄÖ 漢字", "long" * 3000]),
        )
        for order_item_id in range(250)
    ]
    return rows + rng.choices(rows, k=30) + rows[:1] * 100


def feature_requests(rng: Random) -> list[tuple]:
    return [
        (
            lookup_id,
            _maybe_edge_case(rng, rng.choice([1, rng.randrange(70)]), None),
            _maybe_edge_case(rng, _generate_order_time(rng), None),
            rng.choice([0.2, 0.0, 1.0, None]),
        )
        for lookup_id in range(400)
    ]


def rental_hours(rng: Random) -> list[tuple]:
    days = [
        date(2010, 12, 31),
        date(2011, 3, 1),
        *(date(2011, 1, day) for day in (1, 15, 28, 29)),
    ]
    days += [date(2011, 2, day) for day in (13, 14, 21, 22, 28)]
    rows = []
    for reading_id in range(900):
        day = rng.choice(days)
        has_drift = day >= date(2011, 2, 14)
        rentals = rng.randrange(12) + 3 * has_drift
        rows.append(
            (
                reading_id,
                rng.choice([1, 1, 2, 3 + has_drift]),
                day,
                _maybe_edge_case(rng, rng.choice([0, 5, 6, 11, 12, 23]), 24, -1),
                _maybe_edge_case(
                    rng, rng.choice([1, 2, 3, 4] if has_drift else [1, 2, 3]), None
                ),
                day.month,
                3,
                _maybe_edge_case(rng, 0, None),
                _maybe_edge_case(rng, rng.randrange(2), None),
                _maybe_edge_case(rng, 1, None),
                _maybe_edge_case(
                    rng, round(rng.random() + 0.1 * has_drift, 2), None, NAN, INF
                ),
                _maybe_edge_case(rng, rng.random(), -INF),
                None if has_drift else rng.random(),
                rng.choice([0.0, -0.0, 0.1, 0.2]),
                _maybe_edge_case(rng, rentals, None),
                _maybe_edge_case(rng, rentals + rng.randint(-8, 8) / 2, None, NAN, INF),
            )
        )
    return rows


def model_runs(rng: Random) -> list[tuple]:
    def generate_param() -> dict | None:
        key = rng.choice(["reg_param", "elastic_net", "Reg_Param", None])
        return _maybe_edge_case(
            rng,
            {"param_key": key, "param_value": rng.choice(["0.20", " 0.8", "", None])},
            None,
        )

    return [
        (
            run_id,
            rng.choice([1, 1, 1, 2, run_id]),
            None,
            rng.choice(["FINISHED", "FAILED"]),
            BASE_TIME + timedelta(days=rng.randrange(6)),
            None,
            _maybe_edge_case(
                rng, [generate_param() for _ in range(rng.randrange(4))], None
            ),
        )
        for run_id in [LOWEST, HIGHEST, *rng.sample(range(-10, 50), 55)]
    ]


def run_metrics(rng: Random) -> list[tuple]:
    rows = []
    for run_id in [LOWEST, HIGHEST, *range(-10, 50)]:
        base_auc = rng.choice([0.6, 0.7, 0.8])
        noisy_aucs = [
            base_auc + rng.uniform(-0.05, 0.05) for _ in range(rng.choice([2, 5, 30]))
        ]
        aucs = rng.choice(
            [
                [],
                [base_auc],
                [base_auc] * 3,
                [0.8, 0.9],
                [0.85, 0.85],
                [NAN, INF],
                noisy_aucs,
                [*noisy_aucs, NAN],
            ]
        )
        rows += [(run_id, "roc_auc", auc, 0, BASE_TIME) for auc in aucs]
        for _ in range(rng.randrange(6)):
            key = rng.choice(["train_accuracy", "train_roc_auc", "ROC_AUC", "roc_auc "])
            logged_at = BASE_TIME + timedelta(seconds=rng.randrange(2))
            rows.append(
                (
                    run_id,
                    key,
                    rng.choice([0.5, 0.99, NAN, -INF]),
                    rng.randrange(2),
                    logged_at,
                )
            )
    return rows + [(3, "me", 1.0, 0, BASE_TIME)] * 200
