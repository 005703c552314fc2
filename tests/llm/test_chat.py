"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import DataFrame

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    Role,
    format_turns,
    audit_formatted_turns,
)
from sparkrisk.llm.tables import SCHEMAS, read_corpus_table
from tests.compare import largest_task_share, get_physical_plan, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, with_extra_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}


def make_turns(spark, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS["conversations"])


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return len(turns), transcript_digest, len(assistant_text), assistant_digest


def test_segments_match_hand_computed_values(spark):
    turns_df = make_turns(
        spark,
        [
            (1, 9, "assistant", "</s>[INST] ok"),
            (1, 5, "user", "a\\b"),
            (1, None, "to<s>ol", None),
        ],
    )
    assert [
        row.segments for row in format_turns(turns_df).orderBy("position").collect()
    ] == [
        [("<s>", False), ("[INST]", False), (r"a\\b", False), ("[/INST]", False)],
        [("[REPLY]", False), (r"<\/s>[\INST] ok", True), ("</s>", False)],
        [
            ("[ROLE]", False),
            (r"to<\s>ol", False),
            ("[TEXT]", False),
            ("", False),
            ("[/ROLE]", False),
        ],
    ]


def test_state_machine_detects_all_role_violations(spark, any_size):
    expected = {
        "suaua": {},
        "u": {},
        "s": {1: "bad_end"},
        "au": {1: "bad_start"},
        "uuaa": {2: "bad_order", 4: "bad_order"},
        "uasu": {3: "bad_order"},
        "ut-a": {2: "unknown_role", 3: "unknown_role"},
    }
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    formatted_rows = format_turns(make_turns(spark, rows[::-1])).collect()
    assert len(formatted_rows) == len(rows)
    for row in formatted_rows:
        violations = list(expected.values())[row.conv_id]
        assert (row.violation, row.is_valid) == (
            violations.get(row.position),
            not violations,
        )


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = Random(1)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "[\\INST]",
        "\n",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "[INST]" * 200_000,
        *("".join(rng.choices(fragments, k=5)) for _ in range(500)),
    ]
    turns = [
        (rng.choice([*ROLES.values(), rng.choice(fragments)]), text) for text in texts
    ]
    turns_df = make_turns(
        spark, [(None, turn_number, *turn) for turn_number, turn in enumerate(turns)]
    )
    formatted_df = format_turns(
        with_extra_columns(turns_df, "position", "segments", "state")
    )
    transcript = "".join(
        segment.text
        for row in formatted_df.orderBy("position").collect()
        for segment in row.segments
    )
    assert list(INSTRUCT_TEMPLATE.parse(transcript)) == [
        (role or "", text or "") for role, text in turns
    ]
    assert to_sorted_rows(audit_formatted_turns(formatted_df)) == [
        (None, False, *compute_digests(turns), len(transcript))
    ]


def test_sample_conversations_round_trip_with_one_shuffle(spark, small):
    conversations = {}
    for row in sorted(read_rows(small, "conversations"), key=lambda row: row["turn"]):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    result_df = audit_formatted_turns(
        format_turns(read_corpus_table(spark, small, "conversations"))
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
    expected = sorted(
        (conv_id, True, *compute_digests(turns))
        for conv_id, turns in conversations.items()
    )
    assert [row[:-1] for row in to_sorted_rows(result_df)] == expected


def test_duplicate_turn_numbers_are_kept_in_deterministic_order(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "assistant", "c"),
        (1, 0, "user", "a"),
    ]
    expected = compute_digests(
        [("assistant", "c"), ("user", "a"), ("user", "a"), ("user", "b")]
    )
    assert (
        audit_formatted_turns(format_turns(make_turns(spark, rows))).first()[2:-1]
        == expected
    )


def test_long_conversation_is_distributed_across_tasks(spark, as_if_huge):
    formatted_df = format_turns(
        make_turns(
            spark, [(1, turn, ROLES["ua"[turn % 2]], "text") for turn in range(4000)]
        )
    )
    assert to_sorted_rows(formatted_df.select("position", "is_valid")) == [
        (position + 1, True) for position in range(4000)
    ]
    assert largest_task_share(formatted_df) < 0.25


def test_custom_template_can_train_on_end_marker(spark):
    template = ChatTemplate(
        "{0}",
        {"it's": Role("{a}", "{z}", (), True, True, True, True)},
        ("{1}", "{2}", "{3}"),
    )
    [row] = format_turns(make_turns(spark, [(1, 1, "it's", "{z}")]), template).collect()
    assert (row.is_valid, row.segments[2:]) == (True, [(r"{\z}", True), ("{z}", True)])


@pytest.mark.parametrize("beginning", ["[INST]", "^", "^^", "a\\b", "INST", "]x"])
def test_rejects_ambiguous_templates(beginning):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT_TEMPLATE, beginning=beginning)


def test_empty_input_returns_no_rows(spark):
    assert audit_formatted_turns(format_turns(make_turns(spark, []))).collect() == []
