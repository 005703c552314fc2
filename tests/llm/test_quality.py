"""Tests for the quality classifier: FTRL updates, held-out accuracy and training data selection."""

import math
import zlib
from random import Random

import numpy as np
import pytest

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.quality import (
    Ftrl,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from sparkrisk.llm.queries import quality_scores
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_extra_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_ftrl_updates_match_hand_computed_values():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.25, l2=1.0)
    state = np.zeros((2, 2))
    features = np.array([0, 1])
    values = np.array([2.0, 0.2])
    learner.learn(state, features, values, 1)
    assert state == pytest.approx(np.array([[-1.0, -0.1], [1.0, 0.01]]))
    assert learner.weights(*state).tolist() == [0.75 / 5, 0.0]

    learner.learn(state, features, values, 0)
    gradient = 2 / (1 + math.exp(-0.3))
    assert state[0, 0] == pytest.approx(
        -1 + gradient - (math.hypot(1, gradient) - 1) / 0.5 * 0.15
    )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, tmp_path, small
):
    scores_df = quality_scores(spark, small)
    assert (
        scores_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = scores_df.collect()
    labels = {row["doc_id"]: row["quality"] for row in read_rows(small, "labels")}
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id), None) for doc_id, label in labels.items()
    ]
    text_only_docs = [
        (row["doc_id"], row["text"], None, None, None)
        for row in reversed(read_rows(small, "documents"))
    ]
    assert_same_rows(
        quality_scores(
            spark,
            write_corpus(tmp_path, documents=text_only_docs, labels=flipped_labels),
        ),
        scores_df,
    )


def test_sharded_training_on_bounded_sample_detects_repetition_of_any_word(spark):
    rng = Random(3)
    texts = [
        generate_text(rng, 40) if doc_id % 2 else f"{generate_text(rng, 1)} " * 40
        for doc_id in range(600)
    ]
    labels_df = create_local_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(-3000, 500)], LABELS_SCHEMA
    )
    model = train_quality_model(
        make_documents(spark, texts), labels_df, max_examples=200, examples_per_shard=50
    )
    filtered_df = filter_by_quality(make_documents(spark, texts), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 600, 2))


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark):
    examples_df = make_documents(
        spark, ["fine text", "fine text", "### !!", None, "fine"], [1, 1, 2, 3, None]
    )
    labels_df = create_local_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 7), (None, 0)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(
        with_extra_columns(examples_df, "label", "id"),
        with_extra_columns(labels_df, "text"),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "fine text " * 50_000,
        "fine text " * 50_000 + "### !! " * 300_000,
    ]
    scored_df = score_quality(
        with_extra_columns(make_documents(spark, texts), "quality_score"), model
    )
    scores = [
        row.quality_score
        for row in scored_df.orderBy("doc_id").select("quality_score").collect()
    ]
    assert (
        all(0 < score < 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[-1] < 0.5 < scores[-2]


def test_score_is_neutral_without_training_examples(spark):
    model = train_quality_model(
        make_documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert (
        score_quality(make_documents(spark, ["any"]), model).first().quality_score
        == 0.5
    )
