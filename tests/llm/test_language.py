"""Tests for language identification, against a naive Bayes reference without feature hashing and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.language import (
    CharNgrams,
    identify_language,
    filter_by_language,
    train_language_model,
)
from sparkrisk.llm.queries import fit_language_model, language_predictions
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_rows,
    with_extra_columns,
    write_corpus,
)

SCHEMA = "text string, lang string"

# Synthetic training examples.
EXAMPLES = [
    ("the cat sat", "en"),
    ("the cat sat", "en"),
    ("then", "en"),
    ("der käse", "de"),
    ("le thé", "fr"),
]


def ngrams(text: str) -> Counter:
    padded = f" {text} "
    return Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )


def posterior(text: str) -> dict[str, float]:
    counts = {
        lang: sum(
            (ngrams(example) for example, label in EXAMPLES if label == lang), Counter()
        )
        for _, lang in EXAMPLES
    }
    vocabulary = set().union(*counts.values())
    joint = {}
    for lang, lang_counts in counts.items():
        known_ngrams = [
            ngram for ngram in ngrams(text).elements() if ngram in vocabulary
        ]
        likelihoods = [
            (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocabulary))
            for ngram in known_ngrams
        ]
        joint[lang] = sum(label == lang for _, label in EXAMPLES) * math.prod(
            likelihoods
        )
    return {lang: value / sum(joint.values()) for lang, value in joint.items()}


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("123", "xx"), ("zzz", None)]
    return train_language_model(
        with_extra_columns(
            create_local_dataframe(spark, EXAMPLES + invalid_rows, SCHEMA), "language"
        ),
        bits=20,
    )


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["e", "se", "lé", "the der", "ж"]
    rows = (
        identify_language(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, posteriors in zip(rows, map(posterior, texts), strict=True):
        assert (row.lang_pred, row.lang_score) == (
            max(posteriors, key=posteriors.get),
            pytest.approx(max(posteriors.values())),
        )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, tmp_path, small
):
    result_df = language_predictions(spark, small)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    documents = read_rows(small, "documents")
    held_out_preds = {
        row.doc_id: row.lang_pred for row in result_df.collect() if row.held_out
    }
    assert (
        np.mean(
            [
                held_out_preds[row["doc_id"]] == row["lang"]
                for row in documents
                if row["doc_id"] in held_out_preds
            ]
        )
        > 0.97
    )

    labels = {row["doc_id"]: row["lang"] for row in documents} | dict.fromkeys(
        held_out_preds, "xx"
    )
    relabelled = [
        (row["doc_id"], row["text"], labels[row["doc_id"]], "", 0) for row in documents
    ]
    assert_same_rows(
        language_predictions(spark, write_corpus(tmp_path, documents=relabelled)),
        result_df,
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    documents_df = with_extra_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "lang_pred", "score"
    )
    for row in identify_language(documents_df, model).collect():
        assert (
            (row.lang_pred == "und")
            == (row.lang_score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
        assert 0 <= row.lang_score <= 1 and row.score == "mine"


def test_counts_ngrams_in_long_text_without_truncation():
    text = "the cat " * 140_000 + "der käse"
    buckets, counts = CharNgrams(3, 20).count(text.encode())
    assert sorted(filter(None, np.bincount(buckets, counts))) == sorted(
        ngrams(text).values()
    )


def test_filter_keeps_documents_in_requested_languages_unchanged(spark, model):
    documents_df = make_documents(spark, ["The cat!", "Der Käse", "42", None])
    assert to_sorted_rows(filter_by_language(documents_df, model)) == [
        (0, "The cat!"),
        (1, "Der Käse"),
    ]
    assert to_sorted_rows(filter_by_language(documents_df, model, ["de"])) == [
        (1, "Der Käse")
    ]


def test_filter_rejects_scripts_unseen_in_training(spark, small):
    # Synthetic test texts.
    unseen_script_texts = [
        "кошка сидит на окне и смотрит во двор",
        "η γάτα κάθεται στο παράθυρο",
        "猫が窓のそばに座っている",
    ]
    corpus_texts = [row["text"] for row in read_rows(small, "documents")[:50]]
    documents_df = make_documents(spark, unseen_script_texts + corpus_texts)
    corpus_model = fit_language_model(spark, small)
    assert to_sorted_rows(filter_by_language(documents_df, corpus_model)) == list(
        enumerate(corpus_texts, len(unseen_script_texts))
    )
    for row in identify_language(
        make_documents(spark, unseen_script_texts), corpus_model
    ).collect():
        assert row.lang_pred in corpus_model.languages and row.lang_score < 0.01


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = train_language_model(
        create_local_dataframe(spark, [("same", "b"), ("same", "a")], SCHEMA)
    )
    assert identify_language(make_documents(spark, ["same"]), tied_model).first()[
        2:
    ] == ("a", 0.5)


def test_language_is_undetermined_without_training_examples(spark, model):
    empty_model = train_language_model(create_local_dataframe(spark, [], SCHEMA))
    assert identify_language(make_documents(spark, ["text"]), empty_model).first()[
        2:
    ] == ("und", 0.0)
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        train_language_model(
            spark.range(600).selectExpr("'text' AS text", "id AS lang")
        )
