"""Tests for substring deduplication against a brute-force count of all word windows."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from sparkrisk.llm import substrings
from sparkrisk.llm.queries import substring_dedup
from sparkrisk.llm.queries_sql import SUBSTRING_DEDUP_SQL
from sparkrisk.llm.substrings import drop_repeated_spans, remove_repeated_spans
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_documents,
    generate_text,
    read_rows,
    with_extra_columns,
    write_corpus,
)


def reference_deduplicate_substrings(texts: list[str], window: int) -> list[list[str]]:
    tokenized = [text.split() for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated


def generate_overlapping_texts(rng: Random, window: int) -> list[str]:
    """Generate texts mixing random words, repeated patterns and roughly window-sized excerpts of earlier texts."""
    texts = [generate_text(rng, 6 * window).split()]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            size = rng.choice([window - 1, window, rng.randint(1, 3 * window)])
            start = rng.randint(0, len(source))
            pattern = generate_text(rng, rng.randint(1, 4)).split()
            excerpt = source[start : start + size]
            repetition = (pattern * size)[: size + 2]
            words += rng.choice([excerpt, generate_text(rng, size).split(), repetition])
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_substring_dedup_matches_reference_sql(spark, tmp_path, tiny):
    long_text = generate_text(Random(1), 70_000)
    texts = [
        *(row["text"] for row in read_rows(tiny, "documents")),
        *EDGE_CASE_TEXTS,
        long_text,
        f"x {long_text[-400:]}",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
    result_df = substring_dedup(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string>"
    )
    assert_same_rows(result_df, query_duckdb(data_dir, SUBSTRING_DEDUP_SQL))


@pytest.mark.parametrize("window", [1, 4, 35])
def test_overlapping_and_periodic_spans_match_reference(spark, window):
    texts = generate_overlapping_texts(Random(window), window)
    rows = (
        remove_repeated_spans(make_documents(spark, texts), window_words=window)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in rows] == reference_deduplicate_substrings(
        texts, window
    )
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in rows)


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "hash_words", lambda words: np.ones(len(words), np.uint64)
    )
    texts = generate_overlapping_texts(Random(0), 6)
    rows = (
        remove_repeated_spans(make_documents(spark, texts), window_words=6)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in rows] == reference_deduplicate_substrings(
        texts, 6
    )


def test_removes_span_shared_by_all_documents_and_reuses_shuffle(
    spark, as_if_huge, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    passage = generate_text(Random(2), 51)
    result_df = remove_repeated_spans(
        make_documents(
            spark, [f"a{doc_id} {passage} z{doc_id}" for doc_id in range(500)]
        )
    )
    assert sorted(row[:2] for row in result_df.collect()) == [
        (doc_id, f"a{doc_id} z{doc_id}") for doc_id in range(500)
    ]
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    texts = [
        "  keep\tthis\n\na b  c then\r\nthat \n",
        "a\nb c x\n\nd e f\n",
        "d e f",
        " left  alone ",
        None,
    ]
    result_df = remove_repeated_spans(
        make_documents(spark, texts), window_words=3
    ).orderBy("doc_id")
    assert [
        (row.text, row.n_words, row.n_removed, row.removed_spans)
        for row in result_df.collect()
    ] == [
        ("  keep\tthis\n\nthen\r\nthat \n", 7, 3, [(2, 5)]),
        ("x", 7, 6, [(0, 3), (4, 7)]),
        ("", 3, 3, [(0, 3)]),
        (" left  alone ", 2, 0, []),
        (None, 0, 0, []),
    ]


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    texts = ["a b c", "a b c", "p q r s", "t p q r", "u v w", None]
    documents_df = with_extra_columns(
        make_documents(spark, texts, [1, 1, 1, None, None, 2]),
        "n_words",
        "rest",
        "id",
        "starts",
    )
    result_df = drop_repeated_spans(documents_df, window_words=3)
    assert result_df.dtypes == documents_df.dtypes
    expected = [(None, "t"), (None, "u v w"), (1, "s"), (2, None)]
    assert to_sorted_rows(result_df.select("doc_id", "text", "n_words")) == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_input(spark):
    result_df = remove_repeated_spans(
        with_extra_columns(make_documents(spark, []), "N_WORDS")
    )
    assert (result_df.collect(), result_df.columns[-4:]) == (
        [],
        ["extras", "n_words", "n_removed", "removed_spans"],
    )
