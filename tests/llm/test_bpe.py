"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference."""

import hashlib
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm import bpe
from sparkrisk.llm.bpe import ByteBpe, MergeRules, decode_ids, encode_texts
from sparkrisk.llm.queries import bpe_round_trip
from sparkrisk.llm.tables import get_tokenizer_path
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_extra_columns,
)

FUZZ_FRAGMENTS = [
    *" \n\t\u00a0'stdm1é!-a",
    "  ",
    "re",
    "ll",
    "'ve",
    "<|endoftext|>",
    "<|",
    "🙂",
    "...",
    "aaa",
]


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


def encode_with_reference(
    reference_tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in reference_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_digests_match_reference_without_shuffle(spark, small, library):
    documents = read_rows(small, "documents")
    result_df = bpe_round_trip(spark, small)
    expected = [
        (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(row["text"]))
        for row, ids in zip(
            documents,
            encode_with_reference(library, [row["text"] for row in documents]),
        )
    ]
    assert to_sorted_rows(result_df) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result_df)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FUZZ_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_arbitrary_text_batches_match_reference_and_round_trip(
    tokenizer, library, texts
):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert tokenizer.decode(ids) == texts


def test_chunking_and_batching_do_not_change_encoding(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "_PART_CHARS", 20)
    monkeypatch.setattr(bpe, "_BATCH_BYTES", 500)
    texts = [
        "".join(Random(seed).choices(FUZZ_FRAGMENTS, k=5_000)) for seed in range(3)
    ]
    assert tokenizer.encode(texts).to_pylist() == encode_with_reference(library, texts)


def test_encoding_matches_reference_across_unicode_ranges(tokenizer, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    assert tokenizer.encode(texts).to_pylist() == encode_with_reference(library, texts)


def test_edge_case_duplicate_and_long_texts_round_trip(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "=" * 100_001,
        generate_text(Random(1), 100_000),
    ]
    documents_df = with_extra_columns(
        make_documents(spark, texts), "token_ids", "decoded"
    )
    result = (
        decode_ids(encode_texts(documents_df, tokenizer), tokenizer)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["token_ids"].to_pylist() == encode_with_reference(library, texts)
    assert result["decoded"].to_pylist() == [text or "" for text in texts]


def test_decode_handles_invalid_token_sequences(spark, tokenizer, library):
    token_ids = np.random.default_rng(1).integers(90, 256, (300, 6)).tolist()
    assert tokenizer.decode(pa.array(token_ids)) == library.decode_batch(
        token_ids, skip_special_tokens=False
    )
    edge_cases_df = create_local_dataframe(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert to_sorted_rows(decode_ids(edge_cases_df, tokenizer).select("decoded")) == [
        ("",),
        ("",),
        ("ab",),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode_ids(
            encode_texts(make_documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="later merge"):
        MergeRules([(2, 0, 3), (0, 1, 2)])
