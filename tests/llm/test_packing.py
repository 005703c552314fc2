"""Tests for sequence packing, checking bin counts against exhaustive search and tokens against ``tokenizers``."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate, chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm import packing
from sparkrisk.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from sparkrisk.llm.packing import (
    CachedWordEncoder,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from sparkrisk.llm.queries import packed_documents
from sparkrisk.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_extra_columns,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def encode_with_reference(
    texts: list[str | None], tokenizer_file: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        encoded.ids
        for encoded in reference_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def min_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]


def count_sequences(rows: list[Row], capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_search_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = Random(1), 0
    for _ in range(600):
        capacity = rng.choice([12, 31, 100])
        low, high = rng.choice(
            [
                (1, capacity),
                (capacity // 6, capacity // 2),
                (capacity // 4, capacity // 2),
            ]
        )
        lengths = [rng.randint(low, high) for _ in range(rng.randint(6, 10))]
        bins = pack_lengths(lengths, capacity, 10**6)
        min_bins = min_bin_count(lengths, capacity)
        assert (
            sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= capacity
        )
        assert lower_bound(lengths, capacity) <= min_bins == len(bins), lengths
        n_improved += min_bins < len(best_fit_decreasing(lengths, capacity))
    assert n_improved > 10


def test_search_falls_back_to_best_fit_at_step_limit():
    lengths = [40, 30, 30] * 2000
    assert (
        len(pack_lengths(lengths, 100, max_steps=50))
        == len(best_fit_decreasing(lengths, 100))
        == 2334
    )
    assert len(pack_lengths(lengths, 100, max_steps=10**6)) == 2000


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [0, 2000, 10**9])
def test_cached_encoder_matches_reference(monkeypatch, name, memory):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", memory)
    rng = Random(2)
    encoder = CachedWordEncoder(get_tokenizer_path(name))
    fragments = [*EDGE_CASE_TEXTS[1:], *" \n\x1c\u0301'sΣ1.", "\u1100", "\u1161"]
    for batch_size in (1, 50, 50):
        texts = [
            "",
            *("".join(rng.choices(fragments, k=6)) for _ in range(batch_size - 1)),
        ]
        assert encoder.encode(texts).to_pylist() == encode_with_reference(texts, name)


def test_encoder_cache_stays_bounded_with_unique_words(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 50_000)
    encoder = CachedWordEncoder(get_tokenizer_path("word_bpe_49k.json"))
    baseline_bytes = pa.total_allocated_bytes()
    for batch in range(100):
        encoder.encode([" ".join(f"w{batch}x{i}" for i in range(200))])
        assert pa.total_allocated_bytes() - baseline_bytes < 100_000


def test_query_packs_all_tokens_into_fewest_sequences(spark, small):
    documents = read_rows(small, "documents")
    expected = []
    for document, ids in zip(
        documents, encode_with_reference([row["text"] for row in documents])
    ):
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            chunk = np.array([*ids, 0][start : start + 2048], "<u4")
            expected.append(
                (document["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
    packed_df = packed_documents(spark, small)
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, generate_text(Random(3), 2000)]
    documents_df = with_extra_columns(make_documents(spark, texts), "ids", "piece")
    packed_df = pack_chunks(
        tokenize_and_chunk(
            documents_df, get_tokenizer_path(WORD_TOKENIZER_FILE), 16, end_id=7
        ),
        16,
        group_rows=100,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("doc_id", "piece").collect()
    restored = defaultdict(list)
    for row in rows:
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert list(restored.values()) == [
        [*ids, 7] for ids in encode_with_reference(texts)
    ]
    assert count_sequences(rows, 16) == len(sequences)


def test_duplicate_rows_are_distributed_across_groups(spark):
    rows = [(None, 0, 5)] * 4000 + [(1, 0, None), (2, 0, 0)]
    chunks_df = create_local_dataframe(
        spark, rows, "doc_id bigint, piece int, length int"
    )
    packed_df = pack_chunks(
        with_extra_columns(chunks_df, "offset", "group"), max_tokens=10, group_rows=501
    )
    assert count_sequences(packed_df.where("length > 0").collect(), 10) == 2000
    assert packed_df.where("sequence_id IS NULL AND group = 'mine'").count() == 2
    # Sequence IDs are assigned round-robin across the eight groups.
    assert max(
        size
        for _, size in packed_df.groupBy(packed_df.sequence_id % 8).count().collect()
    ) < 0.2 * len(rows)


def test_small_groups_do_not_increase_sequence_count(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "shiftleft(1, int(id % 4)) AS length"
    )
    rows = pack_chunks(chunks_df, max_tokens=64, group_rows=60).collect()
    assert sorted(row.doc_id for row in rows) == list(range(3000))
    assert count_sequences(rows, 64) == math.ceil(750 * (1 + 2 + 4 + 8) / 64)


def test_rejects_chunk_longer_than_max_tokens(spark):
    with pytest.raises(ValueError, match="doesn't fit"):
        pack_chunks(create_local_dataframe(spark, [(11,)], "length int"), max_tokens=10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE)
            )
        ).collect()
        == []
    )
