"""Pack documents into training sequences with little padding, splitting only those that exceed the sequence length.

Documents are tokenized and chunked without a shuffle. The chunks are then hash-partitioned into groups of bounded
size, and each group is bin-packed by ``bin_completion``. A group has thousands of sequences and the same length
distribution as the corpus, so packing groups independently leaves about one half-empty sequence per group. These
underfilled sequences are then repacked together.
"""

from __future__ import annotations

import math
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from tokenizers import AddedToken, Tokenizer

from sparkrisk.frames import collect_aggregates
from sparkrisk.llm.bin_completion import pack_lengths
from sparkrisk.llm.tasks import broadcast_value, repartition_by_group
from sparkrisk.llm.texts import (
    to_binary_array,
    concatenate_lists,
    map_texts,
    named,
    lengths_to_offsets,
    to_utf8_bytes,
)
from sparkrisk.operators.joins import lookup_join
from sparkrisk.scratch import store

_ID_BYTES = 4
_BATCH_BYTES = 2 << 20
_REMEMBERED_BYTES = 16 << 20
_WORD_BATCH_SIZE = 64
_GROUPS_PER_POOL = 64
_PLACEMENT_SCHEMA = "serial long, sequence_id long, offset long"


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full texts with a ``tokenizers`` file, append ``end_id``, and split into chunks of up to ``max_tokens``.

    Returns one row per chunk: ``doc_id``, 0-based ``piece``, ``start`` within the document, ``length``, and ``ids``
    as little-endian 32-bit integers. Only a document's last chunk can be shorter than ``max_tokens``. A null or empty
    text yields one chunk containing only ``end_id``. Rows are not deduplicated, and other columns are dropped.
    """
    encoder_broadcast = broadcast_value(
        documents.sparkSession, CachedWordEncoder(tokenizer_path)
    )

    def encode(texts: list[bytes]) -> pa.Array:
        ids = encoder_broadcast().encode(
            [text.decode(errors="replace") for text in texts]
        )
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype("<u4"), offsets[1:], end_id
        )
        return to_binary_array(
            ids_with_eos, _ID_BYTES * (offsets + np.arange(len(offsets)))
        ).cast(pa.binary())

    encoded = map_texts(encode, to_utf8_bytes(text_column), "binary", _BATCH_BYTES)
    chunk_bytes = _ID_BYTES * max_tokens
    return (
        documents.select(named(id_column).alias("doc_id"), encoded.alias("all_ids"))
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, int((length(all_ids) - 1) div {chunk_bytes}))) AS piece",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"substr(all_ids, piece * {chunk_bytes} + 1, {chunk_bytes}) AS ids",
        )
        .withColumns(
            {
                "start": expr(f"piece * {max_tokens}L"),
                "length": expr(f"length(ids) div {_ID_BYTES}"),
            }
        )
        .select("doc_id", "piece", "start", "length", "ids")
    )


def pack_chunks(
    chunks: DataFrame,
    max_tokens: int = 2048,
    group_rows: int = 16_384,
    max_steps: int = 3_000_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, overwriting any columns with those names.

    ``chunks`` must have a ``length`` column; a length above ``max_tokens`` raises ``ValueError``. All other columns are
    preserved. Chunks in a sequence are contiguous from offset 0. Duplicate rows are packed as separate chunks. Rows
    with a null or non-positive length are left unassigned. ``max_steps`` limits each group's search for a packing
    better than best-fit, which is the fallback if none is found.
    """
    passthrough_columns = [
        named(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    key_columns = [
        name for name in ("doc_id", "piece", "length") if name in chunks.columns
    ]
    rows = chunks.select(
        struct(*passthrough_columns).alias("piece"),
        col("length").cast("long"),
        xxhash64(*key_columns).alias("draw"),
        monotonically_increasing_id().alias("serial"),
    )
    rows = store(rows)
    stats = collect_aggregates(
        rows, n_rows="count(1)", longest="coalesce(max(length), 0)"
    )
    if stats["longest"] > max_tokens:
        raise ValueError(
            f"A piece of {stats['longest']} tokens doesn't fit into a sequence of {max_tokens}"
        )
    n_groups = max(1, math.ceil(stats["n_rows"] / group_rows))

    # Rows with duplicate keys would all hash to one group, so distribute them by row id to avoid skew.
    duplicate_keys = (
        rows.groupBy("draw").agg(expr("count(1) AS copies")).where("copies > 1")
    )
    group_id = expr(
        f"pmod(if(copies IS NULL, draw, xxhash64(serial)), {n_groups}) AS group"
    )
    chunk_lengths = lookup_join(
        rows.drop("piece"), duplicate_keys, ["draw"], traffic="copies"
    )
    chunk_lengths = chunk_lengths.select("serial", "length", "draw", group_id)

    def pack_group(group: pa.Table) -> pa.Table:
        # Sort into a total order so that placements are deterministic across task retries.
        group = group.filter(pc.field("length") > 0).sort_by(
            [("draw", "ascending"), ("serial", "ascending")]
        )
        lengths = group["length"].to_numpy()
        sequences, offsets = _compute_placements(lengths, max_tokens, max_steps)
        return pa.table(
            {
                "serial": group["serial"],
                "sequence_id": sequences * n_groups + group["group"].to_numpy(),
                "offset": offsets,
                "length": lengths,
                "is_emptiest": sequences
                == np.bincount(sequences, lengths, minlength=1).argmin(),
            }
        )

    # Only lengths are sent to Python. The chunks, which may carry all their token ids, are joined back afterwards.
    groups = repartition_by_group(chunk_lengths, n_groups, col("group")).groupBy(
        "task", "group"
    )
    placements = groups.applyInArrow(
        pack_group, f"{_PLACEMENT_SCHEMA}, length long, is_emptiest boolean"
    )
    if n_groups > 1:
        placements = _repack_underfilled_sequences(
            store(placements), n_groups, max_tokens, max_steps
        )
    return rows.join(placements, "serial", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, part) -> concat(joined, part)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


class CachedWordEncoder:
    """A wrapper around a ``tokenizers`` tokenizer that caches token ids per word.

    Caching is several times faster, and is valid for tokenizers that drop whitespace and never merge across it.
    Tokenizers that preserve whitespace bypass the cache and encode full texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._ids_of(
            [" One, two\t 3\r\n\v\ffour ", "One,", "two", "3", "four"]
        )
        self._is_wordwise = text_ids == list(chain(*word_ids))
        if self._is_wordwise:
            # Words never contain a newline, so it can serve as a separator token when encoding words in batches.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._is_wordwise:
            return pa.array(
                [self._ids_of([text])[0] for text in texts], pa.list_(pa.int32())
            )
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = word_lists.values.dictionary_encode()
        return concatenate_lists(
            self._look_up(words.dictionary).take(words.indices),
            word_lists.offsets.to_numpy(),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_newer_half()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        return self._ids.take(cache_indices)

    def _remember(self, words: pa.Array) -> None:
        batch_texts = (
            "\n".join(batch) + "\n"
            for batch in batched(words.to_pylist(), _WORD_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids_of([text])[0] for text in batch_texts),
            np.int32,
        )
        is_sep = ids == self._tokenizer.token_to_id("\n")
        offsets = np.append(0, np.flatnonzero(is_sep) - np.arange(len(words)))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_sep]),
            ]
        )
        self._words = pa.concat_arrays([self._words, words])

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache. Frequent words appear early, so later entries are less likely to recur."""
        n_retained = len(self._words) // 2
        # Copy the data, since a slice alone would keep the full buffers in memory.
        self._words, self._ids = (
            pa.concat_arrays([column[:n_retained]])
            for column in (self._words, self._ids)
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def _repack_underfilled_sequences(
    placements: DataFrame, n_groups: int, capacity: int, max_steps: int
) -> DataFrame:
    """Repack the least-filled sequences of adjacent groups together when that reduces the sequence count."""

    def repack(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        existing_ids = np.unique(pool["sequence_id"].to_numpy())
        sequences, offsets = _compute_placements(
            pool["length"].to_numpy(), capacity, max_steps
        )
        if sequences.max() + 1 >= len(existing_ids):
            return pool.select(["serial", "sequence_id", "offset"])
        return pa.table(
            {
                "serial": pool["serial"],
                "sequence_id": existing_ids[sequences],
                "offset": offsets,
            }
        )

    pools = placements.where("is_emptiest").withColumn(
        "pool", expr(f"sequence_id % {n_groups} div {_GROUPS_PER_POOL}")
    )
    repacked = pools.groupBy("pool").applyInArrow(repack, _PLACEMENT_SCHEMA)
    return placements.where("NOT is_emptiest").select(repacked.columns).union(repacked)


def _compute_placements(
    lengths: np.ndarray, capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the lengths and return each chunk's sequence index and offset within that sequence."""
    bins = pack_lengths(lengths.tolist(), capacity, max_steps)
    chunks_per_bin = [len(bin_items) for bin_items in bins]
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_bins = np.repeat(np.arange(len(bins)), chunks_per_bin)
    global_offsets = lengths_to_offsets(slot_lengths)
    slot_offsets = (
        global_offsets[:-1]
        - global_offsets[lengths_to_offsets(chunks_per_bin)][slot_bins]
    )

    # Chunks of equal length are interchangeable, so assign the n-th shortest chunk to the n-th shortest slot.
    chunk_order = np.argsort(lengths, kind="stable")
    slot_order = np.argsort(slot_lengths, kind="stable")
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequences[chunk_order], offsets[chunk_order] = (
        slot_bins[slot_order],
        slot_offsets[slot_order],
    )
    return sequences, offsets
