"""Exact substring deduplication across a corpus, using a compacted De Bruijn graph of word k-mers.

1. Edges. Select each window's minimizer, the k-mer with the lowest hash, where k is about half the window size.
   Identical windows have the same minimizer, and consecutive minimizers are adjacent or overlap. The minimizers,
   about a tenth of all k-mers, therefore form the edges of a sparse De Bruijn graph that misses no duplicates. Each
   text is a walk through the graph, and a node is the overlap of two consecutive edges.
2. Compaction. Aggregate to keep the edges that occur more than once, then self-join them to find the nonbranching
   nodes. Drop the interior edges, and join only the two endpoints of each nonbranching path back to their
   occurrences.
3. Verification. Hash the words at those positions. Each path gets one digest regardless of its length, and each
   window that crosses a path boundary gets its own. A span with a unique digest is a false positive.
4. Removal. Remove the remaining spans from the texts.

The graph hashes only generate candidates: a collision creates a branch, and the span digests determine the result.
To handle skew, frequent passages are pre-aggregated within each task and salted in the one join on their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, expr, struct
from pyspark.sql.types import StructType

from sparkrisk.llm.tasks import prefetch_batches, releasing_memory
from sparkrisk.llm.texts import (
    ROW_KEY,
    to_list_array,
    hash_words,
    map_texts,
    named,
    build_row_key,
    to_utf8_bytes,
    find_word_bounds,
)
from sparkrisk.operators.joins import lookup_join
from sparkrisk.scratch import store

_WINDOW_BATCH_SIZE = 1 << 16
_SPAN_REMOVAL_SCHEMA = (
    "text binary, n_words long, n_removed long, starts array<int>, stops array<int>"
)


def remove_repeated_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = 35,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus, even within the same text.

    Duplicates are detected on the original input, and all occurrences are removed. Words are split on ASCII whitespace
    and compared exactly. Every row is returned with its remaining text and three columns that replace any of the same
    name: ``n_words`` (before removal), ``n_removed``, and ``removed_spans``, the word index ranges from ``start``
    (inclusive) to ``stop`` (exclusive).

    Texts without duplicate spans are unchanged, including whitespace, as are texts that are null, empty or shorter
    than a window. Duplicate rows count as repeated text. Ids are integers and may be null or non-unique.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    layout = _KmerLayout(window_words)
    key = build_row_key(id_column, text_column)
    paths = _locate_paths(
        _build_kmer_edges(
            documents.select(*key, to_utf8_bytes(text_column).alias("text")), layout
        ),
        layout,
    )

    other_columns = [name for name in documents.columns if name != text_column]
    text = named(text_column).cast("string").cast("binary")
    keyed_docs = documents.select(
        *key, text.alias("text"), struct(*map(named, other_columns)).alias("rest")
    )
    # Verification and removal both read all of these columns, so Spark can reuse a single shuffle of the texts.
    docs_with_paths = keyed_docs.join(paths, ROW_KEY, "left")
    cleaned = _remove_spans(
        docs_with_paths.join(
            _find_false_positive_spans(docs_with_paths, layout), ROW_KEY, "left"
        ),
        layout,
    )

    added_columns = {
        "n_words": col("n_words"),
        "n_removed": col("n_removed"),
        "removed_spans": arrays_zip(
            col("starts").alias("start"), col("stops").alias("stop")
        ),
    }
    original_columns = {
        name: col("text").cast("string") if name == text_column else col("rest")[name]
        for name in documents.columns
        if name.lower() not in added_columns
    }
    return cleaned.select(
        *(
            column.alias(name)
            for name, column in (original_columns | added_columns).items()
        )
    )


def drop_repeated_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = 35,
) -> DataFrame:
    """Apply ``remove_repeated_spans``, keeping only the input columns and dropping rows that lose all their words."""
    other_columns = struct(
        *(named(name) for name in documents.columns if name != text_column)
    )
    df = documents.select(
        named(id_column).alias("doc_id"),
        named(text_column).alias("text"),
        other_columns.alias("others"),
    )
    cleaned = remove_repeated_spans(df, window_words=window_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return cleaned.select(
        *(
            (col("text") if name == text_column else col("others")[name]).alias(name)
            for name in documents.columns
        )
    )


@dataclass(frozen=True)
class _KmerLayout:
    """Layout of windows, k-mers and paths within a text. All positions are word offsets."""

    window: int

    @property
    def k(self) -> int:
        return self.window // 2 + 1

    def walk(
        self, text: bytes, multipliers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and start positions of the text's minimizers."""
        word_hashes = hash_words(text.split())
        if len(word_hashes) < self.window:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        kmers = (sliding_window_view(word_hashes, self.k) @ multipliers).view(np.int64)
        windows = sliding_window_view(kmers, self.window - self.k + 1)
        is_minimizer = np.zeros(len(kmers), bool)
        for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            min_offsets = windows[
                batch_start : batch_start + _WINDOW_BATCH_SIZE
            ].argmin(axis=1)
            is_minimizer[batch_start + np.arange(len(min_offsets)) + min_offsets] = True
        return kmers[is_minimizer], np.flatnonzero(is_minimizer)

    def spans_to_verify(
        self, n_words: int, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of candidate spans: paths at least one window long, plus boundary windows.

        A boundary window contains a k-mer of a path but is not contained in any path. Span starts are unique.
        """
        n_windows = n_words - self.window + 1
        is_long = stops - starts >= self.window
        has_path_kmer = _build_coverage_mask(
            n_windows, starts + self.k - self.window, stops - self.k + 1
        )
        is_inside_path = _build_coverage_mask(
            n_windows, starts[is_long], stops[is_long] - self.window + 1
        )
        boundary_starts = np.flatnonzero(has_path_kmer & ~is_inside_path)
        return np.concatenate([starts[is_long], boundary_starts]), np.concatenate(
            [stops[is_long], boundary_starts + self.window]
        )


def _build_kmer_edges(texts: DataFrame, layout: _KmerLayout) -> DataFrame:
    """Return one row per minimizer occurrence: row key, ``start``, ``kmer``, and ``source`` and ``target`` nodes."""
    multipliers = hash_words(
        [b"%d" % position for position in range(layout.k)]
    ) | np.uint64(1)

    def compute_walks(batch: list[bytes]) -> pa.Array:
        kmers, starts = zip(*(layout.walk(text, multipliers) for text in batch))
        return pa.StructArray.from_arrays(
            [to_list_array(kmers, np.int64), to_list_array(starts, np.int32)],
            ["kmers", "starts"],
        )

    walk_expr = map_texts(
        compute_walks, col("text"), "struct<kmers: array<long>, starts: array<int>>"
    )
    walks = store(texts.withColumn("walk", walk_expr).select(*ROW_KEY, "walk.*"))
    # The sentinel distances -1 and -2 mark a text's start and end nodes.
    return walks.selectExpr("*", "posexplode(kmers) AS (step, kmer)").selectExpr(
        *ROW_KEY,
        "starts[step] AS start",
        "kmer",
        "xxhash64(get(kmers, step - 1), kmer, coalesce(starts[step] - get(starts, step - 1), -1)) AS source",
        "xxhash64(kmer, get(kmers, step + 1), coalesce(get(starts, step + 1) - starts[step], -2)) AS target",
    )


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the repeated edges that start (``opens``) or end (``closes``) a nonbranching path."""
    # If an edge's occurrences differ in source or target, substitute a unique node so the join finds no match there.
    repeated = edges.groupBy("kmer").agg(
        expr("count(1) AS n_walks"),
        expr(
            "if(min(source) = max(source), min(source), xxhash64(kmer, -1)) AS source"
        ),
        expr(
            "if(min(target) = max(target), min(target), xxhash64(kmer, -2)) AS target"
        ),
    )
    repeated = store(repeated.where("n_walks > 1"))
    predecessors = repeated.selectExpr("target AS source", "true AS is_continuation")
    successors = repeated.selectExpr("source AS target", "true AS is_continued")
    joined = repeated.join(predecessors, "source", "left").join(
        successors, "target", "left"
    )
    flagged = joined.selectExpr(
        "kmer",
        "n_walks",
        "is_continuation IS NULL AS opens",
        "is_continued IS NULL AS closes",
    )
    return flagged.where("opens OR closes")


def _locate_paths(edges: DataFrame, layout: _KmerLayout) -> DataFrame:
    """Return the path start and stop positions for each text that has a repeated edge.

    A walk always traverses a nonbranching path in full, so a text's n-th start pairs with its n-th stop.
    """
    endpoints = lookup_join(
        edges.drop("source", "target"),
        _find_path_endpoints(edges),
        ["kmer"],
        "inner",
        traffic="n_walks",
    )
    paths = endpoints.groupBy(*ROW_KEY).agg(
        expr("sort_array(collect_set(if(opens, start, NULL))) AS starts"),
        expr(f"sort_array(collect_set(if(closes, start + {layout.k}, NULL))) AS stops"),
    )
    return store(paths)


def _find_false_positive_spans(
    docs_with_paths: DataFrame, layout: _KmerLayout
) -> DataFrame:
    """Return, for each text, the start positions of candidate spans that occur only once in the corpus."""

    @releasing_memory
    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            batch = batch.filter(batch["starts"].is_valid())
            starts = []
            digests = bytearray()
            for text, *path_bounds in zip(
                batch["text"].to_pylist(), batch["starts"], batch["stops"]
            ):
                words = text.split()
                span_starts, span_stops = layout.spans_to_verify(
                    len(words), *map(_positions, path_bounds)
                )
                starts.append(span_starts)
                for start, stop in zip(span_starts.tolist(), span_stops.tolist()):
                    digests += xxhash.xxh3_128_digest(b" ".join(words[start:stop]))
            starts = to_list_array(starts, np.int32)
            digest_halves = np.frombuffer(digests, np.int64)
            keys = batch.select(ROW_KEY).take(starts.value_parent_indices())
            columns = [
                *keys.columns,
                starts.values,
                digest_halves[0::2],
                digest_halves[1::2],
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "start", "high", "low"])

    spans = docs_with_paths.mapInArrow(
        hash_spans, "id long, tag int, start int, high long, low long"
    )
    # A unique span is the only row in its group, so min() recovers its location without a join.
    location_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
    unique_spans = (
        spans.groupBy("high", "low")
        .agg(expr("count(1) AS n"), *location_aggs)
        .where("n = 1")
    )
    return unique_spans.groupBy(*ROW_KEY).agg(collect_list("start").alias("refuted"))


def _remove_spans(verified_docs: DataFrame, layout: _KmerLayout) -> DataFrame:
    @releasing_memory
    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, prefetch_batches(batches)):
            rows = zip(
                batch["text"].to_pylist(),
                batch["starts"],
                batch["stops"],
                batch["refuted"],
            )
            texts, n_words, starts, stops = zip(
                *(
                    _remove_spans_from_text(layout, text, *map(_positions, spans))
                    for text, *spans in rows
                )
            )
            yield pa.record_batch(
                {
                    "text": pa.array(texts, batch["text"].type),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(
                        [
                            sum(row_stops) - sum(row_starts)
                            for row_starts, row_stops in zip(starts, stops)
                        ],
                        pa.int64(),
                    ),
                    "starts": pa.array(starts, pa.list_(pa.int32())),
                    "stops": pa.array(stops, pa.list_(pa.int32())),
                    "rest": batch["rest"],
                }
            )

    return verified_docs.mapInArrow(
        clean_batches,
        StructType.fromDDL(_SPAN_REMOVAL_SCHEMA).add(verified_docs.schema["rest"]),
    )


def _remove_spans_from_text(
    layout: _KmerLayout,
    text: bytes | None,
    path_starts: np.ndarray,
    path_stops: np.ndarray,
    false_positives: np.ndarray,
) -> tuple[bytes | None, int, list[int], list[int]]:
    """Return the remaining text, the original word count, and the starts and stops of the removed spans."""
    word_starts, word_ends = find_word_bounds(text or b"")
    n_words = len(word_starts)
    if not len(path_starts):
        return text, n_words, [], []
    starts, stops = layout.spans_to_verify(n_words, path_starts, path_stops)
    is_repeat = np.isin(starts, false_positives, invert=True)
    boundaries = np.flatnonzero(
        np.diff(
            _build_coverage_mask(n_words, starts[is_repeat], stops[is_repeat]),
            prepend=0,
            append=0,
        )
    )
    starts = boundaries[0::2].tolist()
    stops = boundaries[1::2].tolist()

    # Also remove each span's trailing whitespace, and its leading whitespace if the span ends the text.
    fragments, position = [], 0
    for start, stop in zip(starts, stops):
        if stop < n_words:
            fragments.append(text[position : word_starts[start]])
            position = word_starts[stop]
        else:
            fragments.append(text[position : word_ends[start - 1] if start else 0])
            position = len(text)
    return b"".join([*fragments, text[position:]]), n_words, starts, stops


def _build_coverage_mask(
    size: int, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any ``[start, stop)`` range."""
    n_starts, n_stops = (
        np.bincount(np.clip(bounds, 0, size), minlength=size + 1)
        for bounds in (starts, stops)
    )
    return np.cumsum(n_starts - n_stops)[:size] > 0


def _positions(positions: pa.ListScalar) -> np.ndarray:
    return positions.values.to_numpy() if positions.is_valid else np.empty(0, np.int32)
