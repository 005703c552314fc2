"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

1. Compute a 64-bit fingerprint for each text. Exact duplicates share one, so only distinct fingerprints are compared.
2. Shard the fingerprints. Two fingerprints within Hamming distance r match on at least one of r + 1 bit bands, so
   sharding once per band co-locates every matching pair. Skewed shards are split into chunks, and each pair of
   chunks becomes a separate work unit.
3. Within a work unit, group the fingerprints into tiles by popcount. Skip tile pairs whose popcounts differ by more
   than r, and compare the rest exhaustively using XOR and popcount.
4. Emit a spanning forest per work unit instead of all pairs, and merge the forests into connected components in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from sparkrisk.llm.components import connected_components, local_connected_components
from sparkrisk.llm.texts import ROW_KEY, map_texts, named, build_row_key, to_utf8_bytes
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.rows import deduplicate_by_min
from sparkrisk.scratch import store

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_TILE_ROWS = 256


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces, and every occurrence counts. A text shorter than
    ``shingle_words`` is treated as a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed long) and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest
    id in the connected component. Null and empty texts have fingerprint 0 and are linked like any other. Null ids are
    ignored when choosing ``component_id``, so it is null only if every id in the component is null.
    """
    members = _assign_components(
        documents, id_column, text_column, shingle_words, max_distance
    )
    stats = members.groupBy("component").agg(
        expr("min(doc_id) AS first_id"), expr("count(1) AS size")
    )
    members_with_stats = lookup_join(
        members, stats.where("size > 1"), ["component"], traffic="size"
    )
    return members_with_stats.selectExpr(
        "doc_id", "fingerprint", "coalesce(first_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of ``near_duplicate_groups``.

    Null ids sort last. Rows with the same id and text are deduplicated.
    """
    members = _assign_components(
        documents, id_column, text_column, shingle_words, max_distance
    )
    members = members.selectExpr("component", "doc_id IS NULL AS is_nameless", *ROW_KEY)
    representatives = deduplicate_by_min(
        members, ["component"], ["is_nameless", *ROW_KEY]
    )
    keyed_docs = documents.select(
        *build_row_key(id_column, text_column), struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(ROW_KEY)
        .join(representatives, ROW_KEY, "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_rows: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components of near-duplicate ``fingerprint`` values.

    Not every matching pair is returned: each component found within a work unit is emitted as a star graph.
    ``shard_rows`` controls the work unit size and does not affect connectivity.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    distinct = store(fingerprints.select("fingerprint").dropna().distinct())
    n_shards = max(1, math.ceil(distinct.count() / shard_rows))
    shards = array(
        *(
            pmod(xxhash64(key), lit(n_shards))
            for key in _build_band_keys(max_distance + 1)
        )
    )
    sharded = distinct.select("fingerprint", posexplode(shards).alias("band", "shard"))

    n_chunks = expr(f"int(ceil(count(1) / {2 * shard_rows})) AS n_pieces")
    skewed_shards = sharded.groupBy("band", "shard").agg(n_chunks).where("n_pieces > 1")
    work_units = (
        lookup_join(sharded, skewed_shards, ["band", "shard"])
        .fillna({"n_pieces": 1})
        .withColumn("piece", expr("pmod(hash(fingerprint), n_pieces)"))
        .withColumn("partner", expr("explode(sequence(0, n_pieces - 1))"))
        .groupBy(
            "band", "shard", least("piece", "partner"), greatest("piece", "partner")
        )
        .agg(
            expr("collect_list(if(piece <= partner, fingerprint, NULL)) AS own"),
            expr("collect_list(if(piece > partner, fingerprint, NULL)) AS others"),
            expr("bool_and(piece = partner) AS is_diagonal"),
        )
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, is_diagonal in zip(
                batch["own"], batch["others"], batch["is_diagonal"].to_pylist()
            ):
                right = None if is_diagonal else right.values.to_numpy()
                yield pa.record_batch(
                    list(
                        _build_spanning_forest(
                            left.values.to_numpy(), right, max_distance
                        )
                    ),
                    ["a", "b"],
                )

    return work_units.select("own", "others", "is_diagonal").mapInArrow(
        build_edges, "a long, b long"
    )


def _assign_components(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's id, row key, fingerprint and ``component``, identified by a representative fingerprint."""

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.array([simhash(text, shingle_words) for text in texts], np.uint64).view(
                np.int64
            )
        )

    df = documents.select(
        named(id_column).alias("doc_id"),
        *build_row_key(id_column, text_column),
        map_texts(compute_fingerprints, to_utf8_bytes(text_column), "long").alias(
            "fingerprint"
        ),
    )
    df = store(df)
    components = connected_components(
        link_fingerprints(df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = lookup_join(df, components, ["fingerprint"])
    return members.withColumn("component", coalesce("component", "fingerprint"))


def _build_band_keys(n_bands: int) -> list[Column]:
    masks = np.array(
        [sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)],
        np.uint64,
    )
    return [
        col("fingerprint").bitwiseAND(lit(mask).cast("long"))
        for mask in masks.view(np.int64).tolist()
    ]


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``left`` with ``right`` (or with itself if None) and return edges from fingerprints to their roots.

    Inputs are sorted for determinism: a retried task must pick the same roots, or mixing attempts could lose edges.
    """
    fingerprints = (
        np.sort(left)
        if right is None
        else np.concatenate([np.sort(left), np.sort(right)])
    )
    bits = fingerprints.view(np.uint64)
    left_tiles = _split_into_tiles(bits, 0, len(left))
    right_tiles = _split_into_tiles(bits, len(left), len(bits))
    src = [np.empty(0, np.int64)]
    dst = [np.empty(0, np.int64)]
    for tile_index, (left_popcount, rows) in enumerate(left_tiles):
        for right_popcount, columns in (
            left_tiles[tile_index:] if right is None else right_tiles
        ):
            if abs(left_popcount - right_popcount) <= max_distance:
                matches = np.flatnonzero(
                    np.bitwise_count(bits[rows, None] ^ bits[columns]) <= max_distance
                )
                src.append(rows[matches // len(columns)])
                dst.append(columns[matches % len(columns)])
    roots = fingerprints[
        local_connected_components(len(bits), np.concatenate(src), np.concatenate(dst))
    ]
    is_non_root = roots != fingerprints
    return fingerprints[is_non_root], roots[is_non_root]


def _split_into_tiles(
    bits: np.ndarray, start: int, stop: int
) -> list[tuple[int, np.ndarray]]:
    """Group ``bits[start:stop]`` by popcount into tiles that fit the CPU cache, as (popcount, indices) pairs."""
    popcounts = np.bitwise_count(bits[start:stop])
    tiles = []
    for popcount in np.unique(popcounts).tolist():
        indices = start + np.flatnonzero(popcounts == popcount)
        tiles += [
            (popcount, indices[offset : offset + _TILE_ROWS])
            for offset in range(0, len(indices), _TILE_ROWS)
        ]
    return tiles
