"""Shared vector search utilities: vector validation and tiling. A tile pairs a query block with a candidate shard.

Queries and candidates can both be arbitrarily large, so neither is broadcast. Each tile is a bounded unit of work
for one task and emits only its local top hits.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from sparkrisk.frames import collect_aggregates
from sparkrisk.functions.numeric import is_finite
from sparkrisk.llm.tasks import repartition_by_group
from sparkrisk.llm.texts import named
from sparkrisk.operators.joins import lookup_join
from sparkrisk.scratch import store

# Takes a candidate shard and a query block, and returns query ids, candidate ids and scores.
TileSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]

_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64()}


@dataclass(frozen=True)
class Vectors:
    """A materialized table of ``id`` and ``vector``, with one row per id and at most ``width`` dimensions."""

    rows: DataFrame
    n_rows: int
    width: int

    @classmethod
    def of(
        cls,
        table: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Vectors:
        """Create an instance from the valid vectors in a table.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by
        id, keeping the lexicographically smallest vector. Shorter vectors are treated as zero-padded.
        """
        df = table.select(
            named(id_column).cast("long").alias("id"),
            named(vector_column).alias("vector"),
        )
        valid_df = df.where(f"id IS NOT NULL AND forall(vector, x -> {is_finite('x')})")
        df = store(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))
        return cls(
            df,
            **collect_aggregates(
                df, n_rows="count(1)", width="greatest(1, max(size(vector)))"
            ),
        )

    def where(self, condition: str | Column) -> Vectors:
        """Filter the vectors by a condition on ``id`` and ``vector``."""
        filtered_df = self.rows.where(condition)
        return Vectors(filtered_df, filtered_df.count(), self.width)

    def split_copies(self) -> tuple[Vectors, DataFrame]:
        """Deduplicate vectors, keeping the smallest id, and map each duplicate ``id`` to its ``original`` id."""
        distinct = store(
            self.rows.groupBy("vector").agg(
                expr("min(id) AS original"), expr("count(1) AS n")
            )
        )
        duplicates = lookup_join(
            self.rows, distinct.where("n > 1"), ["vector"], "inner", traffic="n"
        )
        originals = Vectors(
            distinct.selectExpr("original AS id", "vector"),
            distinct.count(),
            self.width,
        )
        return originals, store(
            duplicates.where("id != original").select("original", "id")
        )

    def in_parts(self, rows_per_bucket: int, column: str) -> tuple[DataFrame, int]:
        """Add a hash bucket ``column``, with about ``rows_per_bucket`` rows each, and also return the bucket count."""
        n_buckets = max(1, math.ceil(self.n_rows / rows_per_bucket))
        return (
            self.rows.withColumn(
                column, pmod(xxhash64("id"), lit(n_buckets)).cast("int")
            ),
            n_buckets,
        )


def to_dense_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors of at most ``width`` dimensions to the rows of a zero-padded float64 matrix."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def to_ids_and_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a task's ids in ascending order, and the corresponding vectors as the rows of a float64 matrix."""
    rows = rows.sort_by("id")
    return rows["id"].to_numpy(), to_dense_matrix(
        rows["vector"].combine_chunks(), width
    )


def search_all_shards(
    shards: DataFrame,
    n_shards: int,
    queries: Vectors,
    rows_per_block: int,
    search: TileSearch,
    score_type: str,
) -> DataFrame:
    """Run ``search`` on every combination of candidate shard and query block."""
    blocks, n_blocks = queries.in_parts(rows_per_block, "block")

    def replicate_to_tiles(
        df: DataFrame, replica_column: str, n_replicas: int
    ) -> DataFrame:
        replicated_df = df.withColumn(
            replica_column, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated_df.withColumn(
            "tile", col("shard").cast("long") * n_blocks + col("block")
        )

    shards = replicate_to_tiles(shards, "block", n_blocks)
    blocks = replicate_to_tiles(blocks, "shard", n_shards)
    return search_tiles(shards, blocks, n_shards * n_blocks, search, score_type)


def search_tiles(
    shards: DataFrame,
    blocks: DataFrame,
    n_tiles: int,
    search: TileSearch,
    score_type: str,
) -> DataFrame:
    """Cogroup candidate shards and query blocks by ``tile``, and run ``search`` on each pair."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": _ARROW_TYPES[score_type],
        }
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return schema.empty_table()
        return pa.table(list(search(shard, block)), schema=schema)

    left, right = (
        repartition_by_group(df, n_tiles, col("tile")).groupBy("task", "tile")
        for df in (shards, blocks)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def select_top_k_hits(hits: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Select each query's top ``k`` hits across shards, smaller id first on ties. Tasks prune to ``k`` pre-shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
