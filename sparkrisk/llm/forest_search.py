"""Approximate nearest neighbour search using forests of random-projection trees.

A ``Trunk`` partitions the vector space into cells, and large cells are hash-partitioned into shards. Each vector
belongs to one shard, and each shard has its own forest. A tree splits each node at the median projection onto a random
direction, with one orthogonal direction per level (Hyvönen et al., 2016). A query traverses all trees of a forest
using a single priority queue, ordered by the squared distance to the splitting planes that separate a branch from the
query. Candidates from the visited leaves are ranked by exact distance.

A query searches its own cell first. The k-th distance found there is the search radius for probing other cells.
There is no fixed candidate budget. The search continues while a branch could plausibly improve on the current k-th
best result, so it finishes quickly in dense regions and takes longer in sparse ones.
"""

from __future__ import annotations

import heapq
import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    row_number,
)

from sparkrisk.frames import create_local_dataframe, collect_aggregates
from sparkrisk.llm.tasks import repartition_by_group
from sparkrisk.llm.texts import lengths_to_offsets
from sparkrisk.llm.trunk import ROUNDING_TOLERANCE, Trunk, random_directions
from sparkrisk.llm.vectors import (
    TileSearch,
    Vectors,
    to_ids_and_matrix,
    select_top_k_hits,
    search_tiles,
)
from sparkrisk.operators.joins import lookup_join
from sparkrisk.scratch import store

_TRUNK_SCHEMA = "width int, directions array<array<double>>, splits array<double>"


@dataclass(frozen=True)
class ForestIndex:
    """A search index: the trunk, one ``forest`` per ``cell`` and ``shard``, and the ids of duplicate vectors."""

    trunk: Trunk
    shards: DataFrame
    copies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestIndex:
        """Load an index written by ``save``."""
        dim, directions, splits = spark.read.parquet(f"{path}/trunk").first()
        trunk = Trunk(np.reshape(directions, (-1, dim)), np.array(splits))
        return cls(
            trunk,
            spark.read.parquet(f"{path}/shards"),
            spark.read.parquet(f"{path}/copies"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. The trunk is written last, so a partial index can't be loaded."""
        self.shards.write.parquet(f"{path}/shards")
        self.copies.write.parquet(f"{path}/copies")
        trunk_row = (
            self.trunk.directions.shape[1],
            self.trunk.directions.tolist(),
            self.trunk.splits.tolist(),
        )
        create_local_dataframe(
            self.shards.sparkSession, [trunk_row], _TRUNK_SCHEMA
        ).write.parquet(f"{path}/trunk")


def build_forests(
    vectors: Vectors,
    n_trees: int = 32,
    leaf_rows: int = 32,
    shard_rows: int = 16_384,
    sample_rows: int = 262_144,
    seed: int = 0,
) -> ForestIndex:
    """Index all vectors. Only the trunk is fitted on a sample (about ``sample_rows``, at most one cell per 64 rows).

    The index is deterministic for the given vectors and parameters. Vectors are deduplicated before the trees are
    built, so duplicates don't increase the search cost.
    """
    dim = vectors.width

    def build_shard_forest(shard: pa.Table) -> pa.Table:
        forest = _Forest.plant(
            *to_ids_and_matrix(shard, dim),
            n_trees,
            leaf_rows,
            np.random.default_rng(seed),
        )
        return pa.table(
            {
                "cell": shard["cell"][:1],
                "shard": shard["shard"][:1],
                "forest": [forest.to_bytes()],
            }
        )

    distinct_vectors, duplicates = vectors.split_copies()
    trunk = Trunk.fit(
        distinct_vectors, shard_rows, sample_rows, np.random.default_rng(seed + 1)
    )
    with_cell = trunk.with_own_cell(distinct_vectors.rows)
    n_shards = _aggregate_by_cell(with_cell, f"ceil(count(1) / {shard_rows})")
    shard_offsets = lengths_to_offsets(list(n_shards.values())).tolist()
    cells = create_local_dataframe(
        with_cell.sparkSession,
        zip(n_shards, n_shards.values(), shard_offsets),
        "cell int, n int, first long",
    )
    sharded = with_cell.join(broadcast(cells), "cell", "left").withColumn(
        "shard", expr("int(pmod(xxhash64(id), n))")
    )
    shards = repartition_by_group(
        sharded, shard_offsets[-1], col("first") + col("shard")
    ).groupBy("task", "cell", "shard")
    return ForestIndex(
        trunk,
        store(
            shards.applyInArrow(
                build_shard_forest, "cell int, shard int, forest binary"
            )
        ),
        duplicates,
    )


def find_nearest_neighbours(
    index: ForestIndex,
    queries: Vectors,
    k: int,
    reach: float = 0.45,
    skip_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query, or all vectors if there are fewer.

    The output columns are ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties
    go to the smaller id. A neighbour at distance r is about ``r / sqrt(width)`` away along a random direction. Branches
    are searched up to ``reach`` times that distance, so a larger ``reach`` trades speed for recall.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search_k = k + 1 if skip_own_id else k
    hits = _expand_duplicates(
        store(_find_nearest_distinct(index, queries, search_k, reach, block_rows)),
        index.copies,
        search_k,
    )
    return select_top_k_hits(
        hits.where("query_id != vec_id") if skip_own_id else hits, k, asc("score")
    )


def recall(approx_hits: DataFrame, exact_hits: DataFrame) -> float | None:
    """Return the fraction of exact hits retrieved, matched on ``query_id`` and ``vec_id``; None without exact hits."""
    flagged = approx_hits.selectExpr("query_id", "vec_id", "1 AS is_found")
    return collect_aggregates(
        exact_hits.join(flagged, ["query_id", "vec_id"], "left"),
        share="avg(coalesce(is_found, 0))",
    )["share"]


def _find_nearest_distinct(
    index: ForestIndex, queries: Vectors, k: int, reach: float, block_rows: int
) -> DataFrame:
    """Find each query's ``k`` nearest distinct vectors, probing its own cell and then cells within the search radius."""
    query_dim = queries.width

    def search_shard(shard: pa.Table, block: pa.Table) -> tuple[np.ndarray, ...]:
        forest = _Forest.from_bytes(shard["forest"][0].as_py())
        hits = []
        block = block.sort_by("id")
        query_ids, vectors = to_ids_and_matrix(block, max(query_dim, forest.width))
        for query_id, query, radius in zip(
            query_ids, vectors, block["radius"].to_numpy()
        ):
            ids, distances = forest.search(query, k, radius, reach)
            hits.append((np.full(len(ids), query_id), ids, distances))
        return tuple(map(np.concatenate, zip(*hits)))

    own_cell_probes = index.trunk.with_own_cell(queries.rows).withColumn(
        "radius", lit(math.inf)
    )
    own_cell_hits = store(
        select_top_k_hits(
            _search_cells(index, own_cell_probes, block_rows, search_shard),
            k,
            asc("score"),
        )
    )

    radii = own_cell_hits.where(col("rank") == k).selectExpr(
        "query_id AS id", "score AS radius"
    )
    with_radius = queries.rows.join(radii, "id", "left").fillna({"radius": math.inf})
    nearby_probes = store(index.trunk.with_near_cells(with_radius)).selectExpr(
        "id", "vector", "radius", "explode(cells) AS cell"
    )
    return select_top_k_hits(
        own_cell_hits.drop("rank").union(
            _search_cells(index, nearby_probes, block_rows, search_shard)
        ),
        k,
        asc("score"),
    )


def _expand_duplicates(hits: DataFrame, duplicates: DataFrame, k: int) -> DataFrame:
    """Add each hit's duplicates that could rank in the top ``k``. Each task applies the limit before the shuffle."""
    ranked = duplicates.withColumn(
        "place", row_number().over(Window.partitionBy("original").orderBy("id"))
    )
    top_duplicates = ranked.where(col("place") < k).groupBy(
        col("original").alias("vec_id")
    )
    joined = lookup_join(
        hits, top_duplicates.agg(collect_list("id").alias("ids")), ["vec_id"]
    )
    return joined.selectExpr(
        "query_id",
        "explode(concat(array(vec_id), coalesce(ids, array()))) AS vec_id",
        "score",
    )


def _aggregate_by_cell(df: DataFrame, agg_expr: str) -> dict[int, int]:
    """Collect an aggregate for each non-empty cell. The result size is bounded by the trunk's cell count."""
    return dict(sorted(df.groupBy("cell").agg(expr(agg_expr).cast("int")).collect()))


def _search_cells(
    index: ForestIndex, probes: DataFrame, block_rows: int, search_fn: TileSearch
) -> DataFrame:
    """Search every shard of each probed ``cell``, batching queries into blocks. Unprobed cells aren't shuffled."""
    n_shards = _aggregate_by_cell(index.shards, "max(shard) + 1")
    n_blocks = _aggregate_by_cell(probes, f"ceil(count(1) / {block_rows})")
    sizes = [
        (cell, n_shards[cell], n_blocks[cell]) for cell in n_shards if cell in n_blocks
    ]
    tile_offsets = lengths_to_offsets(
        [shards * blocks for _, shards, blocks in sizes]
    ).tolist()
    tile_layout = [(*size, offset) for size, offset in zip(sizes, tile_offsets)]

    def assign_tiles(df: DataFrame, **column_exprs: str) -> DataFrame:
        cells = create_local_dataframe(
            df.sparkSession,
            tile_layout,
            "cell int, n_shards int, n_blocks int, first long",
        )
        replicated = df.join(broadcast(cells), "cell").withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        )
        return replicated.selectExpr(
            *df.columns, "first + bigint(shard) * n_blocks + block AS tile"
        )

    shards = assign_tiles(index.shards, block="explode(sequence(0, n_blocks - 1))")
    blocks = assign_tiles(
        probes,
        block="pmod(xxhash64(id), n_blocks)",
        shard="explode(sequence(0, n_shards - 1))",
    )
    return search_tiles(shards, blocks, tile_offsets[-1], search_fn, "double")


@dataclass(frozen=True)
class _Forest:
    """Complete binary trees over one shard, in heap layout: the root is node 1, and node n has children 2n and 2n + 1."""

    ids: np.ndarray
    vectors: np.ndarray  # float32 if the downcast is lossless
    directions: np.ndarray  # indexed by tree and level
    splits: np.ndarray  # indexed by tree and internal node
    leaves: np.ndarray  # row indices into vectors, indexed by tree and leaf

    @classmethod
    def plant(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_rows: int,
        rng: np.random.Generator,
    ) -> _Forest:
        depth = max(1, math.ceil(math.log2(len(ids) / leaf_rows)))
        directions = np.array(
            [random_directions(depth, vectors.shape[1], rng) for _ in range(n_trees)]
        )
        splits = np.zeros((n_trees, 1 << depth))
        leaves = []
        for tree in range(n_trees):
            # Pad by repeating a few vectors so that all nodes at a level have the same size.
            members = np.resize(
                rng.permutation(len(ids)), math.ceil(len(ids) / (1 << depth)) << depth
            )
            for level, projections in enumerate(directions[tree] @ vectors.T):
                members = members.reshape(1 << level, -1)
                members = np.take_along_axis(
                    members, np.argsort(projections[members], axis=1), axis=1
                )
                middle = members.shape[1] // 2
                splits[tree, 1 << level : 2 << level] = projections[
                    members[:, middle - 1 : middle + 1]
                ].mean(axis=1)
            leaves.append(members.reshape(1 << depth, -1))
        with np.errstate(over="ignore"):
            vectors_f32 = vectors.astype(np.float32)
        stored_vectors = (
            vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors
        )
        return cls(
            ids,
            stored_vectors,
            directions,
            splits,
            np.array(leaves, np.min_scalar_type(len(ids))),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> _Forest:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def search(
        self, query: np.ndarray, k: int, radius: float, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to ``k`` approximate nearest neighbours within ``radius``."""
        query, residual_sq_norm = (
            query[: self.width],
            np.square(query[self.width :]).sum(),
        )
        projections = (self.directions @ query).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        is_unvisited = np.ones(len(self.ids), bool)
        neighbours = np.empty(0, np.int64)
        distances = np.empty(0)
        tolerance = ROUNDING_TOLERANCE * (query @ query)
        while queue and queue[0][0] <= (
            max_sq_dist := self._gap_within(radius, reach) + tolerance
        ):
            visited_leaves = []
            while (
                queue
                and queue[0][0] <= max_sq_dist
                and len(visited_leaves) < len(projections)
            ):
                visited_leaves.append(self._next_leaf(queue, projections, max_sq_dist))
            candidates = np.concatenate(visited_leaves)
            candidates = np.unique(candidates[is_unvisited[candidates]])
            is_unvisited[candidates] = False

            exact_distances = np.sqrt(
                np.square(self.vectors[candidates] - query).sum(axis=1)
                + residual_sq_norm
            )
            neighbours = np.concatenate([neighbours, candidates])
            distances = np.concatenate([distances, exact_distances])
            top_k = np.lexsort((neighbours, distances))[
                : min(k, np.count_nonzero(distances <= radius))
            ]
            neighbours = neighbours[top_k]
            distances = distances[top_k]
            if len(neighbours) == k:
                radius = distances[-1]
        return self.ids[neighbours], distances

    def _gap_within(self, radius: float, reach: float) -> float:
        return (reach * radius) ** 2 / self.width if radius < math.inf else math.inf

    def _next_leaf(
        self, queue: list[tuple], projections: list[list[float]], max_sq_dist: float
    ) -> np.ndarray:
        """Pop the nearest branch and descend to the leaf on the query's side, enqueuing siblings within the bound."""
        sq_dist, tree, node = heapq.heappop(queue)
        for projection in projections[tree][node.bit_length() - 1 :]:
            margin = projection - self.splits.item(tree, node)
            node = 2 * node + (margin > 0)
            if (sibling_sq_dist := sq_dist + margin * margin) <= max_sq_dist:
                heapq.heappush(queue, (sibling_sq_dist, tree, node ^ 1))
        return self.leaves[tree, node - self.leaves.shape[1]]
