"""Exact top-k maximum inner product search using columnar branch-and-bound.

Each tile stores its candidates in columnar layout, one row per dimension, and accumulates inner products one block of
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the query's and the
candidate's residual norms. Pairs whose upper bound cannot exceed the query's k-th best score are pruned, and the rest
are compacted so that later blocks read only their columns (de Vries et al., 2002).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, transform

from sparkrisk.llm.texts import named
from sparkrisk.llm.vectors import (
    Vectors,
    to_ids_and_matrix,
    select_top_k_hits,
    search_all_shards,
)

_N_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024

# While more than this fraction of the pairs is active, a dense matrix product is cheaper than gathering them.
_DENSITY_THRESHOLD = 0.08

# Inflate norms by this factor so that rounding error cannot make an upper bound too low.
_ROUNDING_MARGIN = 1 + 1e-9


def quantize(
    table: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Vectors:
    """Quantize each component x to ``floor(scale * x)``, keeping only the vectors that ``Vectors.of`` accepts.

    Vectors whose quantized squared norm exceeds 9e18 are also dropped, since their products could overflow 64 bits.
    """
    scaled = transform(named(vector_column), lambda x: x.cast("double") * float(scale))
    df = table.select(named(id_column).alias("id"), scaled.alias("vector"))
    df = df.selectExpr(
        "id",
        "transform(vector, x -> if(abs(x) <= 3e9, double(floor(x)), NULL)) AS vector",
    )
    return Vectors.of(
        df.where("aggregate(vector, 0D, (mass, x) -> mass + x * x) <= 9e18"),
        "id",
        "vector",
    )


def top_inner_products(
    candidates: Vectors,
    queries: Vectors,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products, or all if there are fewer, for vectors from ``quantize``.

    The columns are ``query_id``, 1-based ``rank``, ``vec_id`` and the integer ``score``. Ties go to the smaller id.
    ``shard_rows`` and ``block_rows`` set the tile size and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    width = max(candidates.width, queries.width)

    def search_tile(shard: pa.Table, block: pa.Table) -> tuple[np.ndarray, ...]:
        (ids, vectors), (query_ids, query_vectors) = to_ids_and_matrix(
            shard, width
        ), to_ids_and_matrix(block, width)
        layout = _TileLayout(query_vectors, vectors)
        columnar, hits = layout.of(ids, vectors), []
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            hits.append(
                _search_top_k(
                    layout.of(query_ids[batch], query_vectors[batch]),
                    columnar,
                    k,
                    skip_own_id,
                )
            )
        return tuple(np.concatenate(parts).astype(np.int64) for parts in zip(*hits))

    hits = search_all_shards(
        *candidates.in_parts(shard_rows, "shard"),
        queries,
        block_rows,
        search_tile,
        "long",
    )
    return select_top_k_hits(hits, k, desc("score"))


class _ColumnarVectors:
    """Vectors in columnar layout, split into dimension blocks, with the residual norm after each block."""

    def __init__(self, ids: np.ndarray, blocks: list[np.ndarray]):
        self.ids, self.blocks = ids, blocks
        cumulative_squares = np.cumsum(
            [np.square(block).sum(axis=0) for block in blocks], axis=0
        )
        self.remaining = (
            np.sqrt(cumulative_squares[-1] - cumulative_squares) * _ROUNDING_MARGIN
        )


class _TileLayout:
    """A tile's dimension order (largest magnitude first, to tighten bounds early) and a dtype that keeps sums exact."""

    def __init__(self, queries: np.ndarray, candidates: np.ndarray):
        squares = np.square(queries), np.square(candidates)
        order = np.argsort(-squares[0].sum(axis=0) * squares[1].sum(axis=0))
        self._blocks = np.array_split(order, min(_N_DIMENSION_BLOCKS, len(order)))
        self._dtype = (
            np.float64
            if max(matrix.sum(axis=1).max() for matrix in squares) < 2**52
            else np.longdouble
        )

    def of(self, ids: np.ndarray, vectors: np.ndarray) -> _ColumnarVectors:
        return _ColumnarVectors(
            ids,
            [
                np.ascontiguousarray(vectors.T[block], self._dtype)
                for block in self._blocks
            ],
        )


def _search_top_k(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, k: int, skip_own_id: bool
) -> tuple[np.ndarray, ...]:
    """Find each query's top ``k``, scanning candidates by ascending id in batches that grow as thresholds stabilize."""
    thresholds = np.full(len(queries.ids), -np.inf, queries.blocks[0].dtype)
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), thresholds[:0]
    start = 0
    while start < len(candidates.ids):
        batch = slice(start, start + min(max(start, 2 * k), _CANDIDATE_BATCH_SIZE))
        rows, columns, scores = map(
            np.concatenate,
            zip(top_k, _prune_candidates(queries, candidates, batch, thresholds)),
        )
        order = np.lexsort((columns, -scores, rows))
        if skip_own_id:
            order = order[queries.ids[rows[order]] != candidates.ids[columns[order]]]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_idx = order[ranks < k]
        kth_idx = order[ranks == k - 1]
        top_k, thresholds[rows[kth_idx]] = (
            rows[top_idx],
            columns[top_idx],
            scores[top_idx],
        ), scores[kth_idx]
        start = batch.stop
    return queries.ids[top_k[0]], candidates.ids[top_k[1]], top_k[2]


def _prune_candidates(
    queries: _ColumnarVectors,
    candidates: _ColumnarVectors,
    run: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query-candidate pairs in the ``run`` slice that exceed the query's threshold, with their scores.

    Ties are pruned, since earlier candidates have smaller ids and win the tie-break.
    """
    block_iter = zip(
        queries.blocks, queries.remaining, candidates.blocks, candidates.remaining
    )
    scores = 0
    for query_block, query_residual, candidate_block, candidate_residual in block_iter:
        scores += query_block.T @ candidate_block[:, run]
        is_active = (
            np.multiply.outer(query_residual, candidate_residual[run]) + scores
            > thresholds[:, None]
        )
        if np.count_nonzero(is_active) <= _DENSITY_THRESHOLD * is_active.size:
            break
    rows, columns = np.nonzero(is_active)
    scores = scores[rows, columns]
    columns = columns + run.start
    for query_block, query_residual, candidate_block, candidate_residual in block_iter:
        scores += np.einsum(
            "dp,dp->p", query_block[:, rows], candidate_block[:, columns]
        )
        is_active = (
            query_residual[rows] * candidate_residual[columns] + scores
            > thresholds[rows]
        )
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return rows, columns, scores
