"""The top levels shared by all trees of a distributed forest, which partition the vector space into cells.

The trunk is a random projection tree that is fitted on a bounded sample and broadcast. It assigns each vector to a
cell for indexing and selects the nearby cells to probe for a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from sparkrisk.llm.tasks import broadcast_value
from sparkrisk.llm.texts import to_list_array, lengths_to_offsets
from sparkrisk.llm.vectors import Vectors, to_dense_matrix

# Squared query-to-hyperplane distances up to this fraction of the query's squared norm count as rounding error.
ROUNDING_TOLERANCE = 1e-24

_SAMPLES_PER_CELL = 64
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Trunk:
    """A complete binary tree with one direction per level. The root is node 1; node n has children 2n and 2n + 1."""

    directions: np.ndarray
    splits: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: Vectors,
        cell_rows: int,
        sample_rows: int,
        rng: np.random.Generator,
    ) -> Trunk:
        """Fit median splits on about ``sample_rows`` vectors, targeting ``cell_rows`` of the full dataset per cell.

        Each cell needs 64 sampled vectors, so the sample size also limits the number of cells.
        """
        target_depth = math.ceil(math.log2(max(1, vectors.n_rows / cell_rows)))
        depth = min(
            target_depth, int(math.log2(max(1, sample_rows / _SAMPLES_PER_CELL)))
        )
        directions = random_directions(depth, vectors.width, rng)
        splits = np.zeros(1 << depth)
        if depth:
            sample = vectors.rows.where(
                pmod(F.hash("id"), lit(math.ceil(vectors.n_rows / sample_rows))) == 0
            )
            projections = to_dense_matrix(
                sample.select(_project_vector_column(directions))
                .toArrow()[0]
                .combine_chunks(),
                depth,
            )
            nodes = np.ones(len(projections), np.int64)
            for projection in projections.T:
                medians = pd.Series(projection).groupby(nodes).median()
                splits[medians.index] = medians
                nodes = 2 * nodes + (projection > splits[nodes])
        return cls(directions, splits)

    def with_own_cell(self, df: DataFrame) -> DataFrame:
        """Add ``cell``, the cell that contains each row's ``vector``."""
        return df.withColumn("cell", self._cells(df, lit(math.nan))[0])

    def with_near_cells(self, df: DataFrame) -> DataFrame:
        """Add ``cells``, the cells other than a row's own that may contain neighbours within its ``radius``."""
        return df.withColumn(
            "cells", F.slice(self._cells(df, col("radius")), 2, len(self.splits))
        )

    def _cells(self, df: DataFrame, radius: Column) -> Column:
        get_trunk = broadcast_value(df.sparkSession, self)
        width = self.directions.shape[1]

        def find_cells(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for vectors, radii in batches:
                for start in range(0, len(radii), _QUERY_BATCH_SIZE):
                    chunk = slice(start, start + _QUERY_BATCH_SIZE)
                    yield get_trunk()._descend(
                        to_dense_matrix(vectors[chunk], width), radii[chunk].to_numpy()
                    )

        return arrow_udf(find_cells, "array<int>")(F.slice("vector", 1, width), radius)

    def _descend(self, vectors: np.ndarray, radii: np.ndarray) -> pa.ListArray:
        """Return each vector's own cell, followed by the nearby cells to probe (none if the radius is NaN).

        A neighbour at distance r is offset by about ``r / sqrt(width)`` along each direction, and lies across at most
        about half of the hyperplanes. The squared distance limit covers that many squared offsets, plus five for slack.
        """
        depth, width = self.directions.shape
        limits = np.square(radii) * (
            depth / 2 + 5
        ) / width + ROUNDING_TOLERANCE * np.square(vectors).sum(axis=1)
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int32)
        sq_distances = np.zeros(len(vectors))
        for projection in _project(vectors, self.directions):
            margins = projection[rows] - self.splits[nodes]
            nodes = 2 * nodes + (margins > 0)
            sibling_sq_distances = sq_distances + np.square(margins)
            probe_sibling = sibling_sq_distances <= limits[rows]
            rows = np.append(rows, rows[probe_sibling])
            nodes = np.append(nodes, nodes[probe_sibling] ^ 1)
            sq_distances = np.append(sq_distances, sibling_sq_distances[probe_sibling])
        cells = nodes[np.argsort(rows, kind="stable")] - len(self.splits)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)).astype(np.int32), cells
        )


def random_directions(n: int, width: int, rng: np.random.Generator) -> np.ndarray:
    """Generate ``n`` random unit vectors, orthogonal within each consecutive block of ``width`` vectors."""
    bases = [
        np.linalg.qr(rng.normal(size=(width, min(n, width))))[0].T
        for _ in range(math.ceil(n / width))
    ]
    return np.concatenate([np.empty((0, width)), *bases])[:n]


def _project(vectors: np.ndarray, directions: np.ndarray) -> list[np.ndarray]:
    """Project vectors onto each direction, avoiding matmul, whose batch-dependent rounding could change their cells."""
    return [(vectors * direction).sum(axis=1) for direction in directions]


def _project_vector_column(directions: np.ndarray) -> Column:
    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            np.column_stack(
                _project(to_dense_matrix(vectors, directions.shape[1]), directions)
            ),
            np.float64,
        )

    return arrow_udf(project, "array<double>")("vector")
