"""Tests for forest-based nearest neighbour search, using brute-force search as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.forest_search import (
    ForestIndex,
    build_forests,
    find_nearest_neighbours,
    recall,
)
from sparkrisk.llm.queries import approximate_neighbours
from sparkrisk.llm.vectors import Vectors
from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows, with_extra_columns, write_corpus

SCHEMA = "vec_id bigint, embedding array<double>"
HITS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def brute_force_search(matrix: np.ndarray, every: int, k: int = 10) -> list[tuple]:
    hits = []
    for query_id in range(0, len(matrix), every):
        distances = np.sqrt(np.square(matrix - matrix[query_id]).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank + 1, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids)
        ]
    return hits


def make_vectors(spark, matrix: np.ndarray) -> Vectors:
    return Vectors.of(create_local_dataframe(spark, enumerate(matrix.tolist()), SCHEMA))


def test_query_returns_nearest_neighbours_with_exact_distances(spark, small):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_rows(small, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    result_df = approximate_neighbours(spark, small)
    assert result_df.dtypes == create_local_dataframe(spark, [], HITS_SCHEMA).dtypes
    assert to_sorted_rows(result_df) == brute_force_search(matrix, every=100)


def test_recall_on_full_shard_of_random_vectors(spark):
    matrix = np.random.default_rng(1).normal(size=(16_000, 64))
    vectors = make_vectors(spark, matrix)
    index = build_forests(vectors)
    queries = vectors.where("id % 200 = 0")
    exact_df = create_local_dataframe(
        spark, brute_force_search(matrix, every=200), HITS_SCHEMA
    )
    assert (
        recall(find_nearest_neighbours(index, queries, k=10, reach=0), exact_df) < 0.7
    )
    assert recall(find_nearest_neighbours(index, queries, k=10), exact_df) >= 0.9


def test_saved_multi_shard_index_ranks_duplicates_by_id(spark, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(1500, 3))
    matrix[::3] = matrix[0]
    vectors = make_vectors(spark, matrix)
    build_forests(vectors, shard_rows=400).save(str(tmp_path / "index"))
    index = ForestIndex.load(spark, str(tmp_path / "index"))
    assert (index.shards.count(), index.copies.count()) == (4, 499)
    result_df = find_nearest_neighbours(
        index, vectors.where("id % 20 = 0"), k=10, block_rows=30
    )
    assert to_sorted_rows(result_df) == brute_force_search(matrix, every=20)


def test_duplicates_of_equidistant_vectors_are_ranked_together_by_id(spark, as_if_huge):
    matrix = np.array([[0.0], *[[1.0], [-1.0], [5.0]] * 40])
    vectors = make_vectors(spark, matrix)
    result_df = find_nearest_neighbours(
        build_forests(vectors), vectors.where("id % 7 = 0"), k=10
    )
    assert to_sorted_rows(result_df) == brute_force_search(matrix, every=7)


def test_queries_on_clustered_data_probe_few_cells(spark):
    rng = np.random.default_rng(3)
    matrix = rng.permutation(np.repeat(rng.normal(size=(160, 32)), 40, axis=0))
    matrix += rng.normal(scale=0.05, size=matrix.shape)
    vectors = make_vectors(spark, matrix)
    exact_hits = brute_force_search(matrix, every=50)
    index = build_forests(vectors, shard_rows=100)
    queries = vectors.where("id % 50 = 0")
    assert (
        recall(
            find_nearest_neighbours(index, queries, k=10),
            create_local_dataframe(spark, exact_hits, HITS_SCHEMA),
        )
        >= 0.99
    )

    max_radius_df = queries.rows.withColumn(
        "radius", lit(max(distance for *_, distance in exact_hits))
    )
    probe_counts = [
        1 + len(row.cells)
        for row in index.trunk.with_near_cells(max_radius_df).collect()
    ]
    assert len(index.trunk.splits) == 64 and np.mean(probe_counts) < 5


def test_recall_on_random_vectors_with_many_cells_built_from_small_sample(spark):
    matrix = np.random.default_rng(4).normal(size=(8000, 64))
    vectors = make_vectors(spark, matrix)
    exact_df = create_local_dataframe(
        spark, brute_force_search(matrix, every=200), HITS_SCHEMA
    )
    index = build_forests(vectors, shard_rows=250, sample_rows=1024)
    assert len(index.trunk.splits) == 16 and index.shards.count() >= 32
    assert (
        recall(
            find_nearest_neighbours(index, vectors.where("id % 200 = 0"), k=10),
            exact_df,
        )
        >= 0.97
    )


def test_probes_other_cells_when_query_cell_has_too_few_vectors(spark):
    matrix = np.random.default_rng(5).normal(size=(24, 2))
    vectors = make_vectors(spark, matrix)
    result_df = find_nearest_neighbours(
        build_forests(vectors, shard_rows=3), vectors, k=10
    )
    assert to_sorted_rows(result_df) == brute_force_search(matrix, every=1)


def test_handles_edge_case_and_invalid_vectors(spark):
    rows = [
        (1, [3.0]),
        (1, [3.0]),
        (2, [0.0, 4.0]),
        (3, None),
        (4, [None]),
        (5, [np.inf]),
        (None, [3.0]),
    ]
    vectors = Vectors.of(
        with_extra_columns(create_local_dataframe(spark, rows, SCHEMA), "id", "shard")
    )
    index = build_forests(vectors)
    assert to_sorted_rows(find_nearest_neighbours(index, vectors, k=5)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    higher_dim_queries = Vectors.of(
        create_local_dataframe(spark, [(2, [0.0, 4.0, 12.0])], SCHEMA)
    )
    assert to_sorted_rows(
        find_nearest_neighbours(index, higher_dim_queries, k=5, skip_own_id=False)
    ) == [(2, 1, 2, 12.0), (2, 2, 1, 13.0)]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0], 0), (100, [0.0], 0), (200, [], 0)]],
    ids=["empty", "zero vectors"],
)
def test_returns_no_hits_without_candidates(spark, tmp_path, rows):
    assert (
        approximate_neighbours(spark, write_corpus(tmp_path, embeddings=rows)).collect()
        == []
    )
