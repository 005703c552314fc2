"""Tests for exact top-k search, using brute-force inner products as the reference."""

import math
from random import Random

import numpy as np
import pytest

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.exact_search import quantize, top_inner_products
from sparkrisk.llm.queries import exact_top_matches
from sparkrisk.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.llm.corpus import query_duckdb, with_extra_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(x) for x in vector] for vec_id, vector in vectors.items()
    }
    hits = []
    for query_id in sorted(query_ids):
        scores = [
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank + 1, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k])
        ]
    return hits


def test_query_matches_reference_sql(spark, small):
    result_df = exact_top_matches(spark, small)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert "Join" not in get_physical_plan(result_df)
    assert_same_rows(result_df, query_duckdb(small, TOP_INNER_PRODUCTS_SQL))


@pytest.mark.parametrize(
    "tile", [{}, {"shard_rows": 700, "block_rows": 9}], ids=["one tile", "many tiles"]
)
def test_pruning_preserves_top_k_with_ties_and_many_duplicates(spark, tile):
    rng = Random(1)
    vectors = {
        vec_id: [rng.randint(-3, 3) * 0.8**dim * 9 for dim in range(20)]
        for vec_id in range(-50, 3000)
    }
    vectors |= dict.fromkeys(range(0, 3000, 3), vectors[0])
    quantized_df = quantize(
        create_local_dataframe(spark, vectors.items(), SCHEMA), scale=1
    )
    result_df = top_inner_products(
        quantized_df, quantized_df.where("id % 100 = 0"), k=7, **tile
    )
    assert to_sorted_rows(result_df) == brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 7
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_vectors = {
        1: [2.5, -1.5],
        2: [0.0, 0.0],
        3: [],
        4: [1.0, 1.0, 7.0],
        5: [2.0**31 - 1, 3.0],
        6: [2.0**31 - 3, 1.0],
    }
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [np.nan]),
        (10, [-np.inf]),
        (11, [1e300]),
        (None, [1.0]),
    ]
    input_df = create_local_dataframe(
        spark,
        [
            *valid_vectors.items(),
            *valid_vectors.items(),
            (1, [9.0, 9.0]),
            *invalid_rows,
        ],
        SCHEMA,
    )
    quantized_df = quantize(
        with_extra_columns(input_df, "id", "vector", "score"), scale=1
    )
    assert to_sorted_rows(
        top_inner_products(quantized_df, quantized_df, k=20)
    ) == brute_force_search(valid_vectors, list(valid_vectors), 20)


def test_queries_from_another_table_can_match_same_id(spark):
    candidates_df = quantize(
        create_local_dataframe(spark, [(1, [3.0]), (2, [2.0])], SCHEMA), scale=2
    )
    queries_df = quantize(
        create_local_dataframe(spark, [(1, [0.75, 5.0])], SCHEMA), scale=2
    )
    assert to_sorted_rows(
        top_inner_products(candidates_df, queries_df, k=1, skip_own_id=False)
    ) == [(1, 1, 1, 6)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_hits_without_candidates(spark, rows):
    quantized_df = quantize(create_local_dataframe(spark, rows, SCHEMA), scale=1)
    assert top_inner_products(quantized_df, quantized_df, k=3).collect() == []
