"""Connected components for graphs of any size, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from sparkrisk.operators.joins import Lookup, lookup_join
from sparkrisk.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, given edges (``a``, ``b``) of unequal integers.

    Each iteration contracts every node into the lowest-hash member of its neighbourhood and drops the resulting
    self-loops. This removes a constant fraction of the nodes regardless of topology, so even long chains need only a
    logarithmic number of iterations. High-degree nodes are pre-aggregated before each shuffle and salted in each join.
    """
    edges = checkpoint(_deduplicate_edges(edges))
    parent_lookups = []
    while not edges.isEmpty():
        parent_lookups.append(
            parents := Lookup.of(
                _select_parents(edges, seed=len(parent_lookups)),
                ["node"],
                traffic="degree",
            )
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            edges_with_parent = parents.join_to(
                edges.withColumnRenamed(endpoint, "node"), "inner"
            )
            edges = edges_with_parent.select(
                col("parent").alias(endpoint), other_endpoint
            )
        edges = checkpoint(_deduplicate_edges(edges))
    if not parent_lookups:
        return edges.toDF("node", "component")

    # Propagate component labels from parents to children in reverse iteration order. Later tables are smaller.
    components = parent_lookups.pop().table.selectExpr("node", "parent AS component")
    for parents in reversed(parent_lookups):
        joined = lookup_join(
            parents.table, components.withColumnRenamed("node", "parent"), ["parent"]
        )
        components = joined.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return components


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node ``0 .. n_nodes - 1`` of a task-local graph with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidate_sql = f"if(xxhash64({seed}, other) < xxhash64({seed}, node), other, node)"
    return neighbours.groupBy("node").agg(
        expr(f"min_by({candidate_sql}, xxhash64({seed}, {candidate_sql})) AS parent"),
        expr("count(1) AS degree"),
    )
