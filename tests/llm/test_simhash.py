"""Tests for SimHash fingerprints, near-duplicate edges and connected components against reference implementations."""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.components import connected_components
from sparkrisk.llm.queries import simhash_groups
from sparkrisk.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_extra_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, generate_text(Random(0), 70_000)],
    ids=lambda text: ascii(text)[:20],
)
def test_fingerprints_match_reference(text):
    assert simhash((text or "").encode()) == reference_simhash(text)


def test_query_matches_all_pairs_comparison(spark, tiny):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(tiny, "documents")
    }
    groups = find_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    canonical_ids = {member: min(group) for group in groups for member in group}
    assert canonical_ids
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", canonical_ids.get(doc_id, doc_id))
        for doc_id in fingerprints
    )
    assert to_sorted_rows(simhash_groups(spark, tiny)) == expected


@pytest.mark.parametrize(("radius", "shard_rows"), [(2, 2048), (2, 16), (3, 100)])
def test_tiling_preserves_components_with_skewed_shards(spark, radius, shard_rows):
    rng, fingerprints = Random(radius), [0, 2**64 - 1]
    while len(fingerprints) < 900:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints), rng.getrandbits(64)])
            ^ flip_mask
        )
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    edges_df = link_fingerprints(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        radius,
        shard_rows,
    )
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        expected_edges
    )


def test_edges_are_independent_of_input_order(spark):
    fingerprints = [(1 << bit,) for bit in range(0, 60, 3)]
    input_dfs = [
        create_local_dataframe(spark, rows, "fingerprint bigint")
        for rows in (fingerprints, fingerprints[::-1])
    ]
    assert to_sorted_rows(link_fingerprints(input_dfs[0])) == to_sorted_rows(
        link_fingerprints(input_dfs[1])
    )


def test_connected_components_on_long_path_and_star_graphs(spark, any_size):
    edges = [
        *pairwise(range(60)),
        *((-1, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 500),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_handles_null_and_duplicate_ids_and_texts(spark):
    text_a, text_b, text_c = (generate_text(Random(seed), 50) for seed in range(3))
    texts = [text_a, text_a.upper(), text_a, text_a, text_b, text_c, None, ""]
    documents_df = with_extra_columns(
        make_documents(spark, texts, [7, 5, 5, None, 5, None, 9, 8]),
        "id",
        "row",
        "fingerprint",
    )
    groups_df = near_duplicate_groups(documents_df).drop("fingerprint")
    assert to_sorted_rows(groups_df) == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 8),
    ]

    deduplicated_df = drop_near_duplicates(documents_df.union(documents_df))
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert deduplicated_df.count() == 4
    assert set(deduplicated_df.selectExpr("doc_id", "lower(text)").collect()) == {
        (None, text_c),
        (5, text_a),
        (5, text_b),
        (8, ""),
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
