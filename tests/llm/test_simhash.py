"""Tests for SimHash, BK-trees and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from scoremill.llm import bk_tree, queries
from scoremill.llm.components import connected_components
from scoremill.llm.simhash import find_near_duplicates, build_shard_masks
from scoremill.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    generate_text,
    collect_sorted_tuples,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(neighbours: dict[int, list[int]]) -> dict[int, int]:
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    roots = reference_connected_components(
        {a: [b for b in values if (a ^ b).bit_count() <= 3] for a in values}
    )
    rows_with_ids = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {roots[value]: doc_id for doc_id, value in rows_with_ids}
    return sort_null_safe(
        (n, f"{value:016x}", min_id_by_root.get(roots[value]))
        for n, value in fingerprints
    )


def test_bk_trees_find_exactly_the_pairs_within_radius():
    values = np.random.default_rng(0).integers(0, 1 << 14, 900).astype(np.uint64) << 50
    indices = np.arange(900)
    roots = np.repeat([0, 300], [300, 600])
    match_batches = bk_tree.within(
        values, bk_tree.grow(values, roots), indices, roots, 3
    )
    pairs = [pair for probes, nodes in match_batches for pair in zip(probes, nodes)]
    is_near = (np.bitwise_count(values[:, None] ^ values) <= 3) & (
        roots[:, None] == roots
    )
    assert sorted(pairs) == list(zip(*np.nonzero(np.tril(is_near, -1))))


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_near_duplicate_fingerprints_share_a_shard_at_any_scale(count):
    masks = build_shard_masks(count, 3)
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-300, 0), 300)
    edges = [*zip(path, path[1:]), *((5000, n) for n in range(2000, 3000))]
    edges += [(rng.randrange(1500), rng.randrange(1500)) for _ in range(900)]
    neighbours = {node: [] for edge in edges for node in edge}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert collect_sorted_tuples(result_df, "node", "root") == sort_null_safe(
        reference_connected_components(neighbours).items()
    )


@pytest.mark.parametrize(
    "tree_size, broadcast", [(16, True), (16, False), (2048, True)]
)
def test_large_near_duplicate_cluster_and_edge_case_rows(
    spark, request, tree_size, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    words = generate_text(5, 400).split()
    variants = [
        " ".join([*words[:n], generate_text(n, n % 6), *words[n + 1 :]])
        for n in range(400)
    ]
    rows = [*make_edge_case_rows(), *enumerate(variants, 100), (50, "TWO \n WORDS")]
    actual = find_near_duplicates(documents(spark, rows), tree_size=tree_size).collect()
    actual = [
        (r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in actual
    ]
    assert sort_null_safe(actual) == brute_force(rows)


def test_is_first_marks_one_row_per_component_with_duplicate_or_null_ids(spark):
    rows = [(1, "a b"), (1, "A B"), (None, "a  b"), (None, "c"), (None, "C")]
    result_df = find_near_duplicates(documents(spark, rows)).filter("is_first")
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (None, None),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.near_copies(spark, sample_dir), "*"
    ) == brute_force(rows)
