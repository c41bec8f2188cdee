"""Tests for threshold-algorithm top-k search against brute-force scoring."""

import math

import numpy as np
import pytest

from scoremill.llm.top_k import SortedLists, quantize, search_top_k
from scoremill.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    sort_null_safe,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def vectors(spark, rows, scale=1):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(df), scale)


def brute_force(rows: list[tuple], query_step: int, k: int) -> list[tuple]:
    hits = []
    for query_id, query in (row for row in rows if row[0] % query_step == 0):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        hits += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_null_safe(hits)


@pytest.mark.parametrize("width, largest", [(2, 2), (16, 100), (3, 10**9)])
def test_search_matches_brute_force_with_ties_and_large_values(spark, width, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (600, width))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -50))
    vectors_df = vectors(spark, rows)
    result_df = search_top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        shard_rows=200,
        block_rows=25,
    )
    assert collect_sorted_tuples(result_df, "*") == brute_force(rows, 10, 5)


def test_threshold_terminates_search_early():
    matrix = np.random.default_rng(1).normal(0, 1000, (20_000, 3)).astype(np.int64)
    sorted_lists = SortedLists(np.arange(len(matrix)), matrix)
    top_ids, _ = sorted_lists.top(np.full(20, -1), matrix[:20], 5)
    assert (top_ids == np.argsort(-matrix[:20] @ matrix.T, kind="stable")[:, :5]).all()
    assert sorted_lists.scored < 0.3 * 20 * len(matrix)


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 0.0],
        [1e300, 0.0],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (1, [0.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    vectors_df = vectors(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)], 256
    )
    result_df = search_top_k(vectors_df.filter("vec_id IN (0, 10, 11)"), vectors_df, 5)
    assert collect_sorted_tuples(result_df, "*") == [
        (0, 1, 1, 128 * 256),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(0, [1.0])])
    assert all(
        search_top_k(a, b, 5).isEmpty()
        for a, b in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
