"""Exact maximum inner product search using the threshold algorithm of Fagin et al. (2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. For each
(shard, block) pair, a task sorts the shard by every dimension and scans the sorted lists from both
ends, scoring each row when it is first seen. The last values read give an upper bound on the score
of any unseen row, so a query stops early once that threshold falls below its k-th best score. The
per-shard results are then merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from scoremill.llm.texts import column

_NO_SCORE = -np.iinfo(np.int64).max
_QUERIES_AT_ONCE, _ROWS_PER_STEP = 256, 2048
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(
    df: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for exact scoring.

    Drops rows with a null ID, a null vector, a null or non-finite component, or a norm so large
    that inner products could overflow 64 bits. Rows are deduplicated by ID, keeping the
    lexicographically largest vector. Other columns are ignored, regardless of their names.
    """
    scaled = transform(column(vector_column), lambda x: x.cast("double") * scale)
    scaled_df = df.select(
        column(id_column).cast("long").alias("vec_id"), scaled.alias("scaled")
    )
    squared_norm = "aggregate(scaled, 0D, (total, x) -> total + pow(abs(x) + 1, 2))"
    valid_df = scaled_df.filter(f"vec_id IS NOT NULL AND {squared_norm} < 9e18")
    return valid_df.groupBy("vec_id").agg(
        expr("max(transform(scaled, x -> floor(x))) AS vector")
    )


def search_top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    shard_rows: int = 32_768,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Candidates with the query's own ID
    are excluded, ties are broken by the smaller ID, and a query with fewer than ``k`` candidates
    returns all of them. Shorter vectors are zero-padded. If either input is empty, the result is
    empty. Shard and block sizes limit per-task memory and do not affect the result.
    """
    parallelism = candidates_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(queries_df.count() / block_rows), 1)
    num_shards = max(
        math.ceil(candidates_df.count() / shard_rows),
        math.ceil(parallelism / num_blocks),
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    blocks_df = queries_df.withColumns(
        {"shard": explode_buckets(num_shards), "block": hash_to_bucket(num_blocks)}
    )
    shards_df = candidates_df.withColumns(
        {"shard": hash_to_bucket(num_shards), "block": explode_buckets(num_blocks)}
    )
    combined_df = blocks_df.withColumn("asks", lit(True)).union(
        shards_df.withColumn("asks", lit(False))
    )

    def search_group(table: pa.Table) -> pa.Table:
        return _search_shard(table, k)

    hits_df = combined_df.groupBy("shard", "block").applyInArrow(
        search_group, _HIT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """Index of a shard with one sorted list per dimension. Vectors must be in ascending ID order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.largest = float(np.abs(vectors).max())
        self.scored = 0

    def top(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` IDs and scores per query; empty slots are scored ``_NO_SCORE``."""
        # Floating point is much faster, and exact while all sums stay below 2^53.
        fits_float64 = np.abs(queries).sum(axis=1).max() * self.largest < 2.0**52
        cast_exact = partial(np.asarray, dtype=np.float64 if fits_float64 else np.int64)
        top_ids = np.zeros((len(ids), k), np.int64)
        top_scores = np.full((len(ids), k), _NO_SCORE)
        active = np.arange(len(ids))
        for rows, min_values, max_values in self._sorted_access():
            scores = (
                cast_exact(queries[active]) @ cast_exact(self.vectors[rows]).T
            ).astype(np.int64)
            scores[ids[active, None] == self.ids[rows]] = _NO_SCORE
            self.scored += scores.size
            top_indices = _top_k_indices(scores, min(k, len(rows)))
            merged_ids = np.hstack([top_ids[active], self.ids[rows][top_indices]])
            merged_scores = np.hstack(
                [top_scores[active], np.take_along_axis(scores, top_indices, 1)]
            )
            order = np.lexsort((merged_ids, -merged_scores))[:, :k]
            top_ids[active] = np.take_along_axis(merged_ids, order, 1)
            top_scores[active] = np.take_along_axis(merged_scores, order, 1)

            upper_bounds = np.maximum(
                queries[active] * min_values, queries[active] * max_values
            )
            threshold = upper_bounds.sum(
                axis=1, dtype=np.int64 if fits_float64 else object
            )
            # An unseen row that ties the k-th score could still win the tie-break on ID.
            active = active[
                (threshold >= top_scores[active, -1])
                | (top_scores[active, -1] == _NO_SCORE)
            ]
            if not len(active):
                break
        return top_ids, top_scores

    def _sorted_access(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's new row indices and per-dimension min/max bounds on the unseen rows."""
        num_rows, num_dims = self.vectors.shape
        is_seen = np.zeros(num_rows, bool)
        dimensions = np.arange(num_dims)
        depth = 0
        stride = 1
        while not is_seen.all():
            was_seen = is_seen.copy()
            end = min(depth + stride, num_rows)
            is_seen[self.rows[depth:end]] = is_seen[
                self.rows[num_rows - end : num_rows - depth]
            ] = True
            new_rows = np.flatnonzero(is_seen & ~was_seen)
            depth = end
            if 2 * len(new_rows) <= _ROWS_PER_STEP:
                stride *= 2
            if len(new_rows):
                yield new_rows, *self.vectors[
                    self.rows[[end - 1, num_rows - end]], dimensions
                ]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    is_top_k = is_above | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )
    return np.nonzero(is_top_k)[1].reshape(-1, k)


def _search_shard(table: pa.Table, k: int) -> pa.Table:
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    is_query = table["asks"].to_numpy()
    list_array = table["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(ids), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )

    hits = [np.empty((3, 0), np.int64)]
    if not is_query.all():
        shard = SortedLists(ids[~is_query], vectors[~is_query])
        query_indices = np.flatnonzero(is_query)
        for start in range(0, len(query_indices), _QUERIES_AT_ONCE):
            batch_indices = query_indices[start : start + _QUERIES_AT_ONCE]
            top_ids, scores = shard.top(ids[batch_indices], vectors[batch_indices], k)
            batch_hits = np.stack(
                [np.repeat(ids[batch_indices], k), top_ids.ravel(), scores.ravel()]
            )
            hits.append(batch_hits[:, scores.ravel() != _NO_SCORE])
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
