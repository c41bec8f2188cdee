"""Exact stratified train/test splits and cross-validation folds, without shuffling the rows.

Rows within a class are ordered by a sort key: the row ID or, for a random order, its 64-bit hash.
The hash is unique because hashing a single long is a bijection. Only the keys at the split
boundaries are looked up. Each row is assigned by comparing its key with those constants, so the
assignment is deterministic and independent of the table's physical layout.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from scoremill.functions.codes import recode
from scoremill.functions.sql import aggregate, assign, count_true, literal, is_in
from scoremill.operators.quantiles import find_values_at_ranks


class Strata:
    """Stratified splitter for rows whose ``label`` is in a small set of classes.

    ``row_id`` must be a unique integer column. The split methods return SQL expressions over
    ``label`` and ``row_id`` that can be applied to any DataFrame containing the same rows.
    """

    def __init__(self, frame: DataFrame, label: str, classes: Sequence, row_id: str):
        self.label = label
        self.row_id = row_id
        self.rows = frame.filter(is_in(label, classes))
        counts = aggregate(
            self.rows.groupBy(label), size="count(*)", first=f"min({row_id})"
        )
        sorted_counts = sorted(counts.collect(), key=lambda row: row.first)
        self.sizes = {row[label]: row.size for row in sorted_counts}

    def test_sizes(self, test_fraction: float) -> dict[object, int]:
        """Allocate test rows to classes by the largest remainder method, rounding the total up."""
        if not 0 < test_fraction < 1:
            raise ValueError(
                f"The test share must lie between 0 and 1, not {test_fraction}."
            )
        total = sum(self.sizes.values())
        test_count = math.ceil(total * Fraction(str(test_fraction)))
        quotas = {
            label: test_count * size // total for label, size in self.sizes.items()
        }
        by_remainder = sorted(
            quotas, key=lambda label: -(test_count * self.sizes[label] % total)
        )
        for label in by_remainder[: test_count - sum(quotas.values())]:
            quotas[label] += 1
        return quotas

    def split_name(self, test_fraction: float, seed: int) -> str:
        """Build an expression giving 'test' for a random fraction of each class, else 'train'."""
        test_counts = self.test_sizes(test_fraction)
        split_sizes = {
            label: [test_counts[label], size - test_counts[label]]
            for label, size in self.sizes.items()
        }
        return f"IF({self._part(split_sizes, seed)} = 0, 'test', 'train')"

    def fold_no(self, num_folds: int, seed: int | None = None) -> str:
        """Build a fold index expression: random if seeded, otherwise by ascending ID range.

        Fold sizes are allocated round-robin, continuing from one class to the next, so they differ
        by at most one both within each class and overall.
        """
        fold_sizes, allocated = {}, 0
        for label, size in self.sizes.items():
            offsets = [(fold - allocated) % num_folds for fold in range(num_folds)]
            fold_sizes[label] = [
                len(range(offset, size, num_folds)) for offset in offsets
            ]
            allocated += size
        return self._part(fold_sizes, seed)

    def _part(
        self, split_sizes: Mapping[object, Sequence[int]], seed: int | None
    ) -> str:
        """Build an expression for a row's split index, given the ``split_sizes`` of each class."""
        if not split_sizes:
            return "0"
        sort_key = f"bigint({self.row_id})"
        if seed is not None:
            # Salt the hash with the number of splits to decorrelate folds from the test split.
            sort_key = f"xxhash64({seed}L, {len(next(iter(split_sizes.values())))}, {sort_key})"
        boundary_ranks = [
            list(accumulate(sizes[:-1])) for sizes in split_sizes.values()
        ]
        keys_by_class = [
            f"IF({self.label} = {literal(label)}, {sort_key}, NULL)"
            for label in split_sizes
        ]
        order_stats = find_values_at_ranks(
            self.rows, keys_by_class, lambda class_no, _: boundary_ranks[class_no]
        )
        boundary_keys = [
            map(keys_by_rank.get, ranks)
            for (_, keys_by_rank), ranks in zip(order_stats, boundary_ranks)
        ]
        boundaries = [
            recode(self.label, dict(zip(split_sizes, keys)))
            for keys in zip(*boundary_keys)
        ]
        return f"({count_true(f'{sort_key} >= {boundary}' for boundary in boundaries)})"


def class_weights(frame: DataFrame, label: str, classes: Sequence) -> DataFrame:
    """Compute balanced class weights, giving every observed class the same total weight."""
    counts = aggregate(
        frame.filter(is_in(label, classes)).groupBy(label), row_count="count(*)"
    )
    totals = aggregate(
        counts,
        classes=f"collect_list(struct({label}, row_count))",
        total="sum(row_count)",
    )
    return assign(
        totals.selectExpr("inline(classes)", "total", "size(classes) AS occurring"),
        class_share="row_count / total",
        class_weight="total / (occurring * row_count)",
    ).drop("total", "occurring")
