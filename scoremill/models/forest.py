"""Random forests in which each tree is grown independently on its own bootstrap sample.

One pass over all blocks draws the samples, Spark groups them by tree, and each group grows one
tree. Samples are bounded by ``Settings.max_samples``, so neither shuffle size nor model size grows
with the input. Trees are compressed on the executors and stay compressed until prediction.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoremill.models.binning import Binning
from scoremill.models.blocks import (
    NUM_CLASSES,
    PackedRows,
    compute_class_weights,
    compute_fold_confusion,
    count_training_copies,
    iter_rows,
    total,
)
from scoremill.models.decision_trees import (
    LazyTrees,
    draw,
    grow,
    hash_rows,
    compress_tree,
    derive_tree_key,
    compute_votes,
)
from scoremill.models.settings import Settings
from scoremill.session import run_concurrently


@dataclass(frozen=True)
class Forest:
    """A fitted random forest, with each tree stored as a serialised node array."""

    settings: Settings
    binning: Binning
    trees: LazyTrees

    def add_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column, in class order.

        Add-one smoothing of the fixed-point votes avoids dividing by zero if no tree sampled a row.
        """
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(self.export())

        def predict_proba(bins: np.ndarray) -> np.ndarray:
            votes = 1 + compute_votes(
                LazyTrees(broadcast_trees.value), bins, math.inf, 0
            )
            return votes / votes.sum(axis=1, keepdims=True)

        return rows.withColumn("probabilities", self.binning.compute(predict_proba))

    def export(self) -> list[bytes]:
        """Return the serialised trees for ``restore``."""
        return self.trees.stored

    @classmethod
    def restore(
        cls, settings: Settings, binning: Binning, exported: list[bytes]
    ) -> Self:
        """Rebuild an exported forest."""
        return cls(settings, binning, LazyTrees(exported))


@dataclass(frozen=True)
class _Bootstrap:
    """Bootstrap sampling and class weighting for one forest, excluding the held-out fold."""

    settings: Settings
    held_out: int
    class_sizes: np.ndarray

    def means(self, rows: np.ndarray) -> np.ndarray:
        sampling_rate = min(
            self.settings.max_samples / max(self.class_sizes.sum(), 1), 1.0
        )
        return sampling_rate * count_training_copies(rows, self.held_out)

    def samples(self, layout: np.dtype, batches: Iterator) -> Iterator[pa.RecordBatch]:
        tree_indices = range(self.settings.n_estimators)
        for (block,) in iter_rows(batches):
            rows = np.frombuffer(block, layout)
            row_hashes, means = hash_rows(rows), self.means(rows)
            tree_samples = (
                rows[
                    draw(row_hashes ^ derive_tree_key(self.settings.seed, i), means) > 0
                ]
                for i in tree_indices
            )
            for tree_idx, sample in zip(tree_indices, tree_samples):
                yield pa.record_batch(
                    {"number": [tree_idx], "block": [sample.tobytes()]}
                )

    def tree(self, rows: np.ndarray, number: int) -> bytes:
        settings = self.settings
        tree_key = derive_tree_key(self.settings.seed, number)
        sample_counts = draw(hash_rows(rows) ^ tree_key, self.means(rows))
        rows = rows[sample_counts > 0]
        sample_counts = sample_counts[sample_counts > 0]
        class_weights = {
            None: np.ones(NUM_CLASSES),
            "balanced": compute_class_weights(self.class_sizes),
            "balanced_subsample": compute_class_weights(
                np.bincount(rows["label"], sample_counts, NUM_CLASSES)
            ),
        }[settings.class_weight]
        return compress_tree(
            grow(
                rows,
                sample_counts,
                class_weights,
                *_get_growth_limits(settings),
                tree_key
            ).tobytes()
        )


def fit(data: PackedRows, model_specs: Sequence[tuple[Settings, int]]) -> list[Forest]:
    """Fit a forest for each (settings, held-out fold) pair."""
    return [
        Forest.restore(s, data.binning, _grow_trees(data, s, fold))
        for s, fold in model_specs
    ]


def cross_validate(data: PackedRows, candidates: Sequence[Settings]) -> np.ndarray:
    """Return the flattened out-of-fold confusion matrix for each candidate and fold.

    A forest with fewer trees or tighter growth limits is a pruned version of the largest in its
    group, so only the largest is grown. It is broadcast to avoid shuffling the held-out rows.
    """
    spark = data.blocks.sparkSession
    groups = defaultdict(list)
    for i, s in enumerate(candidates):
        groups[s.class_weight, s.max_samples, s.seed].append(i)
    confusion = np.zeros((len(candidates), len(data.folds), NUM_CLASSES**2))

    def evaluate_group(indices: list[int], fold: int) -> None:
        group = [candidates[i] for i in indices]
        largest = replace(
            max(group, key=_get_growth_limits),
            n_estimators=max(settings.n_estimators for settings in group),
            min_samples_split=min(settings.min_samples_split for settings in group),
        )
        broadcast_trees = spark.sparkContext.broadcast(_grow_trees(data, largest, fold))
        layout = data.layout

        def evaluate_block(block: bytes) -> np.ndarray:
            return _compute_confusion_matrices(
                LazyTrees(broadcast_trees.value),
                group,
                fold,
                np.frombuffer(block, layout),
            )

        sums = total(
            data.blocks, data.partitions, evaluate_block, len(group) * NUM_CLASSES**2
        )
        confusion[indices, fold] = sums.reshape(len(group), -1)
        broadcast_trees.destroy()

    jobs = [
        partial(evaluate_group, indices, fold)
        for indices in groups.values()
        for fold in data.folds
    ]
    run_concurrently(spark, jobs, at_once=2)
    return confusion


def _get_growth_limits(settings: Settings) -> tuple[float, int]:
    return settings.max_depth or math.inf, settings.min_samples_split


def _grow_trees(data: PackedRows, settings: Settings, held_out: int) -> list[bytes]:
    bootstrap = _Bootstrap(settings, held_out, data.class_sizes(held_out))
    layout = data.layout

    def grow_tree(key: tuple, sample: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(sample["block"].to_pylist()), layout)
        tree_idx = key[0].as_py()
        return pa.table(
            {"number": [tree_idx], "result": [bootstrap.tree(rows, tree_idx)]}
        )

    draw_samples = partial(bootstrap.samples, layout)
    samples_df = data.blocks.mapInArrow(draw_samples, "number long, block binary")
    samples_by_tree = samples_df.repartition(settings.n_estimators, "number").groupBy(
        "number"
    )
    trees_rdd = samples_by_tree.applyInArrow(
        grow_tree, "number long, result binary"
    ).rdd
    trees = [bytes(tree) for _, tree in sorted(trees_rdd.collect())]
    trees_rdd.cleanShuffleDependencies()
    return trees


def _compute_confusion_matrices(
    trees: LazyTrees, candidates: list[Settings], fold: int, rows: np.ndarray
) -> np.ndarray:
    rows = rows[rows["copies"][:, fold] > 0]
    confusion, vote_cache = {}, {}
    for settings in sorted(candidates, key=lambda settings: settings.n_estimators):
        num_applied, votes = vote_cache.get(_get_growth_limits(settings), (0, 0))
        votes = votes + compute_votes(
            trees[num_applied : settings.n_estimators],
            rows["bins"],
            *_get_growth_limits(settings)
        )
        vote_cache[_get_growth_limits(settings)] = settings.n_estimators, votes
        confusion[settings] = compute_fold_confusion(rows, fold, votes.argmax(axis=1))
    return np.concatenate([confusion[settings] for settings in candidates])
