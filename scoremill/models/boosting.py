"""Three-class gradient-boosted trees, fitted on all rows.

Spark ML supports boosting only for binary classification. Here, rows are cached with their margins,
and one pass aggregates the histograms that a batch of models needs for the next tree level. All
sums are exact, so the trees are bitwise identical regardless of partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain
from typing import Self

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from scoremill.functions.sql import assign, literal
from scoremill.models.binning import Binning
from scoremill.models.blocks import (
    NUM_CLASSES,
    PackedRows,
    Prepickled,
    compute_class_weights,
    compute_fold_confusion,
    count_training_copies,
    total,
)
from scoremill.models.bundles import FeatureBundles
from scoremill.models.gradient_trees import (
    TreeGrower,
    find_leaves,
    compute_margins,
    take_unchecked,
    find_node_positions,
    compute_gradients,
    softmax,
    build_tree_dtype,
)
from scoremill.models.settings import Settings
from scoremill.session import run_concurrently
from scoremill.sources import files
from scoremill.sources.scratch import get_scratch_dir

TEAM_BYTES = 32 << 20
# Only rounds that rewrite the cached margins count towards a checkpoint.
ROUNDS_PER_CHECKPOINT = 8
# Within these limits, reapplying trees on every pass is cheaper than rewriting the cached margins.
PENDING_TREES = 2
MAX_PENDING_DEPTH = 4


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: one tree holding the class priors, then one tree per boosting round."""

    settings: Settings
    binning: Binning
    trees: np.ndarray

    def after(self, rounds: int) -> Self:
        """Return the model truncated to its first ``rounds`` boosting rounds."""
        settings = replace(self.settings, n_estimators=rounds)
        return replace(self, settings=settings, trees=self.trees[: rounds + 1])

    def add_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column, in class order."""
        trees = self.trees

        def predict_proba(bins: np.ndarray) -> np.ndarray:
            return softmax(compute_margins(trees, bins).astype(float)).T

        return rows.withColumn("probabilities", self.binning.compute(predict_proba))

    def add_stages(self, rows: DataFrame, round_counts: Sequence[int]) -> DataFrame:
        """Explode each row by ``round_counts``, adding ``rounds_done`` and staged ``probabilities``."""
        trees, round_counts = self.trees, sorted(round_counts)

        def staged_predict_proba(bins: np.ndarray) -> np.ndarray:
            stages, margins = [], 0
            for stage_trees in np.split(trees, np.add(round_counts, 1))[:-1]:
                margins = compute_margins(stage_trees, bins, margins)
                stages.append(softmax(margins.astype(float)))
            return np.concatenate(stages).T

        staged_df = rows.withColumn(
            "stages", self.binning.compute(staged_predict_proba)
        ).selectExpr(
            "*", f"posexplode({literal(round_counts)}) AS (stage_no, rounds_done)"
        )
        slice_expr = f"slice(stages, stage_no * {NUM_CLASSES} + 1, {NUM_CLASSES})"
        return assign(staged_df, probabilities=slice_expr).drop("stages", "stage_no")

    def export(self) -> list[bytes]:
        """Serialise the trees for ``restore``."""
        return [self.trees.tobytes()]

    @classmethod
    def restore(
        cls, settings: Settings, binning: Binning, exported: list[bytes]
    ) -> Self:
        """Rebuild an exported model."""
        return cls(
            settings,
            binning,
            np.frombuffer(exported[0], build_tree_dtype(settings.max_depth)),
        )


@dataclass(frozen=True, eq=False)
class _Learner:
    """One model to fit on all rows outside the held-out fold."""

    settings: Settings
    held_out: int
    class_sizes: np.ndarray

    @property
    def class_weights(self) -> np.ndarray:
        is_balanced = self.settings.class_weight is not None
        return (
            compute_class_weights(self.class_sizes)
            if is_balanced
            else np.ones(NUM_CLASSES)
        )

    def base_rates(self) -> np.ndarray:
        tree = np.zeros((), build_tree_dtype(self.settings.max_depth))
        log_priors = np.log1p(self.class_sizes * self.class_weights)
        tree["leaves"] = (log_priors - log_priors.mean())[:, None]
        return tree

    def sapling(self, starts: np.ndarray) -> TreeGrower:
        return TreeGrower(self.settings.max_depth, self.settings.learning_rate, starts)


def fit(
    data: PackedRows, model_specs: Sequence[tuple[Settings, int]]
) -> list[BoostedTrees]:
    """Fit a model for each (settings, held-out fold) pair."""
    learners = [
        _Learner(settings, fold, data.class_sizes(fold))
        for settings, fold in model_specs
    ]
    starts = np.cumsum([0, *data.binning.bin_counts])
    spark = data.blocks.sparkSession
    batches = list(_batch_learners(learners, starts))
    # Run batches concurrently to use idle cores, including while the driver is choosing splits.
    concurrency = spark.sparkContext.defaultParallelism // data.partitions + 1
    jobs = [partial(_boost_in_passes, data, starts, batch) for batch in batches]
    trees = dict(
        zip(chain(*batches), chain(*run_concurrently(spark, jobs, concurrency)))
    )
    return [
        BoostedTrees.restore(learner.settings, data.binning, [trees[learner]])
        for learner in learners
    ]


def cross_validate(data: PackedRows, candidates: Sequence[Settings]) -> np.ndarray:
    """Return the flattened out-of-fold confusion matrix for each candidate and fold.

    Candidates that differ only in their number of rounds are evaluated as stages of one model.
    """
    stages_by_settings = defaultdict(list)
    for candidate_idx, settings in enumerate(candidates):
        group_key = replace(settings, model_type="boost_a", n_estimators=1)
        stages_by_settings[group_key].append((settings.n_estimators, candidate_idx))
    runs = [
        (sorted(stages), fold)
        for stages in stages_by_settings.values()
        for fold in data.folds
    ]
    models = fit(data, [(candidates[stages[-1][1]], fold) for stages, fold in runs])
    all_trees = [model.trees for model in models]
    layout = data.layout
    shape = len(candidates), len(data.folds), NUM_CLASSES**2

    def evaluate_block(block: bytes) -> np.ndarray:
        all_rows = np.frombuffer(block, layout)
        confusion = np.zeros(shape)
        for trees, (stages, fold) in zip(all_trees, runs):
            rows = all_rows[all_rows["copies"][:, fold] > 0]
            margins = 0
            num_applied = 0
            for rounds, candidate_idx in stages:
                margins = compute_margins(
                    trees[num_applied : rounds + 1], rows["bins"], margins
                )
                num_applied = rounds + 1
                confusion[candidate_idx, fold] = compute_fold_confusion(
                    rows, fold, margins.argmax(axis=0)
                )
        return confusion

    return total(
        data.blocks, data.partitions, evaluate_block, math.prod(shape)
    ).reshape(shape)


def _batch_learners(
    learners: Sequence[_Learner], starts: np.ndarray
) -> Iterator[Sequence[_Learner]]:
    """Batch learners with the same depth and round count, limiting histogram memory per pass."""
    learners_by_shape = defaultdict(list)
    for learner in learners:
        learners_by_shape[
            learner.settings.max_depth, learner.settings.n_estimators
        ].append(learner)
    for (depth, _), group in learners_by_shape.items():
        max_level_bytes = 8 * NUM_CLASSES * int(starts[-1]) << max(depth - 2, 0)
        num_batches = math.ceil(len(group) / max(TEAM_BYTES // max_level_bytes, 1))
        yield from batched(group, math.ceil(len(group) / num_batches))


class _MarginCache:
    """Cached blocks, each a tuple of bundles, labels, per-fold training counts and margins.

    The margins exclude trees from ``pending`` rounds, so each pass must apply those itself.
    """

    def __init__(self, data: PackedRows, starts: np.ndarray, held_out: set[int]):
        self._spark = data.blocks.sparkSession
        self._rounds = 0
        self._cached = []
        self._checkpointed = []
        self.pending = []
        self.rdd = data.blocks.rdd.map(
            partial(_unpack_block, data.layout, starts, held_out)
        )

    def add(self, trees: list[np.ndarray]) -> None:
        """Add a tree to each model's margins. The update is evaluated lazily by a later pass."""
        self._release(keep=1)
        self.pending.append(trees)
        is_shallow = len(trees[0]["feature"]) <= 1 << MAX_PENDING_DEPTH
        if (
            self._cached
            and is_shallow
            and len(self.pending) * len(trees) <= PENDING_TREES
        ):
            return
        self._rounds += 1
        self.rdd, self.pending = self.rdd.map(partial(_apply_rounds, self.pending)), []
        self._cached.append(self.rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._rounds % ROUNDS_PER_CHECKPOINT == 0:
            get_scratch_dir(self._spark)
            self.rdd.checkpoint()
            self._checkpointed.append(self.rdd)

    def close(self) -> None:
        """Unpersist the cached RDDs and delete the checkpoints."""
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                files.remove(self._spark, checkpoint_path)


def _boost_in_passes(
    data: PackedRows, starts: np.ndarray, team: Sequence[_Learner]
) -> list[bytes]:
    """Train a batch of learners with one pass per tree level, periodically updating cached margins."""
    settings = team[0].settings
    rounds = [[learner.base_rates() for learner in team]]
    weight_specs = [(learner.held_out, learner.class_weights) for learner in team]
    compute_histograms = Prepickled(_histograms)
    with closing(
        _MarginCache(data, starts, {learner.held_out for learner in team})
    ) as cache:
        while len(rounds) <= settings.n_estimators:
            cache.add(rounds[-1])
            growers = [learner.sapling(starts) for learner in team]
            for level in range(settings.max_depth):
                requests = [
                    (*weight_spec, grower.wanted, grower.tree, *pending)
                    for weight_spec, grower, *pending in zip(
                        weight_specs, growers, *cache.pending
                    )
                ]
                ends = np.cumsum([len(grower.wanted) for grower in growers])
                measure = partial(compute_histograms, starts[-1], requests, ends, level)
                sums = total(
                    cache, data.partitions, measure, NUM_CLASSES * ends[-1] * starts[-1]
                )
                model_histograms = np.split(
                    sums.reshape(NUM_CLASSES, -1, starts[-1]), ends, axis=1
                )
                for grower, histograms in zip(growers, model_histograms):
                    grower.grow(histograms)
            rounds.append([grower.tree for grower in growers])
    return [np.stack(trees).tobytes() for trees in zip(*rounds)]


def _unpack_block(
    layout: np.dtype, starts: np.ndarray, held_out: set[int], cells: tuple
) -> tuple:
    rows = np.frombuffer(cells[0], layout)
    counts_by_fold = {}
    for fold in held_out:
        train_counts = count_training_copies(rows, fold)
        counts_by_fold[fold] = train_counts.astype(
            np.min_scalar_type(train_counts.max())
        )
    # Use a plain tuple so the class definition is not pickled with each cached block.
    return (
        tuple(FeatureBundles.of(rows["bins"], starts)),
        rows["label"].copy(),
        counts_by_fold,
        0,
    )


def _get_split_columns(rows: FeatureBundles, trees: Iterable[np.ndarray]) -> np.ndarray:
    return rows.columns(
        {feature for tree in trees for feature in tree["feature"].tolist()}
    )


def _apply_rounds(rounds: list[list[np.ndarray]], block: tuple) -> tuple:
    bundles, labels, counts_by_fold, margins = block
    columns = _get_split_columns(FeatureBundles(*bundles), chain(*rounds))
    for trees in rounds:
        updates = np.stack(
            [
                take_unchecked(tree["leaves"], find_leaves(tree, columns))
                for tree in trees
            ]
        )
        margins = updates + margins
    return bundles, labels, counts_by_fold, margins


def _histograms(
    cells: int, orders: Sequence[tuple], ends: np.ndarray, level: int, *block: object
) -> np.ndarray:
    bundles, labels, counts_by_fold, all_margins = block
    rows = FeatureBundles(*bundles)
    sums = np.zeros((NUM_CLASSES, ends[-1], cells))
    columns = _get_split_columns(
        rows, (tree for _, _, _, *trees in orders for tree in trees)
    )
    for request, margins, histograms in zip(
        orders, all_margins, np.split(sums, ends, axis=1)
    ):
        held_out, class_weights, requested_nodes, current_tree, *pending = request
        positions = find_node_positions(requested_nodes, current_tree, level, columns)
        train_counts, leaves = counts_by_fold[held_out], [
            find_leaves(tree, columns) for tree in pending
        ]
        active_idx = np.flatnonzero(
            (positions < histograms.shape[1]) & (train_counts > 0)
        )
        margins, active_labels, train_counts, positions, *leaves = (
            (
                column
                if len(active_idx) == len(labels)
                else take_unchecked(column, active_idx)
            )
            for column in (margins, labels, train_counts, positions, *leaves)
        )
        for tree, leaf_idx in zip(pending, leaves):
            margins = margins + take_unchecked(tree["leaves"], leaf_idx)
        rows.add_up(
            histograms,
            active_idx,
            positions,
            compute_gradients(margins, active_labels, class_weights, train_counts),
        )
    return sums
