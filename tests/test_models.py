"""Tests for model training, using brute-force references on small data and held-out accuracy."""

import gc
import math
import pickle
import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle

from scoremill.models import blocks, boosting, decision_trees, forest, gradient_trees
from scoremill.models import bundles as bundling
from scoremill.models.binning import Binning
from scoremill.models.bundles import FeatureBundles
from scoremill.models.settings import GRIDS, Settings, expand_grids
from scoremill.models.training import (
    LabeledDataset,
    cross_validate,
    fit,
    load_model,
    save_model,
)
from scoremill.operators import lookup
from scoremill.sources.scratch import get_scratch_dir
from tests.helpers import assert_same_rows, stopping_before

FEATURES = ["x", "y", "flag", "noise", "constant", "unknown"]
FOREST_SETTINGS = Settings(
    "forest", 30, min_samples_split=2, class_weight="balanced_subsample"
)
BOOSTING_SETTINGS = Settings("boost_a", 30, max_depth=3, learning_rate=0.1)
parametrize_learners = pytest.mark.parametrize(
    "settings", [FOREST_SETTINGS, BOOSTING_SETTINGS], ids=["forest", "boosted"]
)


@pytest.fixture(scope="module")
def sets(spark):
    """Build rows labeled by x, y and whether x is missing. A third have identical features."""
    rng, num_rows = np.random.default_rng(5), 1500
    x, y, noise = rng.normal(size=(3, num_rows))
    x[rng.random(num_rows) < 0.15] = np.nan
    x[:500], y[:500], noise[:500] = 1.0, 1.0, np.inf
    columns = {
        "example_id": np.arange(num_rows),
        "split_name": np.where(np.arange(num_rows) < 1250, "train", "test"),
        "x": x,
        "y": y,
        "flag": (y > 2).astype(np.int8),
        "noise": noise,
        "constant": np.ones(num_rows),
        "unknown": pa.nulls(num_rows, pa.float64()),
        "credit_score": np.where(np.isnan(x), 2, x + y > 0).astype(np.int32),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def examples(sets):
    return LabeledDataset(sets, FEATURES)


@pytest.fixture(scope="module")
def data(examples):
    return examples.in_folds(seed=1, folds=3)


def unpack_blocks(data):
    return np.frombuffer(
        b"".join(row.block for row in data.blocks.collect()), data.layout
    )


def test_large_forest_is_saved_in_small_part_files(spark, data, tmp_path):
    # The trees are synthetic: random bytes rather than trained nodes.
    rng = np.random.default_rng(9)
    tree_bytes = 50_000 * decision_trees.NODE_DTYPE.itemsize
    trees = [bytes(4) + rng.bytes(tree_bytes - 4) for _ in range(60)]
    save_model(
        spark,
        forest.Forest.restore(FOREST_SETTINGS, data.binning, trees),
        str(tmp_path),
    )
    assert (
        max(part.stat().st_size for part in tmp_path.glob("trees-*/*.parquet"))
        < 8 << 20
    )
    assert list(load_model(spark, str(tmp_path)).trees) == trees


@parametrize_learners
def test_interrupted_save_preserves_previous_model(spark, data, settings, tmp_path):
    previous_model = fit(data, settings)
    save_model(spark, previous_model, str(tmp_path))
    with stopping_before("model.json"):
        save_model(spark, fit(data, replace(settings, n_estimators=3)), str(tmp_path))
    assert load_model(spark, str(tmp_path)).export() == previous_model.export()


@pytest.mark.parametrize(
    "settings",
    [
        FOREST_SETTINGS,
        replace(FOREST_SETTINGS, max_samples=300),
        replace(BOOSTING_SETTINGS, n_estimators=5),
    ],
    ids=["forest", "bounded forest", "boosted"],
)
def test_model_is_independent_of_ids_partitioning_and_test_rows(
    sets, data, settings, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(blocks, "PARTITION_ROWS", 200)
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    train_df = sets.where("split_name = 'train'").repartition(5)
    variant = LabeledDataset(
        train_df.withColumn("example_id", -train_df.example_id), FEATURES
    ).packed()
    assert variant.partitions == 7 and data.partitions == 2
    assert fit(variant, settings).export() == fit(data, settings).export()


def test_small_forest_samples_partitioned_blocks_in_one_scan(spark, data):
    blocks_read = spark.sparkContext.accumulator(0)

    def count_blocks(batches):
        for batch in batches:
            blocks_read.add(len(batch))
            yield batch

    fit(
        replace(data, blocks=data.blocks.mapInArrow(count_blocks, data.blocks.schema)),
        FOREST_SETTINGS,
    )
    assert blocks_read.value == data.blocks.count() > 1


def test_batched_boosting_matches_individual_models(data, monkeypatch):
    base = replace(BOOSTING_SETTINGS, n_estimators=3, learning_rate=1.0)
    candidates = [
        base,
        replace(base, class_weight="balanced"),
        replace(base, max_depth=1),
    ]
    batched_df = cross_validate(data, candidates)
    monkeypatch.setattr(boosting, "TEAM_BYTES", 0)
    assert_same_rows(batched_df, cross_validate(data, candidates))


def test_model_batches_of_different_depths_train_concurrently(data, monkeypatch):
    barrier = threading.Barrier(2, timeout=30)
    original_boost = boosting._boost_in_passes

    def boost_after_barrier(*args):
        barrier.wait()
        return original_boost(*args)

    specs = [
        (replace(BOOSTING_SETTINGS, n_estimators=2, max_depth=depth), 0)
        for depth in (1, 2)
    ]
    expected = [boosting.fit(data, [spec])[0].export() for spec in specs]
    monkeypatch.setattr(boosting, "_boost_in_passes", boost_after_barrier)
    assert [model.export() for model in boosting.fit(data, specs)] == expected


def test_boosting_small_dataset_runs_one_distributed_pass_per_level(data, monkeypatch):
    partition_counts = []

    def spy_total(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return blocks.total(df, *args)

    monkeypatch.setattr(boosting, "total", spy_total)
    fit(data, replace(BOOSTING_SETTINGS, n_estimators=2))
    assert partition_counts == [2] * 2 * BOOSTING_SETTINGS.max_depth


@pytest.mark.parametrize("largest_slope", [2**16, 2**40])
def test_bundled_features_produce_exact_histograms(largest_slope):
    rng = np.random.default_rng(8)
    bin_counts = [225, 1, 14, 225, 6, *[2] * 16]
    bins = rng.integers(bin_counts, size=(3000, 21), dtype=np.uint8)
    offsets = np.cumsum([0, *bin_counts])
    rows = np.arange(0, 3000, 2)
    node_positions = rng.integers(3, size=1500)
    gradients = rng.integers(-largest_slope, largest_slope, (3, 1500))
    expected = np.zeros((3, 3, offsets[-1]), np.int64)
    actual = np.zeros((3, 3, offsets[-1]))
    for row, position, row_gradients in zip(rows, node_positions, gradients.T):
        expected[:, position, offsets[:-1] + bins[row]] += row_gradients[:, None]
    bundles = FeatureBundles.of(bins, offsets)
    bundles.add_up(actual, rows, node_positions, gradients.astype(float))
    np.testing.assert_array_equal(actual, expected)
    assert len(bundles.codes) == 5


def test_full_block_histogram_is_exact_with_one_lane(monkeypatch):
    rng = np.random.default_rng(3)
    lane_counts = []
    original_into_lanes = bundling._into_lanes
    bins = rng.integers(225, size=(60_000, 1), dtype=np.uint8)
    gradients = rng.integers(-(2**16), 2**16, (3, len(bins))).astype(float)

    def spy_into_lanes(values):
        packed = original_into_lanes(values)
        lane_counts.append(len(packed[0]))
        return packed

    monkeypatch.setattr(bundling, "_into_lanes", spy_into_lanes)
    actual = np.zeros((3, 1, 225))
    rows = np.arange(len(bins))
    FeatureBundles.of(bins, np.array([0, 225])).add_up(
        actual, rows, 0 * rows, gradients
    )
    np.testing.assert_array_equal(
        actual[:, 0], [np.bincount(bins[:, 0], grad) for grad in gradients]
    )
    assert set(lane_counts) == {1}


@pytest.mark.parametrize("is_one_sided", [False, True])
def test_half_block_histogram_is_exact_in_one_pass(is_one_sided, monkeypatch):
    rng = np.random.default_rng(4)
    lane_counts = []
    original_into_lanes = bundling._into_lanes
    bins = rng.integers([200, 1], size=(30_000, 2), dtype=np.uint8)
    offsets = np.array([0, 225, 228])
    gradients = rng.integers(
        0 if is_one_sided else -(2**16), 2**16, (3, len(bins))
    ).astype(float)

    def spy_into_lanes(values):
        packed = original_into_lanes(values)
        lane_counts.append(len(packed[0]))
        return packed

    monkeypatch.setattr(bundling, "_into_lanes", spy_into_lanes)
    actual = np.zeros((3, 1, 228))
    rows = np.arange(len(bins))
    FeatureBundles.of(bins, offsets).add_up(actual, rows, 0 * rows, gradients)
    expected = [
        np.bincount((bins + offsets[:-1]).ravel(), grad.repeat(2), 228)
        for grad in gradients
    ]
    np.testing.assert_array_equal(actual[:, 0], expected)
    assert lane_counts == [1]


@pytest.mark.parametrize("depth", [1, 4, 6, 9])
@pytest.mark.parametrize("count", [1, 700])
def test_columnar_tree_traversal_matches_row_wise_traversal(depth, count):
    rng = np.random.default_rng(depth)
    bin_counts = [225, 3, 14, 225, 2]
    bins = rng.integers(bin_counts, size=(count, 5), dtype=np.uint8)
    tree = np.zeros((), gradient_trees.build_tree_dtype(depth))
    tree["feature"] = rng.integers(5, size=1 << depth)
    tree["threshold"] = rng.integers(np.take(bin_counts, tree["feature"]))
    tree["threshold"][3::7] = gradient_trees.NO_SPLIT
    columns = FeatureBundles.of(bins, np.cumsum([0, *bin_counts])).columns(range(5))
    nodes = np.ones(count, int)
    for level in range(1, depth + 1):
        values = bins[np.arange(count), tree["feature"][nodes]]
        nodes = 2 * nodes + (values > tree["threshold"][nodes])
        actual = gradient_trees.find_nodes_at_level(tree, level, columns)
        np.testing.assert_array_equal(actual, nodes - (1 << level))


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_rows_map_to_target_node_positions(count):
    rng = np.random.default_rng(count)
    tree = np.zeros((), gradient_trees.build_tree_dtype(6))
    tree["feature"], tree["threshold"] = rng.integers(9, size=64), rng.integers(
        80, 140, 64
    )
    columns = rng.integers(225, size=(9, 700), dtype=np.uint8)
    target_nodes = rng.permutation(32)[:count]
    positions = {node: position for position, node in enumerate(target_nodes)}
    expected = [
        positions.get(node, count)
        for node in gradient_trees.find_nodes_at_level(tree, 5, columns)
    ]
    assert (
        gradient_trees.find_node_positions(target_nodes + 32, tree, 5, columns).tolist()
        == expected
    )


def test_histogram_function_is_pickled_once_for_all_passes(data, monkeypatch):
    matches = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def spy_reducer(pickler, value):
        matches.append(value is boosting._histograms)
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
    fit(data, replace(BOOSTING_SETTINGS, n_estimators=2))
    assert sum(matches) == 1


def test_partition_sum_function_is_not_pickled_again(spark, monkeypatch):
    matches = []
    original_reducer = cloudpickle.Pickler.reducer_override
    df = spark.range(0, 4, 1, 2)

    def spy_reducer(pickler, value):
        matches.append(value is blocks._sum_and_compress)
        return original_reducer(pickler, value)

    first_total = blocks.total(df, 2, np.float64, 1)
    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
    assert blocks.total(df, 2, np.float64, 1).tolist() == first_total.tolist() == [6]
    assert matches and not any(matches)


def test_large_partial_sums_are_merged_before_collect(spark, monkeypatch):
    collected_bytes = []
    original_collect = RDD.collect
    values = np.append(np.arange(100_000) % 7 - 3.0, [2**31, -(2**31) - 1, 2**45])

    def spy_collect(rdd):
        partial_sums = original_collect(rdd)
        collected_bytes.append(len(pickle.dumps(partial_sums)))
        return partial_sums

    monkeypatch.setattr(RDD, "collect", spy_collect)
    sums = blocks.total(
        spark.range(1, 9, 1, 10), 10, lambda factor: factor * values, len(values)
    )
    np.testing.assert_array_equal(sums, 36 * values)
    assert 0 < sum(collected_bytes) < values.nbytes / 2


def test_workers_have_few_gc_tracked_objects_during_aggregation(spark):
    def count_tracked_objects(_):
        return np.array([float(len(gc.get_objects()))])

    assert (
        blocks.total(spark.range(0, 1, 1, 1), 1, count_tracked_objects, 1)[0] < 25_000
    )


def test_cached_margins_are_not_rewritten_every_round(data, monkeypatch):
    persist_calls, original_persist = [], RDD.persist

    def spy_persist(rdd, storage_level):
        persist_calls.append(1)
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", spy_persist)
    settings = replace(BOOSTING_SETTINGS, n_estimators=9)
    model = fit(data, settings)
    assert len(persist_calls) == 3
    monkeypatch.setattr(boosting, "PENDING_TREES", 0)
    assert fit(data, settings).export() == model.export()


def test_boosting_cleans_up_checkpoints(spark, data, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 1)
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())
    fit(data, replace(BOOSTING_SETTINGS, n_estimators=3))
    assert set(scratch_dir.iterdir()) <= existing_paths


def test_boosting_selects_best_split_at_every_node(data):
    settings = replace(
        BOOSTING_SETTINGS, n_estimators=4, learning_rate=0.5, class_weight="balanced"
    )
    trees = fit(data, settings).trees
    rows = unpack_blocks(data)
    bins = rows["bins"]
    y_true = np.eye(3)[rows["label"]]
    counts = rows["copies"].sum(axis=1)
    weights = counts * (counts.sum() / (3 * counts @ y_true))[rows["label"]]
    margins = np.zeros_like(y_true)

    def compute_step_and_gain(mask):
        residual = (weights * mask) @ (y_true - probs)
        hessian = (weights * mask) @ (probs * (1 - probs)).sum(axis=1) / 2
        step = residual / (hessian + gradient_trees.LEAF_L2_PENALTY)
        return step, step @ residual

    def score_split(mask, feature, threshold):
        is_left = bins[:, feature] <= threshold
        return (
            compute_step_and_gain(mask & is_left)[1]
            + compute_step_and_gain(mask & ~is_left)[1]
        )

    assert len(trees) == 5
    for tree in trees[1:]:
        probs = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        nodes = np.ones(len(rows), int)
        for node in range(1, 8):
            mask = nodes == node
            feature, threshold = tree["feature"][node], tree["threshold"][node]
            best = max(
                score_split(mask, f, t) for f in range(6) for t in {255, *bins[mask, f]}
            )
            assert score_split(mask, feature, threshold) == pytest.approx(
                best, rel=1e-4
            )
            nodes[mask] = 2 * node + (bins[mask, feature] > threshold)
        steps = np.array(
            [0.5 * compute_step_and_gain(nodes == leaf)[0] for leaf in range(8, 16)]
        )
        used_leaves = np.unique(nodes - 8)
        np.testing.assert_allclose(
            tree["leaves"].T[used_leaves], steps[used_leaves], atol=2e-3
        )
        margins += tree["leaves"].T[nodes - 8]


def grow_tree(bins, labels, sample_counts, depth=math.inf, min_size=2, tree_no=0):
    rows = np.zeros(len(bins), blocks.build_row_dtype(bins.shape[1], 1))
    rows["bins"], rows["label"] = bins, labels
    key = decision_trees.derive_tree_key(1, tree_no)
    return decision_trees.grow(
        rows, sample_counts, np.array([1.0, 2.0, 0.7]), depth, min_size, key
    )


def test_tree_selects_best_gini_split_and_grows_until_pure():
    rng = np.random.default_rng(6)
    values = rng.permutation(200).astype(np.uint8)
    labels = rng.integers(3, size=200)
    sample_counts = rng.integers(1, 9, 200)
    nodes = grow_tree(values[:, None], labels, sample_counts)

    def compute_impurity(threshold):
        is_left = values <= threshold
        children = [
            np.bincount(labels, sample_counts * mask, 3) * [1, 2, 0.7]
            for mask in (is_left, ~is_left)
        ]
        return sum(
            child.sum() * (1 - ((child / child.sum()) ** 2).sum()) for child in children
        )

    assert nodes["threshold"][0] == np.argmin([compute_impurity(t) for t in range(199)])
    votes = decision_trees.compute_votes(
        [nodes.tobytes()], values[:, None], math.inf, 2
    )
    np.testing.assert_array_equal(votes.argmax(axis=1), labels)


def test_node_samples_features_until_valid_split_is_found():
    bins = np.zeros((2, 47), np.uint8)
    bins[1, 30] = 9
    for tree_no in range(50):
        root = grow_tree(bins, [0, 1], np.array([1, 1]), tree_no=tree_no)[0]
        assert (root["feature"], root["threshold"], root["left"]) == (30, 4, 1)


@pytest.mark.parametrize(("depth", "min_size"), [(3, 2), (math.inf, 5)])
def test_pruning_at_prediction_matches_pruning_at_training(depth, min_size):
    rng = np.random.default_rng(7)
    bins = rng.integers(224, size=(300, 9), dtype=np.uint8)
    labels = rng.integers(3, size=300)
    sample = bins, labels, rng.integers(1, 3, 300)
    full_trees = [grow_tree(*sample, tree_no=i).tobytes() for i in range(3)]
    pruned_trees = [grow_tree(*sample, depth, min_size, i).tobytes() for i in range(3)]
    np.testing.assert_array_equal(
        decision_trees.compute_votes(full_trees, bins, depth, min_size),
        decision_trees.compute_votes(pruned_trees, bins, math.inf, 2),
    )


@pytest.mark.parametrize("mean", [0.01, 1.0, 40.0, 5000.0])
def test_bootstrap_counts_have_poisson_mean_and_variance(mean):
    sample_counts = decision_trees.draw(
        np.arange(400_000, dtype=np.uint64), np.full(400_000, mean)
    )
    assert (sample_counts.mean(), sample_counts.var()) == pytest.approx(
        (mean, mean), rel=0.05
    )


def get_tree_nodes(model):
    return [np.frombuffer(tree, decision_trees.NODE_DTYPE) for tree in model.trees]


def test_exported_forest_is_compressed(spark):
    columns = [f"pmod(hash(id, '{name}'), 1000) AS {name}" for name in "ab"]
    examples = LabeledDataset(
        make_dataset(spark, 5000, "pmod(hash(id), 3)", *columns), ["a", "b"]
    )
    model = fit(examples.packed(), replace(FOREST_SETTINGS, n_estimators=3))
    assert 3 * sum(map(len, model.export())) < sum(
        nodes.nbytes for nodes in get_tree_nodes(model)
    )


def test_each_tree_balances_its_own_bootstrap_sample(data):
    def fit_root_nodes(**overrides):
        return np.array(
            [
                nodes[0]
                for nodes in get_tree_nodes(
                    fit(data, replace(FOREST_SETTINGS, **overrides))
                )
            ]
        )

    assert fit_root_nodes(class_weight=None)["size"].mean() == pytest.approx(
        1250, rel=0.03
    )
    assert fit_root_nodes(max_samples=300)["size"].mean() == pytest.approx(
        300, rel=0.05
    )
    assert not np.ptp(fit_root_nodes(class_weight="balanced_subsample")["votes"])
    balanced_votes = fit_root_nodes(class_weight="balanced")["votes"]
    assert 0 < np.abs(balanced_votes / balanced_votes.mean() - 1).max() < 0.4


def make_dataset(spark, num_rows, label_expr, *feature_exprs):
    """Build a dataset from SQL expressions over ``id``, with every fifth row in the test split."""
    split_expr = "IF(id % 5 = 0, 'test', 'train') AS split_name"
    df = spark.range(num_rows).selectExpr(
        "id", "id AS example_id", split_expr, *feature_exprs
    )
    return df.selectExpr("*", f"int({label_expr}) AS credit_score")


def test_inference_combines_batches_into_one_call(spark):
    def prepend_batch_size(bins):
        return np.column_stack([np.full(len(bins), float(len(bins))), bins])

    df = spark.range(0, 35_000, 1, 1).selectExpr("id % 3 AS x")
    result_df = df.select(
        "x", Binning(["x"], [[0.0, 1.0]]).compute(prepend_batch_size)
    ).distinct()
    assert sorted(map(tuple, result_df.collect())) == [
        (x, [35_000, x + 1]) for x in range(3)
    ]


def test_shallow_trees_on_large_dataset_are_distinct(spark, no_broadcast):
    names = [f"x{i}" for i in range(9)]
    columns = [f"pmod(hash(id, '{name}'), 1000) AS {name}" for name in names]
    examples = LabeledDataset(
        make_dataset(spark, 500_000, "(x0 + x1 + x2) DIV 1000", *columns), names
    )
    trees = get_tree_nodes(
        fit(examples.packed(), replace(FOREST_SETTINGS, max_depth=4))
    )
    assert examples.train_rows == 400_000
    assert len({tuple(nodes["feature"]) for nodes in trees}) == len(trees) == 30
    assert {np.count_nonzero(nodes["left"] == 0) for nodes in trees} == {16}


def test_cross_validation_predictions_are_out_of_fold(sets):
    random_labels_df = sets.where("example_id >= 500").selectExpr(
        "example_id",
        "split_name",
        *FEATURES,
        "pmod(hash(example_id), 3) AS credit_score",
    )
    overfit = replace(
        BOOSTING_SETTINGS, n_estimators=12, max_depth=8, learning_rate=1.0
    )
    candidates = [
        FOREST_SETTINGS,
        replace(FOREST_SETTINGS, max_depth=1),
        overfit,
        replace(overfit, n_estimators=2),
    ]
    confusion_df = cross_validate(
        LabeledDataset(random_labels_df, FEATURES).in_folds(seed=None), candidates
    )
    by_setting = confusion_df.toPandas().groupby("setting_no")
    assert len(by_setting) == len(candidates)
    for _, counts in by_setting:
        assert counts.groupby("fold_no").row_count.sum().tolist() == [150] * 5
        assert (
            counts.row_count[counts.true_class == counts.predicted_class].sum()
            < 0.4 * 750
        )


def test_training_requires_labeled_rows(sets):
    with pytest.raises(ValueError, match="no labelled 'train' rows"):
        LabeledDataset(sets.where("split_name = 'test'"), FEATURES)


def test_default_grids():
    model_types = [settings.model_type for settings in expand_grids(GRIDS)]
    assert model_types == ["forest"] * 36 + ["boost_a"] * 27 + ["boost_b"] * 27


@pytest.mark.parametrize(
    ("grids", "complaint"),
    [
        ({"linear": {}}, "Unknown model family 'linear'"),
        ({"forest": {"depth": [3]}}, "grid of forest: depth"),
        ({"boost_a": {"max_depth": [None]}}, "cannot use max_depth=None"),
        ({}, "at least one"),
    ],
)
def test_invalid_grids_are_rejected(grids, complaint):
    with pytest.raises(ValueError, match=complaint):
        expand_grids(grids)
