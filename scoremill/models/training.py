"""Training, cross-validation, prediction and persistence for all model families."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import assign, is_in
from scoremill.models import boosting, forest
from scoremill.models.binning import Binning
from scoremill.models.blocks import (
    NUM_CLASSES,
    NO_FOLD,
    PackedRows,
    collect_ordered_results,
)
from scoremill.models.settings import Settings
from scoremill.operators.splitting import Strata
from scoremill.schema import CLASS_INDICES, FEATURES, NUM_FOLDS, LABEL
from scoremill.session import run_concurrently
from scoremill.sources import files
from scoremill.sources.tables import require_columns, create_small_dataframe

Model = forest.Forest | boosting.BoostedTrees
PREDICTED_CLASS_EXPR = (
    "int(array_position(probabilities, array_max(probabilities))) - 1"
)
_TREE_SCHEMA = "number bigint, result binary"
# Trees are serialized into the task that writes them, and tasks are limited to 128 MB by default.
_BYTES_PER_FILE = 4 << 20


class LabeledDataset:
    """The labeled rows of a DataFrame with ``example_id``, ``split_name``, features and a label.

    ``features`` is either a sequence of column names or a ``Binning`` fitted on the training rows.
    """

    def __init__(self, sets: DataFrame, features: Sequence[str] | Binning = FEATURES):
        feature_names = () if isinstance(features, Binning) else features
        require_columns(
            sets,
            ["example_id", "split_name", *feature_names, LABEL],
            "the training sets",
        )
        labeled_df = sets.filter(is_in(LABEL, CLASS_INDICES))
        self.spark = sets.sparkSession
        self.train = labeled_df.filter("split_name = 'train'")
        self.test = labeled_df.filter("split_name = 'test'")
        self._strata, self._binning, self.test_rows = run_concurrently(
            self.spark,
            [
                partial(Strata, self.train, LABEL, CLASS_INDICES, "example_id"),
                lambda: (
                    Binning.learn(self.train, feature_names)
                    if feature_names
                    else features
                ),
                self.test.count,
            ],
        )
        self.fold_no = cache(self._strata.fold_no)
        self.train_rows = sum(self._strata.sizes.values())
        if not self.train_rows:
            raise ValueError("There are no labelled 'train' rows to learn from.")

    def packed(self) -> PackedRows:
        """Pack the training rows for fitting."""
        return PackedRows.pack(self.train, self._binning, self.train_rows, 1, "0")

    def in_folds(self, seed: int | None, folds: int = NUM_FOLDS) -> PackedRows:
        """Pack the training rows into stratified folds, shuffled if seeded, else ordered by ID."""
        fold_no = self.fold_no(folds, seed)
        return PackedRows.pack(
            self.train, self._binning, self.train_rows, folds, fold_no
        )

    def with_sizes(self, summary_df: DataFrame) -> DataFrame:
        """Add the ``train_rows`` and ``test_rows`` count columns to a summary."""
        return assign(
            summary_df, train_rows=f"{self.train_rows}L", test_rows=f"{self.test_rows}L"
        )


def fit(data: PackedRows, settings: Settings) -> Model:
    """Fit a model on all packed rows, ignoring folds."""
    return fit_fold_models(data, settings, [NO_FOLD])[0]


def fit_all(data: PackedRows, candidates: Sequence[Settings]) -> list[Model]:
    """Fit each candidate on all packed rows. Boosted models of the same shape share data passes."""
    models = {}

    def fit_candidates(learner, indices: list[int]) -> None:
        model_specs = [(candidates[index], NO_FOLD) for index in indices]
        models.update(zip(indices, learner.fit(data, model_specs)))

    _run_per_learner(data, candidates, fit_candidates)
    return [models[index] for index in range(len(candidates))]


def fit_fold_models(
    data: PackedRows, settings: Settings, folds: Sequence[int]
) -> list[Model]:
    """Fit one model per fold, holding that fold out."""
    learner = forest if settings.is_forest else boosting
    return learner.fit(data, [(settings, fold) for fold in folds])


def cross_validate(data: PackedRows, candidates: Sequence[Settings]) -> DataFrame:
    """Return confusion counts per ``fold_no`` and ``setting_no`` (the index in ``candidates``)."""
    spark = data.blocks.sparkSession
    counts = np.zeros((len(candidates), len(data.folds), NUM_CLASSES**2), np.int64)

    def evaluate_candidates(learner, indices: list[int]) -> None:
        counts[indices] = learner.cross_validate(
            data, [candidates[index] for index in indices]
        )

    _run_per_learner(data, candidates, evaluate_candidates)
    rows = [
        (*key, *divmod(class_pair, NUM_CLASSES), n)
        for (*key, class_pair), n in np.ndenumerate(counts)
        if n
    ]
    columns = "setting_no", "fold_no", "true_class", "predicted_class", "row_count"
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} bigint" for name in columns)
    )


def _run_per_learner(
    data: PackedRows, candidates: Sequence[Settings], action: Callable
) -> None:
    """Call ``action`` with each learner and the indices of its candidates.

    Learners run concurrently only if boosting leaves cores idle. Otherwise its passes would queue
    behind the forest's tasks, and its rows would be cached on whichever executors were free first.
    """
    spark = data.blocks.sparkSession
    indices_by_learner = defaultdict(list)
    for index, settings in enumerate(candidates):
        indices_by_learner[forest if settings.is_forest else boosting].append(index)
    max_workers = 2 if data.partitions < spark.sparkContext.defaultParallelism else 1
    run_concurrently(
        spark,
        [partial(action, *group) for group in indices_by_learner.items()],
        max_workers,
    )


def predict(model: Model, rows: DataFrame) -> DataFrame:
    """Add the class ``probabilities`` and the most probable class as ``predicted_class``."""
    return assign(model.add_probabilities(rows), predicted_class=PREDICTED_CLASS_EXPR)


def save_model(
    spark: SparkSession, model: Model, path: str, scaler_digest: str | None = None
) -> None:
    """Save a model to the directory ``path``, replacing any existing model.

    The trees are written to a new subdirectory before ``model.json`` is updated to point to it, so
    an interrupted save leaves the previous model intact.
    """
    trees_dir = f"trees-{uuid.uuid4().hex[:12]}"
    serialized_trees = model.export()
    num_partitions = min(
        math.ceil(sum(map(len, serialized_trees)) / _BYTES_PER_FILE),
        len(serialized_trees),
    )
    trees_rdd = spark.sparkContext.parallelize(
        list(enumerate(serialized_trees)), num_partitions
    )
    spark.createDataFrame(trees_rdd, _TREE_SCHEMA).write.parquet(f"{path}/{trees_dir}")
    metadata = {
        "settings": asdict(model.settings),
        "binning": vars(model.binning),
        "trees": trees_dir,
        "scaler_digest": scaler_digest,
    }
    files.write_json(spark, f"{path}/model.json", metadata)


def describe_model(spark: SparkSession, path: str) -> dict:
    """Read a saved model's metadata without loading its trees."""
    if not files.exists(spark, f"{path}/model.json"):
        raise FileNotFoundError(
            f"No model is saved at {path}. Run the training job first."
        )
    return files.read_json(spark, f"{path}/model.json")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    metadata = describe_model(spark, path)
    settings = Settings(**metadata["settings"])
    binning = Binning(**metadata["binning"])
    trees = collect_ordered_results(
        spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/{metadata['trees']}")
    )
    model_class = forest.Forest if settings.is_forest else boosting.BoostedTrees
    return model_class.restore(settings, binning, trees)
