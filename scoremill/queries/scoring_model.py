"""Model training for the scoring queries, since the input data includes no pretrained model."""

from pyspark.sql import SparkSession

from scoremill.models.scorer import Scorer
from scoremill.models.settings import BASELINES
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table

SCORING_MODEL = BASELINES["boost_b"]


def fit_and_save_scorer(spark: SparkSession, data_dir: str) -> str:
    """Fit a scaler and ``SCORING_MODEL`` on the training split, save them and return the path."""
    model_dir = new_scratch_path(spark, "scorer")
    Scorer.fit(read_table(spark, data_dir, "feature_rows"), SCORING_MODEL).save(
        spark, model_dir
    )
    return model_dir
