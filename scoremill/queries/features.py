"""Queries that encode, split and scale the data for training."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import select
from scoremill.jobs import prepare
from scoremill.operators import splitting
from scoremill.operators.profile import summarize_by_group
from scoremill.operators.scaling import Scaler
from scoremill.plans import features
from scoremill.plans.cleaning import clean
from scoremill.plans.learned_flags import LearnedFlags
from scoremill.schema import CLASS_INDICES, FEATURES, NUM_FOLDS, LABEL, SEED
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table, table_path
from scoremill.sources.training_sets import export_csv, read_csv

_IS_TRAIN = "split_name = 'train'"


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_records")


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def _prepare_splits(
    spark: SparkSession, data_dir: str, train_statistics: bool
) -> DataFrame:
    paths = table_path(data_dir, "credit_records"), new_scratch_path(spark, "prepare")
    splits_df = prepare.prepare_training_data(
        spark, *paths, train_statistics=train_statistics
    )
    return splits_df.withColumnRenamed("example_id", "row_id")


def _assign_folds(spark: SparkSession, data_dir: str, seed: int | None) -> DataFrame:
    train_df = _read_feature_rows(spark, data_dir).filter(_IS_TRAIN)
    strata = splitting.Strata(train_df, LABEL, CLASS_INDICES, "example_id")
    return select(
        strata.rows, "example_id", LABEL, fold_no=strata.fold_no(NUM_FOLDS, seed)
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job to build standardised train and test sets from the raw records."""
    return _prepare_splits(spark, data_dir, train_statistics=False)


def prepare_with_train_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the train and test sets without data leakage from test rows or between customers."""
    return _prepare_splits(spark, data_dir, train_statistics=True)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the ordered categorical columns and the label."""
    return features.encode_categories(_read_raw_records(spark, data_dir))


def loan_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the loan type vocabulary, then multi-hot encode each record's loans."""
    source_df = features.extract_flag_sources(_read_raw_records(spark, data_dir))
    vocabulary = features.learn_loan_types(source_df)
    vocabulary.save(new_scratch_path(spark, "loan-types"))
    return features.multi_hot_encode_loans(source_df, vocabulary)


def occupation_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the occupation vocabulary, then one-hot encode occupations, dropping the first category."""
    source_df = features.extract_flag_sources(_read_raw_records(spark, data_dir))
    vocabulary = features.learn_occupations(source_df)
    vocabulary.save(new_scratch_path(spark, "occupations"))
    return features.one_hot_encode_occupations(source_df, vocabulary)


def encode_with_learned_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records and encode them with vocabularies fitted on them, listing each record's active flags."""
    cleaned_df = clean(_read_raw_records(spark, data_dir)).cleaned
    encoder = LearnedFlags.learn(cleaned_df)
    encoder.save(new_scratch_path(spark, "vocabularies"))
    return encoder.encode(cleaned_df)


def feature_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a release that the flags derived from the data match the fixed list used for scoring."""
    return features.compare_with_fixed_flags(
        features.extract_flag_sources(_read_raw_records(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split, stratified by class."""
    records_df = _read_raw_records(spark, data_dir)
    split_expr = prepare.plan_split(records_df, new_scratch_path(spark, "split"))
    return select(
        records_df.filter(features.HAS_LABEL), "row_id", LABEL, split_name=split_expr
    )


def shuffled_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the training rows to five stratified folds for evaluation."""
    return _assign_folds(spark, data_dir, SEED)


def ordered_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows, in order, to five stratified folds for tuning."""
    return _assign_folds(spark, data_dir, None)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so the majority class does not dominate training."""
    return splitting.class_weights(
        _read_feature_rows(spark, data_dir).filter(_IS_TRAIN), LABEL, CLASS_INDICES
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the training rows, then return each feature's saved mean and scale."""
    path = new_scratch_path(spark, "scaler")
    Scaler.fit(_read_feature_rows(spark, data_dir).filter(_IS_TRAIN), FEATURES).save(
        spark, path
    )
    return Scaler.load(spark, path).to_table(spark)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all rows using training set statistics."""
    features_df = _read_feature_rows(spark, data_dir)
    return Scaler.fit(features_df.filter(_IS_TRAIN), FEATURES).transform(features_df)


def export_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and test sets to CSV, read them back and summarise each split."""
    export_dir = new_scratch_path(spark, "export")
    export_csv(_read_feature_rows(spark, data_dir), export_dir)
    return summarize_by_group(
        read_csv(spark, export_dir), "split_name", [*FEATURES, LABEL]
    )
