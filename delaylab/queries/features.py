"""Queries for sampling, dataset splitting and feature preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.models import preparation
from delaylab.models.experiment import Experiment
from delaylab.models.preparation import CATEGORICAL_FEATURES, FEATURES
from delaylab.operators import sampling
from delaylab.operators.sampling import SEED, TEST_FRACTION
from delaylab.queries import tables
from delaylab.session import run_in_parallel
from delaylab.sources.scratch import materialize

FLIGHT_SAMPLE_SIZE = 150_000


def _materialize_columns(flights: DataFrame, *columns: str) -> DataFrame:
    """Materialize the required columns so that sampling does not reparse them on every pass."""
    return materialize(flights.select("row_id", *columns, "is_delayed"))


def _get_train_rows(flights: DataFrame) -> DataFrame:
    split = sampling.stratified_split(flights)
    return split.filter(F.col("split") == "train").select(*flights.columns)


def _load_numeric_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    flights = _materialize_columns(tables.processed(spark, data_dir), *FEATURES)
    return run_in_parallel(
        spark,
        [
            lambda: _get_train_rows(flights),
            lambda: preparation.available_numeric_features(flights),
        ],
    )


def sample_flights(
    spark: SparkSession,
    data_dir: str,
    size: int | None = FLIGHT_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of exactly ``size`` clean flights, or all if None."""
    flights = _materialize_columns(
        tables.clean(spark, data_dir), "fl_date", *CATEGORICAL_FEATURES
    )
    return sampling.exact_sample(flights, size, seed)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split flights into exact-size train, validation and test sets, stratified by delay label."""
    return sampling.stratified_split(
        _materialize_columns(tables.clean(spark, data_dir)), test_share, seed
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three folds, stratified by delay label."""
    return sampling.with_folds(
        _get_train_rows(_materialize_columns(tables.clean(spark, data_dir)))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance delayed and on-time training rows."""
    return sampling.class_weights(
        _get_train_rows(_materialize_columns(tables.clean(spark, data_dir)))
    )


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's missing rate and whether it is used in training."""
    return preparation.feature_availability(tables.processed(spark, data_dir))


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify numeric features highly correlated with an earlier feature in the training set."""
    return preparation.correlated_features(
        *_load_numeric_training_data(spark, data_dir)
    )


def fit_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value, centre and scale of each numeric feature retained after pruning."""
    train, numeric_features = _load_numeric_training_data(spark, data_dir)
    scaling, pruning = run_in_parallel(
        spark,
        [
            lambda: preparation.numeric_scaling(train, numeric_features),
            lambda: preparation.correlated_features(train, numeric_features),
        ],
    )
    return scaling.join(pruning.filter("dropped"), "feature", "left_anti")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map training set carriers and airports to one-hot indices, grouping rare categories."""
    flights = _materialize_columns(tables.clean(spark, data_dir), *CATEGORICAL_FEATURES)
    return preparation.category_vocabulary(_get_train_rows(flights))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each processed flight as scaled numeric values and active one-hot indices."""
    flights = _materialize_columns(tables.processed(spark, data_dir), *FEATURES)
    experiment = Experiment.of(flights, store_inputs=False)
    return experiment.encoded.select(
        "row_id",
        "split",
        "is_delayed",
        "numeric_values",
        experiment.preparation.hot_positions().alias("hot_positions"),
        F.lit(len(experiment.preparation.inputs)).alias("n_inputs"),
    )
