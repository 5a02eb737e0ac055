"""A train/test split of the processed flights, with preprocessing fitted on the training rows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.errors import require_columns
from delaylab.models.base import Learner, Model, TrainingSet
from delaylab.models.preparation import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SCHEDULE_FEATURES,
    Preparation,
    correlated_features,
)
from delaylab.models.search import Search, SearchResult
from delaylab.operators.sampling import (
    SEED,
    TEST_FRACTION,
    stratified_split,
    with_folds,
)
from delaylab.session import run_in_parallel
from delaylab.sources.csv_tables import read_processed
from delaylab.sources.scratch import materialize

_METADATA_COLUMNS = ("row_id", "is_delayed", "split", "is_validation")


@dataclass(frozen=True)
class Experiment:
    """A split shared across models, so results are comparable and preprocessing runs only once."""

    rows: DataFrame
    encoded: DataFrame
    preparation: Preparation
    dropped_features: list[str]
    seed: int

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> Experiment:
        """Split and prepare the processed table, or its CSV export, at ``path``."""
        return cls.of(read_processed(spark, path), test_share, seed)

    @classmethod
    def of(
        cls,
        processed_df: DataFrame,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
        store_inputs: bool = True,
    ) -> Experiment:
        """Split and encode ``processed_df``, which is read repeatedly and should be materialized.

        Callers that read ``encoded`` only once can pass ``store_inputs=False``.
        """
        required_columns = [
            "row_id",
            "is_delayed",
            *SCHEDULE_FEATURES,
            *CATEGORICAL_FEATURES,
        ]
        require_columns(processed_df.columns, required_columns, "The processed table")
        return cls.of_split(
            stratified_split(processed_df, test_share, seed), seed, store_inputs
        )

    @classmethod
    def of_split(
        cls, df: DataFrame, seed: int = SEED, store_inputs: bool = True
    ) -> Experiment:
        """Encode rows that have ``split`` and ``is_validation`` columns. Drop empty features."""
        numeric_features = [name for name in NUMERIC_FEATURES if name in df.columns]
        train_df = df.filter(F.col("split") == "train")
        # Features are scaled independently, so fitting can run alongside correlation pruning.
        redundant, preparation = run_in_parallel(
            df.sparkSession,
            [
                lambda: correlated_features(train_df, numeric_features)
                .filter("dropped")
                .collect(),
                lambda: Preparation.fit(
                    train_df, [*numeric_features, *CATEGORICAL_FEATURES]
                ),
            ],
        )
        dropped = sorted((row.feature for row in redundant), key=numeric_features.index)
        preparation = preparation.only(set(preparation.features).difference(dropped))
        encoded = preparation.encode(df).select(
            *_METADATA_COLUMNS, "numeric_values", "slots"
        )
        if store_inputs:
            encoded = materialize(encoded)
        return cls(df, encoded, preparation, dropped, seed)

    def only(self, features: Collection[str], store_inputs: bool = True) -> Experiment:
        """Return the same split restricted to ``features``, reusing the encoded values."""
        dropped = [name for name in self.dropped_features if name in features]
        if set(self.preparation.features).issubset(features):
            return replace(self, dropped_features=dropped)
        encoded = self.preparation.narrowed(self.encoded, features)
        if store_inputs:
            encoded = materialize(encoded)
        return Experiment(
            self.rows, encoded, self.preparation.only(features), dropped, self.seed
        )

    def fit(self, learner: Learner) -> Model:
        return learner.fit(
            TrainingSet(self.encoded.filter(_is_fit_row(learner)), self.preparation)
        )

    def search(self, learner: Learner, config: Search) -> SearchResult:
        features = self.preparation.features
        train_df = self.rows.filter(F.col("split") == "train").select(
            *_METADATA_COLUMNS, *features
        )
        folds_df = with_folds(train_df, config.folds, self.seed)
        return config.run(learner, folds_df.filter(_is_fit_row(learner)), features)

    def held_out_scores(self, learner: Learner, model: Model) -> DataFrame:
        """Return the predicted probability for every row held out from training."""
        scored_df = model.score_encoded(self.encoded.filter(~_is_fit_row(learner)))
        holdout = F.when(F.col("is_validation"), "validation").otherwise("test")
        return scored_df.select(
            "row_id", holdout.alias("holdout"), "is_delayed", "probability"
        )


def _is_fit_row(learner: Learner) -> Column:
    """Match training rows, excluding validation rows if they are used for threshold tuning."""
    is_train = F.col("split") == "train"
    return is_train & ~F.col("is_validation") if learner.tunes_threshold else is_train
