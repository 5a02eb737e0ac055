"""Base classes and shared types for the three classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from fractions import Fraction
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.errors import TrainingDataError
from delaylab.models.preparation import Preparation
from delaylab.operators.sampling import class_weights, build_stratified_predicates
from delaylab.sources.files import Location
from delaylab.sources.scratch import materialize

MAX_ROWS_PER_TASK = 1_000_000


class TrainingSet:
    """Encoded training rows and the weights that balance the two classes."""

    def __init__(self, encoded: DataFrame, preparation: Preparation):
        self.rows = encoded.select("row_id", "is_delayed", "numeric_values", "slots")
        self.preparation = preparation
        class_stats = sorted(class_weights(encoded).collect())
        if [row.is_delayed for row in class_stats] != [0, 1]:
            raise TrainingDataError("Training needs both delayed and on-time flights")
        self.size = sum(row.n_rows for row in class_stats)
        self.class_weights = [row.weight for row in class_stats]
        # Cache samples, since every trial in a hyperparameter search requests the same one.
        self._draws: dict[tuple[int, int], TrainingSet] = {}

    def at_most(self, max_rows: int, seed: int) -> TrainingSet:
        """Return a seeded stratified sample of ``max_rows`` rows, or ``self`` if small enough."""
        if self.size <= max_rows:
            return self
        if (max_rows, seed) not in self._draws:
            rate = Fraction(max_rows, self.size)
            sample = self.rows.filter(
                *build_stratified_predicates(self.rows, [rate], f"fit-{seed}")
            )
            self._draws[max_rows, seed] = TrainingSet(
                materialize(sample), self.preparation
            )
        return self._draws[max_rows, seed]

    def spread_over(self, n_partitions: int) -> DataFrame:
        """Repartition and sort by ``row_id`` so lost partitions recompute deterministically."""
        return self.rows.repartition(n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )

    @contextmanager
    def cached_vectors(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``features``, ``label`` and ``weight`` for Spark ML, cached within the context."""
        vectors_df = self.preparation.with_vector(df).select(
            "features",
            F.col("is_delayed").alias(
                "label", metadata={"ml_attr": {"type": "binary"}}
            ),
            F.lit(self.class_weights)[F.col("is_delayed")].alias("weight"),
        )
        try:
            yield vectors_df.persist()
        finally:
            vectors_df.unpersist()


class Model(ABC):
    """A fitted classifier and its feature preprocessing."""

    preparation: Preparation

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a delay, using only the features the model was trained on."""
        scored_df = self.score_encoded(self.preparation.encode(df))
        return scored_df.select(*df.columns, "probability")

    @abstractmethod
    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Add ``probability`` to rows already encoded by the model's ``preparation``."""

    def score_swapped(self, pairs_df: DataFrame) -> DataFrame:
        """Score each encoded row once per feature, swapping in its value from the ``donor`` struct.

        Adds the ``feature`` index and ``probability``, and drops the encoded inputs and ``donor``.
        """

        def swap_feature(column_name: str, feature_offset: int) -> Column:
            def select_value(value: Column, index: Column) -> Column:
                is_swapped = index + feature_offset == F.col("feature")
                return F.when(is_swapped, F.col("donor")[column_name][index]).otherwise(
                    value
                )

            return F.transform(column_name, select_value)

        feature_indices = list(range(len(self.preparation.features)))
        swapped_df = (
            pairs_df.withColumn("feature", F.explode(F.lit(feature_indices)))
            .withColumn("numeric_values", swap_feature("numeric_values", 0))
            .withColumn("slots", swap_feature("slots", len(self.preparation.scales)))
        )
        return self.score_encoded(swapped_df).drop("numeric_values", "slots", "donor")

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Save the fitted parameters. The ``preparation`` is saved separately."""

    @classmethod
    @abstractmethod
    def load(cls, folder: Location, preparation: Preparation) -> Model:
        """Load a model written by ``save``."""

    def importances(self) -> list[float] | None:
        """Return normalized feature importances, or ``None`` if the model does not provide them."""
        return None


class LogUniform(NamedTuple):
    """A hyperparameter range sampled uniformly on a log scale."""

    low: float
    high: float


SearchSpace = Mapping[str, LogUniform | Sequence[Any]]
Scorer = Callable[[DataFrame], DataFrame]


class Learner(ABC):
    """Holds the hyperparameters for one type of classifier. Subclasses are frozen dataclasses."""

    model_id: ClassVar[str]
    model_type: ClassVar[type[Model]]
    # Whether a validation set is held out of training to tune the decision threshold.
    tunes_threshold: ClassVar[bool]
    search_space: ClassVar[SearchSpace]
    search_candidates: ClassVar[int]
    # Preferred number of search trials to batch into one ``scorers`` call.
    trials_together: ClassVar[int]

    def for_search(self) -> Learner:
        """Return the base configuration for a hyperparameter search."""
        return self

    def fit(self, data: TrainingSet) -> Model:
        (model,) = self.fit_together([Trial(self, data)])
        return model

    @classmethod
    @abstractmethod
    def fit_together(cls, trials: Sequence[Trial]) -> list[Model]:
        """Fit one model per trial, sharing computation where possible."""

    def family(self, data: TrainingSet) -> Hashable:
        """Return a grouping key. A search only batches trials that have the same key."""
        return None

    @classmethod
    def scorers(cls, trials: Sequence[Trial]) -> list[Scorer]:
        """Fit the trials and return each model's ``score_encoded``, which is all a search needs."""
        return [model.score_encoded for model in cls.fit_together(trials)]


class Trial(NamedTuple):
    learner: Learner
    data: TrainingSet
