"""Score and explain rows with a linear model that is stored as a table of terms.

The few numeric terms become column expressions. Categorical terms are unbounded in number, so they
stay in a lookup table keyed by category code. This avoids cross joining rows with terms.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from delaylab.errors import MissingInputError
from delaylab.functions.metrics import sigmoid
from delaylab.models.preparation import CATEGORICAL_FEATURES, NUMERIC_FEATURES, Scaler
from delaylab.operators.joins import with_lookup
from delaylab.operators.projection import with_columns_computed_once
from delaylab.session import run_in_parallel
from delaylab.sources.scratch import materialize

NUM_REASONS = 5
MAX_NUMERIC_TERMS = 1000

_CONTRIBUTIONS_TYPE = (
    "array<struct<size:double,term_id:bigint,term_name:string,contribution:double>>"
)


def _contribution(value: Column, term_id: Column, term_name: Column) -> Column:
    """Build a contribution struct that sorts by absolute value, then by term ID."""
    return F.struct(
        F.abs(value).alias("size"),
        term_id.cast("bigint").alias("term_id"),
        term_name.alias("term_name"),
        value.alias("contribution"),
    )


def _contributions_array(terms: Iterable[tuple[Row, Column]]) -> Column:
    contributions = [
        _contribution(value, F.lit(term.term_id), F.lit(term.term_name))
        for term, value in terms
    ]
    return F.array(*contributions).cast(_CONTRIBUTIONS_TYPE)


def _effect_column_name(feature: str) -> str:
    return f"_{feature}_effect"


def _term_column_name(term: Row) -> str:
    return f"_term_{term.term_id}"


class LinearModel:
    """A logistic model defined by its ``terms`` and the ``codes`` that activate categorical terms.

    ``terms`` has the schema of the model_terms table without ``categories``. ``codes`` has one
    row per ``term_id`` and ``code``. Methods that return columns expect a DataFrame produced
    by ``with_terms``.
    """

    def __init__(self, terms: DataFrame, codes: DataFrame):
        is_dense = F.col("term_kind").isin("intercept", "numeric")
        dense, self._last_terms = run_in_parallel(
            terms.sparkSession,
            [
                terms.filter(is_dense)
                .orderBy("term_id")
                .limit(MAX_NUMERIC_TERMS + 1)
                .collect,
                # Rows with fewer than five effects are padded with the highest-ID inactive terms.
                terms.filter(~is_dense)
                .orderBy(F.desc("term_id"))
                .limit(NUM_REASONS)
                .collect,
            ],
        )
        if len(dense) > MAX_NUMERIC_TERMS:
            raise ValueError(
                f"A linear model has at most {MAX_NUMERIC_TERMS} numeric terms"
            )
        if not dense and not self._last_terms:
            raise MissingInputError("The linear model has no terms")
        self._intercept = sum(
            (term.weight for term in dense if term.term_kind == "intercept"), 0.0
        )
        self._numeric_terms = [term for term in dense if term.term_kind == "numeric"]
        self._effects = materialize(self._code_effects(terms, codes))

    @classmethod
    def from_table(cls, model_terms: DataFrame) -> LinearModel:
        code = F.explode(F.array_distinct("categories")).alias("code")
        return cls(model_terms.drop("categories"), model_terms.select("term_id", code))

    def _all_off(self, feature: str | None) -> Column:
        """Return zero-valued padding terms for ``feature``, or for unknown features if None."""
        return _contributions_array(
            (term, F.lit(0.0))
            for term in self._last_terms
            if feature
            == (term.input_name if term.input_name in CATEGORICAL_FEATURES else None)
        )

    def _code_effects(self, terms: DataFrame, codes: DataFrame) -> DataFrame:
        """Aggregate the total weight and candidate top contributions per feature and code."""
        term = _contribution(F.col("weight"), F.col("term_id"), F.col("term_name"))
        rank = F.row_number().over(
            Window.partitionBy("input_name", "code").orderBy(term.desc())
        )
        padding = F.coalesce(
            *(
                F.when(F.col("input_name") == name, self._all_off(name))
                for name in CATEGORICAL_FEATURES
            )
        )
        inactive = F.filter(
            padding, lambda x: ~F.array_contains("switched_on.term_id", x["term_id"])
        )
        return (
            terms.filter(F.col("term_kind") == "category")
            .join(codes, "term_id")
            .withColumn("rank", rank)
            .groupBy("input_name", "code")
            .agg(
                F.sum("weight").alias("weight"),
                F.collect_list(F.when(F.col("rank") <= NUM_REASONS, term)).alias(
                    "switched_on"
                ),
            )
            .select(
                "input_name",
                "code",
                "weight",
                F.concat("switched_on", inactive).alias("terms"),
            )
        )

    def with_terms(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add each term's contribution to every row. Missing numeric values must be null.

        ``salt`` is any expression that varies from row to row.
        """
        numeric_cols = {
            name: F.col(name) for name in df.columns if name in NUMERIC_FEATURES
        }
        for feature in CATEGORICAL_FEATURES:
            join_key = {"input_name": F.lit(feature), "code": F.col(feature)}
            df = with_lookup(
                df, self._effects, join_key, _effect_column_name(feature), salt
            )
        contributions = {
            _term_column_name(term): _scale_and_weight(
                term, numeric_cols.get(term.input_name, F.lit(None))
            )
            for term in self._numeric_terms
        }
        return with_columns_computed_once(df, **contributions) if contributions else df

    def log_odds(self, exclude: Collection[str] = ()) -> Column:
        """Sum all terms except those of the numeric features in ``exclude``."""
        numeric = [
            F.col(_term_column_name(term))
            for term in self._numeric_terms
            if term.input_name not in exclude
        ]
        categorical = [
            F.coalesce(F.col(_effect_column_name(name))["weight"], F.lit(0.0))
            for name in CATEGORICAL_FEATURES
        ]
        return sum(numeric + categorical, F.lit(self._intercept))

    def log_odds_of(self, features: Mapping[str, Column]) -> Column:
        """Sum the numeric terms of ``features``, evaluated at the given values."""
        terms = [term for term in self._numeric_terms if term.input_name in features]
        return sum(
            (_scale_and_weight(term, features[term.input_name]) for term in terms),
            F.lit(0.0),
        )

    def probability(self) -> Column:
        return sigmoid(self.log_odds())

    def strongest_terms(self) -> Column:
        """Return a row's top five terms by magnitude, with ``term_name`` and ``contribution``."""
        candidates = F.concat(
            _contributions_array(
                (term, F.col(_term_column_name(term))) for term in self._numeric_terms
            ),
            self._all_off(None),
            *(
                F.coalesce(
                    F.col(_effect_column_name(name))["terms"], self._all_off(name)
                )
                for name in CATEGORICAL_FEATURES
            ),
        )
        return F.slice(F.sort_array(candidates, asc=False), 1, NUM_REASONS)

    def has_unseen_code(self) -> Column:
        """Return whether any of a row's category codes has no matching term for its feature."""
        return F.greatest(
            *(
                F.col(_effect_column_name(name)).isNull()
                for name in CATEGORICAL_FEATURES
            )
        )


def _scale_and_weight(term: Row, value: Column) -> Column:
    # Adding 0.0 normalizes -0.0 (a negative weight times zero) to 0.0.
    return (
        Scaler(term.fill_value, term.center, term.spread).apply(value) * term.weight
        + 0.0
    )
