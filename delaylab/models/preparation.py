"""Feature preprocessing for processed flights. All parameters are fitted on training data only."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.errors import require_columns
from delaylab.functions.cells import MISSING_CODE, finite_or_null
from delaylab.functions.weather import weather_columns
from delaylab.operators.cleaning import CODE_COLUMNS
from delaylab.operators.correlation import correlations
from delaylab.operators.joins import with_lookup
from delaylab.operators.projection import unpivot_features
from delaylab.operators.quantiles import (
    quantile,
    rank_value_counts,
    value_at,
    value_counts,
)
from delaylab.operators.registry import CATEGORICAL_PREFIX, NUMERIC_PREFIX
from delaylab.session import run_in_parallel
from delaylab.sources.files import Location
from delaylab.sources.scratch import materialize

SCHEDULE_FEATURES = (
    "dep_hour",
    "month",
    "day_of_week",
    "distance",
    "dep_hour_sin",
    "dep_hour_cos",
)
NUMERIC_FEATURES = (*SCHEDULE_FEATURES, *weather_columns())
CATEGORICAL_FEATURES = CODE_COLUMNS
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

MAX_CORRELATION = 0.9
MAX_SLOTS = 50
POOLED_SLOT = "infrequent"

_MIN_SPREAD = 1e-12
_VOCABULARY_SCHEMA = "feature STRING, category STRING, slot INT"


def _feature_position(feature_col: str) -> Column:
    return (
        F.array_position(F.lit(list(FEATURES)), F.col(feature_col))
        .cast("int")
        .alias("position")
    )


def feature_availability(processed: DataFrame) -> DataFrame:
    """Return each feature's missing rate. Only all-null weather features are marked unused."""
    required = (*SCHEDULE_FEATURES, *CATEGORICAL_FEATURES)
    require_columns(processed.columns, required, "The processed table")

    def count_non_missing(name: str) -> Column:
        if name not in processed.columns:
            return F.lit(0).cast("bigint")
        if name in CATEGORICAL_FEATURES:
            return F.count_if(F.col(name) != MISSING_CODE)
        return F.count(name)

    counts = processed.agg(
        F.count("*").alias("n"),
        *(count_non_missing(name).alias(name) for name in FEATURES),
    )
    feature = F.col("feature")
    n_missing = F.col("n") - F.col("n_present")
    return counts.unpivot("n", list(FEATURES), "feature", "n_present").select(
        "feature",
        _feature_position("feature"),
        F.when(feature.isin(*NUMERIC_FEATURES), "numeric")
        .otherwise("categorical")
        .alias("kind"),
        n_missing.alias("n_missing"),
        F.try_divide(n_missing, "n").alias("missing_rate"),
        (feature.isin(*required) | (F.col("n_present") > 0)).alias("is_used"),
    )


def available_numeric_features(processed: DataFrame) -> list[str]:
    used = {
        row.feature
        for row in feature_availability(processed).filter("is_used").collect()
    }
    return [name for name in NUMERIC_FEATURES if name in used]


def correlated_features(
    train: DataFrame, features: Sequence[str], threshold: float = MAX_CORRELATION
) -> DataFrame:
    """Flag as ``dropped`` features highly correlated with any earlier one, even a dropped one."""
    off_diagonal_abs_r = F.when(F.col("feature_a") != F.col("feature_b"), F.abs("r"))
    max_correlations = (
        correlations(train, features)
        .groupBy(F.col("feature_a").alias("feature"))
        .agg(F.max(off_diagonal_abs_r).alias("max_abs_r"))
    )
    dropped = F.coalesce(F.col("max_abs_r") > threshold, F.lit(False))
    return max_correlations.select(
        "feature", _feature_position("feature"), "max_abs_r", dropped.alias("dropped")
    )


def numeric_scaling(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's median ``fill_value``, and its median and IQR after imputation.

    Imputed values all sort to the middle of the column, so its quantiles can be derived from the
    ranks of the non-null values without ranking the rows again.
    """
    counts = materialize(value_counts(unpivot_features(train, features), ["feature"]))
    (n_cells,) = counts.agg(F.sum("n")).first()
    n_rows = F.lit((n_cells or 0) // len(features)).cast("bigint")
    n_missing = n_rows - F.col("total")
    median_rank = F.floor(F.col("total") / 2)
    fill_value = quantile(0.5)

    def imputed_value_at(rank: Column) -> Column:
        return (
            F.when(rank < median_rank, value_at(rank))
            .when(rank < median_rank + n_missing, fill_value)
            .otherwise(value_at(rank - n_missing))
        )

    quartiles = {"q1": 0.25, "center": 0.5, "q3": 0.75}
    iqr = F.col("q3") - F.col("q1")
    return (
        rank_value_counts(counts.filter(F.col("value").isNotNull()), ["feature"])
        .groupBy("feature", "total")
        .agg(
            n_missing.alias("n_missing"),
            fill_value.alias("fill_value"),
            *(
                quantile(probability, n_rows, imputed_value_at).alias(name)
                for name, probability in quartiles.items()
            ),
        )
        .withColumn("spread", F.when(iqr < _MIN_SPREAD, 1.0).otherwise(iqr))
        .drop("total", "q1", "q3")
    )


def category_vocabulary(
    train: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Assign each category a one-hot ``slot``. Beyond ``max_slots``, the rarest share the last."""
    categories = train.unpivot([], list(features), "feature", "category").dropna()
    counts = materialize(
        categories.groupBy("feature", "category").agg(F.count("*").alias("n_rows"))
    )
    feature_window = Window.partitionBy("feature")
    rank = F.row_number().over(
        feature_window.orderBy(F.desc("n_rows"), F.desc("category"))
    )
    # Spark pushes the rank filter down into each task, ahead of the shuffle by feature.
    frequent = (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= max_slots + 1)
        .withColumn("all_fit", F.max("rank").over(feature_window) <= max_slots)
        .filter(F.col("all_fit") | (F.col("rank") < max_slots))
        .select(
            "feature",
            "category",
            F.row_number().over(feature_window.orderBy("category")).alias("own"),
        )
    )
    # The broadcast side has at most max_slots rows per feature.
    return counts.join(F.broadcast(frequent), ["feature", "category"], "left").select(
        *counts.columns,
        F.col("own").isNull().alias("is_infrequent"),
        (F.coalesce("own", F.lit(max_slots)) - 1).alias("slot"),
    )


class Scaler(NamedTuple):
    fill_value: float
    center: float
    spread: float

    def apply(self, value: Column) -> Column:
        imputed = F.coalesce(value, F.lit(self.fill_value))
        return (imputed - self.center) / (self.spread or 1.0)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: numeric scalers, one-hot slot names and category vocabulary.

    Model inputs are the scaled numeric features followed by each categorical feature's slots.
    The vocabulary stays a DataFrame because the number of categories sharing a slot is unbounded.
    """

    scales: dict[str, Scaler]
    slots: dict[str, list[str]]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> Preparation:
        """Fit the scalers and vocabulary on ``train``, skipping all-null numeric features."""
        categorical = [name for name in features if name in CATEGORICAL_FEATURES]
        numeric = [name for name in features if name not in categorical]

        def fit_scalers() -> dict[str, Scaler]:
            rows = (
                numeric_scaling(train, numeric)
                .select("feature", *Scaler._fields)
                .collect()
            )
            scaler_by_feature = {feature: Scaler(*stats) for feature, *stats in rows}
            return {
                name: scaler_by_feature[name]
                for name in numeric
                if name in scaler_by_feature
            }

        def fit_slots() -> tuple[dict[str, list[str]], DataFrame]:
            vocabulary = materialize(category_vocabulary(train, categorical))
            label = F.when(F.col("is_infrequent"), POOLED_SLOT).otherwise(
                F.col("category")
            )
            named_slots = (
                vocabulary.select("feature", "slot", label).distinct().collect()
            )
            slots = {name: [] for name in categorical}
            for feature, _, name in sorted(named_slots):
                slots[feature].append(name)
            return slots, vocabulary.select("feature", "category", "slot")

        scalers, (slots, vocabulary) = run_in_parallel(
            train.sparkSession, [fit_scalers, fit_slots]
        )
        return cls(scalers, slots, vocabulary)

    @property
    def features(self) -> list[str]:
        return [*self.scales, *self.slots]

    @property
    def inputs(self) -> list[tuple[str, str]]:
        """The name and source feature of each model input, in order."""
        return [(NUMERIC_PREFIX + feature, feature) for feature in self.scales] + [
            (f"{CATEGORICAL_PREFIX}{feature}_{slot}", feature)
            for feature, slots in self.slots.items()
            for slot in slots
        ]

    @property
    def spans(self) -> dict[str, slice]:
        """The slice of input indices for each categorical feature."""
        offsets = list(
            accumulate(map(len, self.slots.values()), initial=len(self.scales))
        )
        return {name: slice(*offsets[i : i + 2]) for i, name in enumerate(self.slots)}

    def only(self, features: Collection[str]) -> Preparation:
        """Return a copy restricted to ``features``, equivalent to fitting on that subset."""
        return Preparation(
            {name: scaler for name, scaler in self.scales.items() if name in features},
            {name: slots for name, slots in self.slots.items() if name in features},
            self.vocabulary,
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``numeric_values`` and ``slots`` arrays. Unseen categories get a null slot."""
        require_columns(df.columns, self.features, "The table to encode")
        lookup_cols = [f"_{feature}_entry" for feature in self.slots]
        for feature, name in zip(self.slots, lookup_cols, strict=True):
            join_keys = {"feature": F.lit(feature), "category": F.col(feature)}
            df = with_lookup(
                df, self.vocabulary, join_keys, name, F.struct(*self.features)
            )
        scaled = [
            scaler.apply(finite_or_null(F.col(name)))
            for name, scaler in self.scales.items()
        ]
        slots = F.array(*(F.col(name)["slot"] for name in lookup_cols))
        encoded_cols = {
            "numeric_values": F.array(*scaled).cast("array<double>"),
            "slots": slots.cast("array<int>"),
        }
        return df.withColumns(encoded_cols).drop(*lookup_cols)

    def narrowed(self, encoded: DataFrame, features: Collection[str]) -> DataFrame:
        """Restrict the encoded arrays to ``features``, matching ``only(features).encode``."""
        for column, names in (("numeric_values", self.scales), ("slots", self.slots)):
            selected = [
                F.col(column)[i] for i, name in enumerate(names) if name in features
            ]
            data_type = encoded.schema[column].dataType.simpleString()
            encoded = encoded.withColumn(column, F.array(*selected).cast(data_type))
        return encoded

    def hot_positions(self) -> Column:
        """Return the indices of an encoded row's active one-hot inputs."""
        indices = [
            F.col("slots")[i] + span.start for i, span in enumerate(self.spans.values())
        ]
        return F.array_compact(F.array(*indices))

    def with_vector(self, encoded: DataFrame) -> DataFrame:
        """Assemble all encoded inputs into a sparse Spark ML vector column named ``features``."""
        numeric_cols = {
            f"_number_{i}": F.col("numeric_values")[i] for i in range(len(self.scales))
        }
        df = encoded.withColumns(numeric_cols)
        index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in self.slots]
            for suffix in ("index", "flags")
        )
        # Unseen categories map to an extra trailing index, which the encoder drops.
        for i, (name, slots) in enumerate(
            zip(index_cols, self.slots.values(), strict=True)
        ):
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(slots) + 1}}
            index = F.coalesce(F.col("slots")[i], F.lit(len(slots))).cast("double")
            df = df.select("*", index.alias(name, metadata=metadata))
        if index_cols:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(df).select(*encoded.columns, "features")

    def save(self, folder: Location) -> None:
        scaler_params = {name: scaler._asdict() for name, scaler in self.scales.items()}
        (folder / "preparation.json").write_json(
            {"scales": scaler_params, "slots": self.slots}
        )
        self.vocabulary.write.parquet(str(folder / "vocabulary"))

    @classmethod
    def load(cls, folder: Location) -> Preparation:
        saved = (folder / "preparation.json").read_json()
        reader = folder.spark.read.schema(_VOCABULARY_SCHEMA)
        return cls(
            {name: Scaler(**params) for name, params in saved["scales"].items()},
            saved["slots"],
            reader.parquet((folder / "vocabulary").pattern),
        )
