"""The model registry: one row per saved model, with its JSON files as string columns.

Truncated or otherwise malformed JSON files are treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.functions.json_text import (
    parse_strict_json,
    is_object,
    get_string_array,
    get_number,
    get_string,
)
from delaylab.functions.metrics import DEFAULT_THRESHOLD, RATIOS
from delaylab.functions.weather import LEG_PREFIXES
from delaylab.operators.evaluation import get_valid_predictions
from delaylab.operators.joins import with_lookup
from delaylab.operators.projection import with_columns_computed_once

# In order of preference for the default model.
MODEL_IDS = ("logistic", "rf", "hgb")
TOP_INPUTS = 25
TOP_COLUMNS = 6
NUMERIC_PREFIX = "num__"
CATEGORICAL_PREFIX = "cat__"


def _parse_bundle_files(bundles: DataFrame, *names: str) -> DataFrame:
    parsed = {
        name: parse_strict_json(F.col(f"{name}_json"), bundles.sparkSession)
        for name in names
    }
    return with_columns_computed_once(bundles, **parsed)


def resolve_bundles(bundles: DataFrame) -> DataFrame:
    """Resolve each bundle's scoring readiness, threshold and features; flag each run's default."""
    features = F.col("features")
    is_ready = F.col("is_ready")
    numeric = get_string_array(features, "$.numeric")
    uses_weather = F.exists(
        numeric, lambda name: name.rlike(f"^({'|'.join(LEG_PREFIXES.values())})")
    )
    threshold = F.when(is_ready, get_number(F.col("threshold"), "$.threshold"))
    priority = F.array_position(F.lit(list(reversed(MODEL_IDS))), F.col("model_id"))
    rank_window = Window.partitionBy("run_id").orderBy(
        is_ready.desc(), priority.desc(), "bundle_id"
    )
    return (
        _parse_bundle_files(bundles, "features", "threshold")
        .withColumn("is_ready", F.col("has_model") & is_object(features))
        .select(
            "bundle_id",
            "run_id",
            "model_id",
            "is_ready",
            F.coalesce(threshold, F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
            F.when(
                is_ready, F.concat(numeric, get_string_array(features, "$.categorical"))
            ).alias("features"),
            F.coalesce(is_ready & uses_weather, F.lit(False)).alias("needs_weather"),
        )
        .withColumn("is_default", F.row_number().over(rank_window) == 1)
    )


def compare_bundles(bundles: DataFrame) -> DataFrame:
    """Rank each run's models by saved F1.

    ``f1_drop`` is the F1 a random forest loses when restricted to its top columns.
    """
    saved_metrics = [
        F.coalesce(get_number(F.col("metrics"), f"$.{name}"), F.lit(0.0)).alias(name)
        for name in RATIOS
    ]
    reduced_f1 = get_number(F.col("selection"), "$.reduced_metrics.f1")
    rank_window = Window.partitionBy("run_id").orderBy(F.desc("f1"), "bundle_id")
    id_cols = ("bundle_id", "run_id", "model_id")
    return (
        _parse_bundle_files(bundles, "metrics", "selection")
        .filter(is_object(F.col("metrics")))
        .select(*id_cols, *saved_metrics, reduced_f1.alias("reduced_f1"))
        .select(
            *id_cols,
            *RATIOS,
            F.row_number().over(rank_window).alias("f1_rank"),
            "reduced_f1",
            (F.col("f1") - F.col("reduced_f1")).alias("f1_drop"),
        )
    )


def _parse_importances(bundles: DataFrame) -> DataFrame:
    entries = F.try_variant_get(F.col("importances"), "$", "array<variant>")
    exploded = _parse_bundle_files(bundles, "importances", "features").select(
        "bundle_id",
        get_string_array(F.col("features"), "$.categorical").alias("categorical"),
        F.posexplode(entries).alias("place", "entry"),
    )
    parsed = with_columns_computed_once(
        exploded,
        feature=get_string(F.col("entry"), "$.feature"),
        importance=get_number(F.col("entry"), "$.importance"),
    )
    return parsed.drop("entry").dropna(subset=["feature", "importance"])


def get_top_inputs(bundles: DataFrame, top_n: int = TOP_INPUTS) -> DataFrame:
    """Return each bundle's ``top_n`` encoded features by importance; ties keep their saved order."""
    rank_window = Window.partitionBy("bundle_id").orderBy(F.desc("importance"), "place")
    return (
        _parse_importances(bundles)
        .withColumn("importance_rank", F.row_number().over(rank_window))
        .filter(F.col("importance_rank") <= top_n)
        .select("bundle_id", "importance_rank", "feature", "importance")
    )


def _source_column(feature: Column, categorical_cols: Column) -> Column:
    """Map an encoded feature to its source column, using the longest prefix match."""
    matches = F.filter(
        categorical_cols,
        lambda name: F.concat(feature, F.lit("_")).startswith(
            F.concat(F.lit(CATEGORICAL_PREFIX), name, F.lit("_"))
        ),
    )
    unprefixed = F.substr(feature, F.lit(len(NUMERIC_PREFIX) + 1))
    # All matches are prefixes of the same string, so the lexicographic maximum is the longest.
    return F.when(feature.startswith(NUMERIC_PREFIX), unprefixed).otherwise(
        F.array_max(matches)
    )


def column_importances(bundles: DataFrame, top_n: int = TOP_COLUMNS) -> DataFrame:
    """Sum each bundle's feature importances by source column and rank the columns."""
    rank_window = Window.partitionBy("bundle_id").orderBy(
        F.round("importance", 9).desc(), "first_place"
    )
    return (
        _parse_importances(bundles)
        .withColumn(
            "source_column", _source_column(F.col("feature"), F.col("categorical"))
        )
        .filter(F.col("source_column").isNotNull())
        .groupBy("bundle_id", "source_column")
        .agg(
            F.count("*").alias("n_inputs"),
            F.sum("importance").alias("importance"),
            F.min("place").alias("first_place"),
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
        .withColumn("is_top", F.col("importance_rank") <= top_n)
        .drop("first_place")
    )
