"""Parse, clean and label raw flight records from the on-time feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.errors import require_columns
from delaylab.functions.cells import as_code, as_date, as_flag, as_number
from delaylab.functions.times import calendar_features, hour_features, hour_of_hhmm
from delaylab.operators.ordering import with_position
from delaylab.operators.projection import (
    with_columns_computed_once,
    repartition_small_table,
)

# A flight that arrives exactly this late is still on time.
ON_TIME_MINUTES = 15
RAW_COLUMNS = (
    "fl_date",
    "op_carrier",
    "origin",
    "dest",
    "crs_dep_time",
    "arr_delay",
    "cancelled",
    "diverted",
    "distance",
)
CODE_COLUMNS = ("op_carrier", "origin", "dest")
OUTCOME_KEPT = "kept"


def is_delayed(arr_delay: Column) -> Column:
    """Return the label: 1 for a late arrival, 0 if on time or the delay is null."""
    return F.when(arr_delay > ON_TIME_MINUTES, 1).otherwise(0)


def parse_flights(raw: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Parse and label every raw row without filtering. Columns in ``keep`` are passed through."""
    require_columns(
        map(str.lower, raw.columns), [*keep, *RAW_COLUMNS], "The flight table"
    )
    raw_cols = {name: F.col(name).cast("string") for name in RAW_COLUMNS}
    # Every consumer filters on these five columns, so compute them once. The rest can be pruned.
    typed = with_columns_computed_once(
        repartition_small_table(raw).withColumn(
            "crs_dep_time", as_number(raw_cols["crs_dep_time"])
        ),
        fl_date=as_date(raw_cols["fl_date"]),
        dep_hour=hour_of_hhmm(F.col("crs_dep_time")),
        arr_delay=as_number(raw_cols["arr_delay"]),
        cancelled=as_flag(raw_cols["cancelled"]),
        diverted=as_flag(raw_cols["diverted"]),
    )
    return typed.select(
        *keep,
        "fl_date",
        *(as_code(raw_cols[name]).alias(name) for name in CODE_COLUMNS),
        "dep_hour",
        "arr_delay",
        as_number(raw_cols["distance"]).alias("distance"),
        "cancelled",
        "diverted",
        is_delayed(F.col("arr_delay")).alias("is_delayed"),
    )


def cleaning_outcome() -> Column:
    """Return the first rejection reason that applies to a parsed row, or 'kept'."""
    return (
        F.when(F.col("cancelled") != 0, "cancelled")
        .when(F.col("diverted") != 0, "diverted")
        .when(F.col("arr_delay").isNull(), "no_delay")
        .when(F.col("fl_date").isNull(), "bad_date")
        .when(F.col("dep_hour").isNull(), "bad_time")
        .otherwise(OUTCOME_KEPT)
    )


def clean_flights(raw: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Drop cancelled, diverted and unparseable flights, and add the label and time features."""
    return clean_parsed_flights(parse_flights(raw, keep), keep)


def clean_parsed_flights(
    parsed: DataFrame, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Clean already parsed rows in the same way as ``clean_flights``."""
    features = hour_features(F.col("dep_hour")) | calendar_features(F.col("fl_date"))
    return parsed.filter(cleaning_outcome() == OUTCOME_KEPT).select(
        *keep,
        "fl_date",
        *CODE_COLUMNS,
        "arr_delay",
        "distance",
        "is_delayed",
        *(value.alias(name) for name, value in features.items()),
    )


def get_rejected_flights(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by cleaning, unchanged, with the reason in ``outcome``."""
    parsed = parse_flights(raw.withColumn("_raw", F.struct("*")), keep=["_raw"])
    return parsed.select("_raw.*", cleaning_outcome().alias("outcome")).filter(
        F.col("outcome") != OUTCOME_KEPT
    )


def count_cleaning_outcomes(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count rows by ``source_file`` and outcome. The kept count is the total minus rejections."""
    totals = raw.groupBy("source_file").agg(F.count("*").alias("n_all"))
    rejection_counts = (
        rejected.groupBy("source_file", "outcome")
        .agg(F.count("*").alias("n_rows"))
        .groupBy("source_file")
        .agg(
            F.collect_list(F.struct("outcome", "n_rows")).alias("per_rule"),
            F.sum("n_rows").alias("n_removed"),
        )
    )
    n_kept = F.col("n_all") - F.coalesce("n_removed", F.lit(0))
    kept_entry = F.array(
        F.struct(F.lit(OUTCOME_KEPT).alias("outcome"), n_kept.alias("n_rows"))
    )
    return (
        totals.join(rejection_counts, "source_file", "left")
        .select(
            "source_file",
            "n_all",
            F.inline(F.coalesce(F.concat(kept_entry, "per_rule"), kept_entry)),
        )
        .filter(F.col("n_rows") > 0)
        .select(
            "source_file",
            "outcome",
            "n_rows",
            (F.col("n_rows") / F.col("n_all")).alias("share"),
        )
    )


def rank_by_time(raw: DataFrame) -> DataFrame:
    """Assign each row a ``position`` ordered by the first available time column.

    Unparseable values sort last, and ties keep their input order.
    """
    parsers = {"fl_date": as_date, "dep_time": as_number, "arr_time": as_number}
    sort_cols = [name for name in parsers if name in map(str.lower, raw.columns)][:1]
    parsed_cols = [
        parsers[name](F.col(name).cast("string")).alias(name) for name in sort_cols
    ]
    df = repartition_small_table(raw).select("row_id", *parsed_cols)
    ranked = with_position(df, [*map(F.asc_nulls_last, sort_cols), "row_id"])
    fl_date = F.col("fl_date") if "fl_date" in sort_cols else F.lit(None).cast("date")
    return ranked.select("row_id", fl_date.alias("fl_date"), "position")
