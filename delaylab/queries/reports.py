"""Reporting queries for flight delay rates, delay causes and feature distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylab.models.preparation import NUMERIC_FEATURES
from delaylab.operators import correlation, rates, rotations
from delaylab.operators import distributions as stats
from delaylab.operators.airports import build_feed_airport_lookup
from delaylab.plans.profile import write_profile
from delaylab.queries import tables
from delaylab.sources.inputs import AIRPORTS, FLIGHTS


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delayed/on-time class distribution. The delayed share is the delay rate."""
    return rates.class_balance(tables.clean(spark, data_dir))


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by scheduled departure hour and flag the worst hour."""
    return rates.delay_rates_by_hour(tables.clean(spark, data_dir))


def delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 12 busiest carriers by delay rate."""
    return rates.delay_rates_by_carrier(tables.clean(spark, data_dir))


def delay_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by month and weekday, compared with the overall monthly rate."""
    return rates.delay_rates_by_season(tables.clean(spark, data_dir))


def airport_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by departure delay rate, including arrival metrics and airport names."""
    return rates.delay_rates_by_airport(
        tables.clean(spark, data_dir),
        build_feed_airport_lookup(AIRPORTS.load(spark, data_dir)),
    )


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers on each route by delay rate and by median and p90 delay in minutes."""
    return rates.delay_rates_by_route(tables.clean(spark, data_dir))


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by weather condition at the origin and destination."""
    return rates.delay_rates_by_weather(tables.processed(spark, data_dir))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, by hour, how much a delay on an aircraft's previous leg raises the delay rate."""
    return rotations.delay_propagation_rates(
        rotations.get_aircraft_legs(FLIGHTS.load(spark, data_dir))
    )


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of consecutive delayed legs per aircraft and where each chain started."""
    return rotations.find_delay_chains(
        rotations.get_aircraft_legs(FLIGHTS.load(spark, data_dir))
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the key numeric features."""
    distributions = stats.compute_distributions(
        tables.processed(spark, data_dir, ["origin"]), stats.SUMMARY_FEATURES
    )
    return stats.describe(distributions, stats.SUMMARY_FEATURES)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the key features by outlier rate using the 1.5 * IQR rule."""
    features = stats.OUTLIER_FEATURES
    distributions = stats.compute_distributions(
        tables.processed(spark, data_dir, ["origin"]), features
    )
    return stats.outliers(distributions, features)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outliers for ``OUTLIER_FEATURES``."""
    features = stats.OUTLIER_FEATURES
    distributions = stats.compute_distributions(
        tables.processed(spark, data_dir, ["origin"]), features
    )
    return stats.box_plots(distributions, features)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the key numeric features and the delay label."""
    processed_df = tables.processed(spark, data_dir, ["origin"])
    return correlation.correlation_matrix(processed_df, stats.CORRELATION_FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of arrival delay and all numeric features, by month and overall."""
    features = ["arr_delay", *NUMERIC_FEATURES]
    return stats.estimate_quantiles(tables.processed(spark, data_dir), features)


def profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the processed table, write the findings report on it and return its figures."""
    out_dir = tables.resolve_output_dir(spark, out_dir)
    return write_profile(
        spark,
        tables.write_processed_table(spark, data_dir, out_dir),
        f"{out_dir}/report",
    )
