"""Delay rates of cleaned flights by hour, carrier, season, airport, route and weather.

Every report aggregates first, so the window functions that compare its rows only run over the
aggregated data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.functions.times import whole_hour
from delaylab.functions.weather import LEGS, weather_condition
from delaylab.operators.cleaning import is_delayed
from delaylab.operators.joins import with_lookup
from delaylab.operators.ordering import with_running_aggregate
from delaylab.operators.quantiles import quantile, rank_values
from delaylab.sources.scratch import materialize

TOP_CARRIERS = 12


def delay_rates(
    flights: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_flights``, ``n_delayed``, ``delay_rate`` and any ``extra_aggs`` per group."""
    return flights.groupBy(*keys).agg(
        F.count("*").alias("n_flights"),
        F.sum("is_delayed").alias("n_delayed"),
        (F.sum("is_delayed") / F.count("*")).alias("delay_rate"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _pooled_rate(*keys: str) -> Column:
    window = Window.partitionBy(*keys)
    return F.sum("n_delayed").over(window) / F.sum("n_flights").over(window)


def class_balance(flights: DataFrame) -> DataFrame:
    """Return the count and share of delayed and on-time flights."""
    class_counts = flights.groupBy("is_delayed").agg(F.count("*").alias("n_flights"))
    total = F.sum("n_flights").over(Window.partitionBy())
    return class_counts.withColumn("share", F.col("n_flights") / total)


def delay_rates_by_hour(flights: DataFrame) -> DataFrame:
    """Compute the delay rate per scheduled departure hour.

    ``is_peak`` flags the hour with the highest rate, with ties going to the earliest hour.
    """
    rates = delay_rates(flights, whole_hour(F.col("dep_hour")).alias("dep_h")).drop(
        "n_delayed"
    )
    rank_window = Window.orderBy(F.desc("delay_rate"), "dep_h")
    return rates.withColumn("is_peak", F.row_number().over(rank_window) == 1)


def delay_rates_by_carrier(flights: DataFrame, top_n: int = TOP_CARRIERS) -> DataFrame:
    """Rank the ``top_n`` busiest carriers by descending delay rate.

    ``spread`` is the difference between their highest and lowest rates.
    """
    rates = delay_rates(flights, "op_carrier").drop("n_delayed")
    top_carriers = rates.orderBy(F.desc("n_flights"), "op_carrier").limit(top_n)
    rank_window = Window.orderBy(F.desc("delay_rate"), "op_carrier")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return top_carriers.withColumns(
        {
            "rate_rank": F.row_number().over(rank_window),
            "spread": F.max("delay_rate").over(full_window)
            - F.min("delay_rate").over(full_window),
        }
    )


def delay_rates_by_season(flights: DataFrame) -> DataFrame:
    """Compute the delay rate per month and weekday, plus the overall rate for each month."""
    rates = delay_rates(flights, "month", "day_of_week")
    return rates.withColumn("month_rate", _pooled_rate("month")).drop("n_delayed")


def delay_rates_by_weather(processed: DataFrame) -> DataFrame:
    """Compute the delay rate and mean delay of late flights by origin and destination weather."""
    return delay_rates(
        processed,
        *(weather_condition(leg).alias(f"{leg}_regime") for leg in LEGS),
        mean_late_minutes=F.avg(F.when(F.col("is_delayed") == 1, F.col("arr_delay"))),
    ).drop("n_delayed")


def delay_rates_by_route(flights: DataFrame) -> DataFrame:
    """Compute the delay rate, median and p90 delay per route and carrier, plus the route's rate."""
    keys = ["origin", "dest", "op_carrier"]
    ranked_delays = rank_values(
        flights.select(*keys, F.col("arr_delay").alias("value")), keys
    )
    route_stats = ranked_delays.groupBy(*keys, "total").agg(
        F.sum(F.col("n") * is_delayed(F.col("value"))).alias("n_delayed"),
        quantile(0.5).alias("median_delay"),
        quantile(0.9).alias("p90_delay"),
    )
    return route_stats.withColumnRenamed("total", "n_flights").select(
        *keys,
        "n_flights",
        (F.col("n_delayed") / F.col("n_flights")).alias("delay_rate"),
        "median_delay",
        "p90_delay",
        _pooled_rate("origin", "dest").alias("route_rate"),
    )


def delay_rates_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute departure and arrival delay rates per airport.

    Airports are ranked by descending departure delay rate, and ties share a rank.
    """
    unpivoted = flights.unpivot("is_delayed", list(LEGS), "leg", "airport")
    dep_delayed, arr_delayed = (
        F.when(F.col("leg") == leg, F.col("is_delayed")) for leg in LEGS
    )
    airport_rates = materialize(
        unpivoted.groupBy("airport").agg(
            F.count(dep_delayed).alias("n_departures"),
            F.avg(dep_delayed).alias("departure_delay_rate"),
            F.count(arr_delayed).alias("n_arrivals"),
            F.avg(arr_delayed).alias("arrival_delay_rate"),
        )
    )
    airport = F.col("airport")
    rate = F.col("departure_delay_rate")
    rate_counts = (
        airport_rates.filter(rate.isNotNull()).groupBy(rate.alias("rate")).count()
    )
    ranks = with_running_aggregate(
        rate_counts, [], [F.desc("rate")], F.sum, "count"
    ).select(
        "rate", (F.col("running") - F.col("count") + 1).cast("int").alias("delay_rank")
    )
    enriched = with_lookup(
        airport_rates, airports, {"code": airport}, "listed", airport
    )
    return with_lookup(enriched, ranks, {"rate": rate}, "ranked", airport).select(
        "airport",
        "listed.airport_name",
        *airport_rates.columns[1:],
        "ranked.delay_rank",
    )
