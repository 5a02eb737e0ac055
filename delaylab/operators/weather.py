"""Observed daily weather at airports, taken from each airport's nearest station."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.cells import finite_or_null
from delaylab.functions.times import year_month
from delaylab.functions.weather import FIELDS, LEGS, leg_weather
from delaylab.operators.airports import flight_salt, with_coordinates
from delaylab.operators.joins import fits_broadcast, with_lookup, filter_to_key_range
from delaylab.operators.nearest import find_nearest_site
from delaylab.operators.sampling import SEED, HashSampler, digest
from delaylab.sources.scratch import materialize

WEATHER_KEY = ("leg", "airport", "fl_date")

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class AirportWeather:
    """Two lookup tables: airport code to coordinates and station, and (station, date) to reading.

    Their size depends only on the number of airports and days, not on flights or stations, so
    flights can usually be enriched without a shuffle.
    """

    airports: DataFrame
    readings: DataFrame

    @classmethod
    def prepare(cls, airports: DataFrame, station_daily: DataFrame) -> AirportWeather:
        """Build the lookups, keeping the first reading per station and day.

        ``airports`` is the output of ``airport_stations``.
        """
        return cls(
            airports,
            _get_first_readings(filter_to_airport_stations(station_daily, airports)),
        )

    @classmethod
    def for_keys(
        cls, airports: DataFrame, station_daily: DataFrame, keys: DataFrame
    ) -> AirportWeather:
        """Like ``prepare``, but read only the stations and dates of the materialized ``keys``."""
        stations = airports.select(
            F.col("code").alias("airport"), "station_id"
        ).dropna()
        station_days = keys.join(stations, "airport").select("station_id", "fl_date")
        station_days = materialize(
            station_days.toDF("station_id", "obs_date").distinct()
        )
        readings = filter_to_key_range(station_daily, station_days).join(
            station_days, station_days.columns, "left_semi"
        )
        return cls(airports, _get_first_readings(readings))

    def observed(
        self, df: DataFrame, airport: Column, day: Column, salt: Column
    ) -> DataFrame:
        """Add ``station_id`` and the ``reading`` struct; each is null if there is no match."""
        stations = self.airports.select("code", "station_id")
        df = with_lookup(df, stations, {"code": airport}, "station", salt)
        df = df.withColumn("station_id", F.col("station.station_id")).drop("station")
        join_keys = {"station_id": F.col("station_id"), "obs_date": day}
        return with_lookup(df, self.readings, join_keys, "reading", salt)

    def enrich(
        self,
        flights: DataFrame,
        legs: Sequence[str] = LEGS,
        sample: KeySample | None = None,
    ) -> DataFrame:
        """Add coordinates and flight-date weather for ``legs`` without dropping or duplicating rows.

        If ``sample`` is given, only the sampled (airport, date) keys get weather.
        """
        flights = with_coordinates(flights, self.airports)
        day = F.col("fl_date")
        for leg in legs:
            airport = F.col(leg)
            if sample:
                airport = F.when(sample.has(leg, airport, day), airport)
            flights = (
                self.observed(flights, airport, day, flight_salt())
                .withColumns(leg_weather(leg, F.col("reading")))
                .drop("station_id", "reading")
            )
        return flights

    def cache_rows(self, keys: DataFrame) -> DataFrame:
        """Return the weather for each key that has a reading, even if all its values are null."""
        matched = self._of_keys(keys).filter(F.col("reading").isNotNull())
        return matched.select(*WEATHER_KEY, "station_id", "reading.*")

    def coverage(self, flights: DataFrame) -> DataFrame:
        """Count days and flights with weather per leg and airport; ``status`` explains any gaps."""
        has_reading = F.col("reading").isNotNull()
        per_airport = (
            self._of_keys(_unpivot_legs(flights, LEGS).groupBy(*WEATHER_KEY).count())
            .groupBy("leg", "airport", "station_id")
            .agg(
                F.sum("count").alias("n_flights"),
                F.count("*").alias("n_days"),
                F.count_if(has_reading).alias("n_days_found"),
                F.sum(F.when(has_reading, F.col("count")).otherwise(0)).alias(
                    "n_flights_found"
                ),
            )
        )
        status = (
            F.when(F.col("code").isNull(), "no_airport")
            .when(F.col("station_id").isNull(), "no_station")
            .when(F.col("n_days_found") == 0, "no_readings")
            .when(F.col("n_days_found") < F.col("n_days"), "gaps")
            .otherwise("complete")
        )
        known_codes = self.airports.select("code")
        joined = per_airport.join(
            known_codes, F.col("airport") == F.col("code"), "left"
        )
        return joined.withColumn("status", status).drop("code")

    def _of_keys(self, keys: DataFrame) -> DataFrame:
        return self.observed(
            keys, F.col("airport"), F.col("fl_date"), F.struct(*WEATHER_KEY)
        )


def airport_stations(airports: DataFrame, stations: DataFrame) -> DataFrame:
    """Materialize each airport's ``code``, coordinates and nearest ``station_id``."""
    nearest = find_nearest_site(airports, stations, "code", "station_id").drop("miles")
    return materialize(
        airports.select("code", "lat", "lon").join(nearest, "code", "left")
    )


def filter_to_airport_stations(
    station_daily: DataFrame, airports: DataFrame
) -> DataFrame:
    """Keep only readings from airport stations, skipping the filter if it would need a shuffle."""
    station_ids = airports.select("station_id")
    if fits_broadcast(station_ids):
        return station_daily.join(F.broadcast(station_ids), "station_id", "left_semi")
    return station_daily


def _get_first_readings(station_daily: DataFrame) -> DataFrame:
    values = [
        F.min_by(finite_or_null(F.col(field)), "reading_id").alias(field)
        for field in FIELDS
    ]
    return materialize(station_daily.groupBy("station_id", "obs_date").agg(*values))


def get_required_keys(flights: DataFrame, legs: Sequence[str] = LEGS) -> DataFrame:
    """Return the distinct (airport, date) keys for each leg."""
    return _unpivot_legs(flights, legs).distinct()


def _unpivot_legs(flights: DataFrame, legs: Sequence[str]) -> DataFrame:
    return flights.unpivot("fl_date", list(legs), "leg", "airport").select(*WEATHER_KEY)


class KeySample:
    """A uniform sample of exactly ``size`` (airport, date) keys per leg, unweighted by traffic."""

    def __init__(
        self,
        flights: DataFrame,
        size: int,
        seed: int = SEED,
        legs: Sequence[str] = LEGS,
    ):
        self._seed = seed
        self._all_keys = materialize(get_required_keys(flights, legs))
        sampler = HashSampler(
            self._all_keys,
            self._digest(F.col("airport"), F.col("fl_date")),
            F.col("leg"),
        )
        self._cutoffs = dict(
            zip(legs, sampler.cutoffs([(leg, size) for leg in legs]), strict=True)
        )

    def _digest(self, airport: Column, day: Column) -> Column:
        return digest(f"weather-{self._seed}", airport, day)

    def has(self, leg: str, airport: Column, day: Column) -> Column:
        return self._digest(airport, day) < self._cutoffs[leg]

    @property
    def keys(self) -> DataFrame:
        predicates = [
            F.when(
                F.col("leg") == leg, self.has(leg, F.col("airport"), F.col("fl_date"))
            )
            for leg in self._cutoffs
        ]
        return self._all_keys.filter(F.coalesce(*predicates))


def estimate_key_counts(flights: DataFrame) -> DataFrame:
    """Estimate distinct airport-days and routes per month and overall ('all') via HLL sketches."""
    keys = {
        "origin_days": ("origin", "fl_date"),
        "dest_days": ("dest", "fl_date"),
        "routes": ("origin", "dest"),
    }
    monthly_sketches = flights.groupBy(F.trunc("fl_date", "month").alias("month")).agg(
        F.count("*").alias("n_flights"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_BITS).alias(name)
            for name, key in keys.items()
        ),
    )
    periods = F.explode(F.array(year_month(F.col("month")), F.lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys
            ),
        )
    )
