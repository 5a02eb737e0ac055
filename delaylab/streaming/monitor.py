"""Monitor model quality over time from a stream of predictions."""

from __future__ import annotations

import operator
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylab.functions.metrics import COUNTS, figures
from delaylab.functions.times import week_start, year_month
from delaylab.operators.cleaning import clean_flights
from delaylab.operators.evaluation import (
    compute_confusion_counts,
    get_valid_predictions,
)
from delaylab.sources.inputs import PREDICTIONS, read_table
from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize, scratch_path
from delaylab.streaming.batches import Batch, Pace, start, filter_new_rows

_RANGES_PER_SCAN = 64


class FlightLabelCache:
    """Cache of cleaned flight labels, loaded lazily and once per range of ``2**range_bits`` ids.

    Flight ids are assigned in arrival order, so a batch touches few ranges. A late or unknown id
    loads only its own range, not all the ranges in between.
    """

    def __init__(self, raw_flights: DataFrame, range_bits: int = 26):
        self._raw = raw_flights
        self._bits = range_bits
        self._parsed = set()
        partition_key = F.shiftright("row_id", range_bits).cast("string")
        self._table = Table(
            raw_flights.sparkSession,
            scratch_path(raw_flights.sparkSession, "outcomes"),
            partition_key,
        )
        self._store(F.lit(False))

    def around(self, predictions: DataFrame) -> DataFrame:
        """Return ``row_id`` and ``is_delayed`` for the id ranges that contain the predicted flights."""
        partitions = self._table.labels_of(predictions)
        range_size = 1 << self._bits
        for missing_partitions in batched(
            set(partitions) - self._parsed, _RANGES_PER_SCAN
        ):
            start_ids = (
                int(partition) * range_size for partition in missing_partitions
            )
            range_filters = (
                F.col("row_id").between(start_id, start_id + range_size - 1)
                for start_id in start_ids
            )
            self._store(reduce(operator.or_, range_filters))
            self._parsed.update(missing_partitions)
        return self._table.read(partitions)

    def _store(self, condition: Column) -> None:
        self._table.append(
            clean_flights(self._raw.filter(condition)).select("row_id", "is_delayed")
        )


def monitor_models(
    spark: SparkSession,
    predictions_path: str,
    flights_path: str,
    out_dir: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Maintain confusion counts, precision, recall and F1 in ``weekly`` per model and scoring week."""
    label_cache = FlightLabelCache(read_table(spark, flights_path, "flight table"))
    processed_ids_table = Table(
        spark, f"{out_dir}/counted", year_month(F.col("scored_at"))
    )
    weekly_table = Table(
        spark, f"{out_dir}/weekly", F.year("week_start").cast("string")
    )

    def process_batch(batch: Batch) -> None:
        predictions = filter_new_rows(
            get_valid_predictions(batch.rows), processed_ids_table, "prediction_id"
        )
        labels = label_cache.around(predictions)
        group_keys = ["bundle_id", week_start(F.col("scored_at")).alias("week_start")]
        counts = materialize(
            compute_confusion_counts(predictions.join(labels, "row_id"), group_keys)
        )
        # Write the ids last so a replayed batch does not drop uncounted predictions as duplicates.
        batch.merge(weekly_table, counts, _aggregate_weekly_metrics)
        batch.append(
            processed_ids_table, predictions.select("prediction_id", "scored_at")
        )

    prediction_stream = PREDICTIONS.stream(
        spark, predictions_path, trigger.files_per_batch
    )
    return start(prediction_stream, process_batch, out_dir, trigger)


def _aggregate_weekly_metrics(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("bundle_id", "week_start").agg(
        *(F.sum(name).alias(name) for name in COUNTS)
    )
    return totals.select("*", *figures("precision", "recall", "f1"))
