"""Run the flight delay jobs from the command line or through spark-submit."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from delaylab.errors import MissingColumnsError, MissingInputError, TrainingDataError
from delaylab.functions.weather import LEGS
from delaylab.models.base import Learner
from delaylab.models.bundles import LEARNERS, registry_rows
from delaylab.models.experiment import Experiment
from delaylab.models.search import Search
from delaylab.operators import registry
from delaylab.operators.airports import DEFAULT_COUNTRY
from delaylab.operators.sampling import SEED, TEST_FRACTION
from delaylab.operators.thresholds import ThresholdRange
from delaylab.plans import build, diagnose, incremental, profile, refresh, score, train
from delaylab.plans.workflow import Workflow
from delaylab.queries import (
    evaluation,
    features,
    flights,
    places,
    reports,
    scoring,
    tables,
    training,
    upkeep,
)
from delaylab.session import build_session
from delaylab.sources import inputs
from delaylab.sources.archives import extract_archives
from delaylab.sources.csv_tables import export_csv, read_processed
from delaylab.sources.flight_csv import audit_folder
from delaylab.sources.outputs import TARGET_FILE_BYTES, Table
from delaylab.streaming.batches import Pace
from delaylab.streaming.files import watch_flight_files
from delaylab.streaming.flights import process_flights, track_daily_rates
from delaylab.streaming.forecasts import track_latest_forecasts
from delaylab.streaming.itineraries import answer_requests, count_request_outcomes
from delaylab.streaming.monitor import monitor_models

_SHOWN_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("delaylab").setLevel(logging.INFO)
    try:
        result = options.job(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (MissingInputError, MissingColumnsError, TrainingDataError) as error:
        raise SystemExit(f"delaylab: {error}") from error
    if result is not None:
        result.show(_SHOWN_ROWS, truncate=False)


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Unpack landed ZIP archives and list those that cannot be read."""
    return extract_archives(spark, options.archives, options.out).unreadable


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the files of a landing folder that are skipped, empty or short of columns."""
    return audit_folder(spark, options.files).filter("status != 'complete'")


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Read a folder of flight CSV files into one raw table."""
    build.ingest_files(spark, options.files, options.out)


def _airports(spark: SparkSession, options: Namespace) -> None:
    """Publish the lookup from airport code to coordinates."""
    build.publish_airport_lookup(spark, options.airports, options.out, options.country)


def _build(spark: SparkSession, options: Namespace) -> None:
    """Clean flights, add coordinates and weather, and write the processed table."""
    geography = build.Geography(
        options.airports, options.stations, options.readings, options.country
    )
    caps = (options.max_rows, options.max_weather_keys)
    job = build.build_from_files if options.files else build.build_from_table
    choices = build.BuildOptions(
        options.weather, *caps, options.seed, options.keep_columns
    )
    job(spark, options.files or options.flights, geography, options.out, choices)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Hand the processed table over as gzip CSV."""
    export_csv(read_processed(spark, options.processed), options.out)


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Write the findings report on the processed table or its CSV export."""
    profile.write_profile(spark, options.processed, options.out)


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train models on one split of the processed table or its export, and publish their bundles."""
    learners = _build_learners(options.model, dict(options.set), options.seed)
    experiment = Experiment.load(
        spark, options.processed, options.test_share, options.seed
    )
    search = Search(options.candidates, seed=options.seed) if options.tune else None
    choices = (search, options.top_k, options.thresholds)
    return train.train_and_compare(experiment, learners, options.out, *choices)


def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Test the baseline on each quarter after training it on all earlier flights."""
    return diagnose.walk_forward(read_processed(spark, options.processed))


def _explain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank a published model's features by the test quality lost when each is shuffled."""
    experiment = Experiment.load(
        spark, options.processed, options.test_share, options.seed
    )
    return diagnose.permutation_importances(
        experiment, options.models, options.model, options.repeats, options.seed
    )


def _compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare the published models of one or more models folders."""
    return registry.compare_bundles(registry_rows(spark, *options.models))


def _score(spark: SparkSession, options: Namespace) -> None:
    """Answer a table of requests with trained models or with a table of linear terms."""
    sources = score.RequestSources(
        options.requests, options.airports, options.forecasts, options.country
    )
    job = score.score_with_bundles if options.models else score.score_with_terms
    job(spark, sources, options.models or options.terms, options.out)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build, profile, train and score; resume where the same run stopped."""
    return Workflow(spark, options.data, options.out).run(options.run_id)


def _update(spark: SparkSession, options: Namespace) -> None:
    """Merge what a data folder holds into a stored table."""
    data, out = options.data, options.out
    match options.table:
        case "deliveries":
            incremental.load_deliveries(inputs.FLIGHTS.load(spark, data), out)
        case "corrections":
            incremental.merge_corrections(inputs.FLIGHTS.load(spark, data), out)
        case "readings":
            incremental.merge_readings(inputs.STATION_DAILY.load(spark, data), out)
        case "weather":
            airports = build.Geography.in_folder(data).airport_stations(spark)
            readings = inputs.STATION_DAILY.load(spark, data)
            incremental.backfill_weather_cache(
                tables.clean(spark, data), airports, readings, out
            )
        case "processed":
            raw = inputs.FLIGHTS.path_in(data)
            geography = build.Geography.in_folder(data)
            refresh.refresh_processed(spark, raw, geography, out, options.before)


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the small files of a table of flights, month by month."""
    return incremental.compact_flights(spark, options.table, options.target_mb << 20)


def _locate(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that hold an output now, or those that it no longer uses."""
    output = Table(spark, options.output)
    for folder in (
        output.superseded_folders() if options.superseded else output.current_folders()
    ):
        print(folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Follow a table of a data folder as it grows; for 'files', a landing folder of CSV files."""
    data = options.data
    target = (options.out, Pace(options.every, options.files_per_batch))
    raw = inputs.FLIGHTS.path_in(data)
    requests = score.RequestSources.in_folder(data)
    match options.stream:
        case "files":
            stream = watch_flight_files(spark, data, *target)
        case "flights":
            stream = process_flights(
                spark, raw, build.Geography.in_folder(data), *target
            )
        case "rates":
            stream = track_daily_rates(spark, raw, *target)
        case "forecasts":
            stream = track_latest_forecasts(
                spark, inputs.FORECASTS.path_in(data), *target
            )
        case "answers":
            stream = answer_requests(
                spark, requests, inputs.MODEL_TERMS.path_in(data), *target
            )
        case "outcomes":
            stream = count_request_outcomes(spark, requests, *target)
        case "monitor":
            stream = monitor_models(
                spark, inputs.PREDICTIONS.path_in(data), raw, *target
            )
    stream.awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder and show its first rows."""
    result = _discover_queries()[options.name](spark, options.data)
    return Table(spark, options.save).replace(result) if options.save else result


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            flights,
            places,
            reports,
            features,
            training,
            evaluation,
            scoring,
            upkeep,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_learners(
    model_ids: Sequence[str], settings: dict[str, str], seed: int
) -> list[Learner]:
    """Each model takes those of the settings that it has."""
    defaults = {model_id: asdict(LEARNERS[model_id]()) for model_id in model_ids}
    if unknown := set(settings).difference(*defaults.values()):
        raise SystemExit(
            f"delaylab: no chosen model has the setting {', '.join(sorted(unknown))}"
        )
    given = {"seed": seed} | settings
    return [
        LEARNERS[model_id](
            **{name: type(own[name])(given[name]) for name in own if name in given}
        )
        for model_id, own in defaults.items()
    ]


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=")
    return name, value


def _threshold_range(text: str) -> ThresholdRange:
    lowest, highest, count = text.split(":")
    return ThresholdRange(float(lowest), float(highest), int(count))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="delaylab", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *paths: str, either: Sequence[str] = ()
    ) -> ArgumentParser:
        own = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        if either:
            alternatives = own.add_mutually_exclusive_group(required=True)
            for name in either:
                alternatives.add_argument(f"--{name}", metavar="PATH")
        for name in paths:
            own.add_argument(f"--{name}", required=True, metavar="PATH")
        if "airports" in paths:
            own.add_argument(
                "--country", default=DEFAULT_COUNTRY, help="whose airports count"
            )
        return own

    command(_extract, "archives", "out")
    command(_audit, "files")
    command(_ingest, "files", "out")
    command(_airports, "airports", "out")

    add = command(_build, "airports", "out", either=["flights", "files"]).add_argument
    add("--stations", metavar="PATH")
    add("--readings", metavar="PATH")
    add(
        "--weather",
        nargs="*",
        choices=LEGS,
        default=LEGS,
        help="legs with weather; may be none",
    )
    add("--max-rows", type=int, help="build a sample of this many flights")
    add(
        "--max-weather-keys",
        type=int,
        help="look up only this many airport days per leg",
    )
    add(
        "--keep-columns",
        action="store_true",
        help="pass a table's other columns through",
    )
    add("--seed", type=int, default=SEED)

    command(_export, "processed", "out")
    command(_profile, "processed", "out")

    add = command(_train, "processed", "out").add_argument
    add("--model", nargs="+", choices=LEARNERS, default=["logistic"])
    add(
        "--set",
        nargs="+",
        type=_setting,
        default=[],
        metavar="NAME=VALUE",
        help="model settings",
    )
    add("--tune", action="store_true", help="search settings by cross-validated F1")
    add("--candidates", type=int, help="settings to try when tuning")
    add(
        "--top-k",
        type=int,
        default=registry.TOP_COLUMNS,
        help="columns of the reduced forest",
    )
    add(
        "--thresholds",
        type=_threshold_range,
        default=ThresholdRange(),
        metavar="LOW:HIGH:COUNT",
    )
    add("--test-share", type=float, default=TEST_FRACTION)
    add("--seed", type=int, default=SEED)

    command(_validate, "processed")
    add = command(_explain, "processed", "models").add_argument
    add("--model", choices=LEARNERS, default="hgb")
    add("--repeats", type=int, default=diagnose.REPEATS)
    add("--test-share", type=float, default=TEST_FRACTION, help="as in training")
    add("--seed", type=int, default=SEED, help="as in training")

    command(_compare).add_argument("models", nargs="+", metavar="MODELS")
    command(
        _score, "requests", "airports", "forecasts", "out", either=["models", "terms"]
    )
    command(_run, "data", "out").add_argument("--run-id", default="first")

    add = command(_update, "data", "out").add_argument
    add(
        "table",
        choices=["deliveries", "corrections", "readings", "weather", "processed"],
    )
    add(
        "--before",
        type=datetime.fromisoformat,
        help="for 'processed': ignore what came later",
    )

    add = command(_compact, "table").add_argument
    add("--target-mb", type=int, default=TARGET_FILE_BYTES >> 20)
    command(_locate, "output").add_argument("--superseded", action="store_true")

    add = command(_stream, "data", "out").add_argument
    add(
        "stream",
        choices=[
            "files",
            "flights",
            "rates",
            "forecasts",
            "answers",
            "outcomes",
            "monitor",
        ],
    )
    add("--every", metavar="INTERVAL", help="keep running, with a batch this often")
    add("--files-per-batch", type=int)

    add = command(_query, "data").add_argument
    add(
        "name",
        choices=sorted(_discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add("--save", metavar="PATH", help="publish the whole result as a table")
    return parser
