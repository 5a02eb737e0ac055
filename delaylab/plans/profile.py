"""The exploration job: a findings report on the processed table, and the tables for its charts."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from delaylab.errors import require_columns
from delaylab.operators import distributions as stats
from delaylab.operators import rates
from delaylab.operators.correlation import correlation_matrix
from delaylab.session import run_in_parallel, create_local_dataframe
from delaylab.sources.csv_tables import read_processed
from delaylab.sources.outputs import VersionedOutput
from delaylab.sources.scratch import materialize

REPORT_FILE = "report.md"
CHARTS = ("class_balance", "hours", "carriers", "correlations", "box_plots")

_STATS_SCHEMA = "section STRING, item STRING, stat STRING, value DOUBLE"
_NO_VALUE = "n/a"


@dataclass(frozen=True)
class ProfileResult:
    """Collected profile tables, each bounded in size by the number of hours or feature pairs."""

    class_balance: list[Row]
    hours: list[Row]
    carriers: list[Row]
    correlations: list[Row]
    summary: list[Row]
    outliers: list[Row]
    box_plots: list[Row]

    @classmethod
    def of(cls, processed: DataFrame) -> ProfileResult:
        """Profile the features present in the table; weather columns are optional."""
        require_columns(
            processed.columns,
            ["dep_hour", "op_carrier", "is_delayed"],
            "The processed table",
        )
        spark = processed.sparkSession
        summary_features, outlier_features, correlation_features = (
            [name for name in features if name in processed.columns]
            for features in (
                stats.SUMMARY_FEATURES,
                stats.OUTLIER_FEATURES,
                stats.CORRELATION_FEATURES,
            )
        )

        def collect_feature_stats() -> list[list[Row]]:
            distributions = materialize(
                stats.compute_distributions(processed, summary_features)
            )
            views = [
                stats.describe(distributions, summary_features),
                stats.outliers(distributions, outlier_features),
                stats.box_plots(distributions, outlier_features),
            ]
            return run_in_parallel(spark, [view.collect for view in views])

        balance, hours, carriers, correlations, (summary, outliers, box_plots) = (
            run_in_parallel(
                spark,
                [
                    rates.class_balance(processed).collect,
                    rates.delay_rates_by_hour(processed).collect,
                    rates.delay_rates_by_carrier(processed).collect,
                    lambda: correlation_matrix(
                        processed, correlation_features
                    ).collect(),
                    collect_feature_stats,
                ],
            )
        )
        return cls(
            class_balance=sorted(balance),
            hours=sorted(hours),
            carriers=sorted(carriers, key=lambda row: row.rate_rank),
            correlations=sorted(correlations),
            summary=sorted(
                summary, key=lambda row: summary_features.index(row.feature)
            ),
            outliers=sorted(outliers, key=lambda row: row.outlier_rank),
            box_plots=sorted(box_plots),
        )

    @property
    def n_flights(self) -> int:
        return sum(row.n_flights for row in self.class_balance)

    @property
    def delay_rate(self) -> float | None:
        shares = [row.share * row.is_delayed for row in self.class_balance]
        return sum(shares) if shares else None

    def figures(self) -> Iterator[tuple[str, str, str, float | None]]:
        """Yield each statistic as a (section, item, stat, value) tuple."""
        yield "target", "all", "n_flights", self.n_flights
        yield "target", "all", "delay_rate", self.delay_rate
        for row in self.summary:
            for stat in stats.STATISTICS:
                yield "summary", row.feature, stat, row[stat]
        for row in self.hours:
            for section in ("hour", "peak") if row.is_peak else ("hour",):
                yield section, f"{row.dep_h:02d}", "delay_rate", row.delay_rate
        for row in self.carriers:
            for stat in ("n_flights", "delay_rate"):
                yield "carrier", row.op_carrier, stat, row[stat]
        for row in self.outliers:
            for stat in ("n_outliers", "n_values", "fraction"):
                yield "outliers", row.feature, stat, row[stat]
        for row in self.correlations:
            yield "correlation", row.feature_a, row.feature_b, row.r


def write_profile(spark: SparkSession, processed_path: str, out_dir: str) -> DataFrame:
    """Publish the report and one CSV file per chart; return the unrounded statistics."""
    profile = ProfileResult.of(read_processed(spark, processed_path))
    with VersionedOutput(spark, out_dir).new_version() as version_dir:
        (version_dir / REPORT_FILE).write_text(render_markdown_report(profile))
        for chart in CHARTS:
            (version_dir / f"{chart}.csv").write_text(
                _format_csv(getattr(profile, chart))
            )
    return create_local_dataframe(spark, profile.figures(), _STATS_SCHEMA)


def render_markdown_report(profile: ProfileResult) -> str:
    count = f"{profile.n_flights:,}"
    rate = _format_percent(profile.delay_rate)
    paragraphs = [
        "# Flight delay profile",
        f"The table holds {count} flights. Delay rate: {rate}.",
    ]
    for render_section in (
        _render_statistics,
        _render_class_balance,
        _render_peak_hour,
        _render_carriers,
        _render_outliers,
    ):
        paragraphs += render_section(profile)
    return "\n\n".join(paragraphs) + "\n"


def _render_statistics(profile: ProfileResult) -> Iterator[str]:
    def format_row(row: Row) -> list[str]:
        missing_rate = (
            1 - row.n_values / profile.n_flights if profile.n_flights else None
        )
        formatted_stats = [_format_decimal(row[stat]) for stat in stats.STATISTICS[1:]]
        return [
            row.feature,
            f"{row.n_values:,}",
            _format_percent(missing_rate),
            *formatted_stats,
        ]

    header = [
        "feature",
        "values",
        "missing",
        "mean",
        "std",
        "min",
        "25%",
        "50%",
        "75%",
        "max",
    ]
    yield "## Feature statistics"
    yield _table(header, map(format_row, profile.summary))


def _render_class_balance(profile: ProfileResult) -> Iterator[str]:
    rows = [
        [
            "delayed" if row.is_delayed else "on time",
            f"{row.n_flights:,}",
            _format_percent(row.share),
        ]
        for row in profile.class_balance
    ]
    yield "## Class balance"
    yield _table(["class", "flights", "share"], rows)


def _render_peak_hour(profile: ProfileResult) -> Iterator[str]:
    yield "## Peak hour"
    for row in profile.hours:
        if row.is_peak:
            yield (
                f"Departures in the hour from {row.dep_h:02d}:00 are delayed most often: "
                f"{_format_percent(row.delay_rate)} of {row.n_flights:,} flights."
            )


def _render_carriers(profile: ProfileResult) -> Iterator[str]:
    carriers = profile.carriers
    rows = [
        [row.op_carrier, f"{row.n_flights:,}", _format_percent(row.delay_rate)]
        for row in carriers
    ]
    yield "## Busiest carriers"
    if carriers:
        yield f"Best and worst lie {100 * carriers[0].spread:.2f} percentage points apart."
    yield _table(["carrier", "flights", "delay rate"], rows)


def _render_outliers(profile: ProfileResult) -> Iterator[str]:
    def format_row(row: Row) -> list[str]:
        bounds = [_format_decimal(row.lower_bound), _format_decimal(row.upper_bound)]
        return [
            row.feature,
            *bounds,
            f"{row.n_outliers:,}",
            _format_percent(row.fraction),
        ]

    header = ["feature", "lower bound", "upper bound", "outliers", "share"]
    yield "## Outliers"
    yield "Values more than 1.5 interquartile ranges outside the quartiles."
    yield _table(header, map(format_row, profile.outliers))


def _format_decimal(value: float | None) -> str:
    return _NO_VALUE if value is None else f"{value:,.2f}"


def _format_percent(fraction: float | None) -> str:
    return _NO_VALUE if fraction is None else f"{fraction:.2%}"


def _table(header: list[str], rows: Iterable[list[str]]) -> str:
    lines = [header, ["---"] * len(header), *rows]
    return "\n".join(
        "| " + " | ".join(cell.replace("|", r"\|") for cell in line) + " |"
        for line in lines
    )


def _format_csv(rows: Sequence[Row]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [*(row.asDict() for row in rows[:1]), *rows]
    )
    return buffer.getvalue()
