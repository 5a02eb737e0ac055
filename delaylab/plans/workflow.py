"""Resumable end-to-end pipeline: build, profile, train and score."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.models.experiment import Experiment
from delaylab.models.logistic import Logistic
from delaylab.plans.build import Geography, build_from_table, processed_path
from delaylab.plans.profile import write_profile
from delaylab.plans.score import RequestSources, score_with_bundles
from delaylab.plans.train import train_model
from delaylab.session import create_local_dataframe
from delaylab.sources.files import Location
from delaylab.sources.inputs import FLIGHTS, read_table

log = logging.getLogger(__name__)


class StageMetrics(NamedTuple):
    n_in: int
    n_out: int
    mean_probability: float | None = None


@dataclass(frozen=True)
class Workflow:
    """Four-stage pipeline that reads ``data_dir`` and passes data between stages via ``out_dir``."""

    spark: SparkSession
    data_dir: str
    out_dir: str

    def run(self, run_id: str = "first") -> DataFrame:
        """Run the stages not yet completed for ``run_id``; return one row of metrics per stage.

        A stage's completion marker is written after all its outputs, so an interrupted stage has
        no marker and is rerun. A new ``run_id`` rebuilds everything from the current inputs.
        """
        stages = {
            "build": self.build,
            "profile": self.profile,
            "train": self.train,
            "score": self.score,
        }
        stage_metrics = []
        for position, (name, stage) in enumerate(stages.items(), start=1):
            marker = Location(self.spark, f"{self.out_dir}/runs/{run_id}/{name}.json")
            if marker.exists():
                log.info("Stage %s of run %s is finished already", name, run_id)
            else:
                marker.write_json(stage()._asdict())
            stage_metrics.append((name, position, *StageMetrics(**marker.read_json())))
        schema = "stage STRING, position INT, n_in BIGINT, n_out BIGINT, mean_probability DOUBLE"
        return create_local_dataframe(self.spark, stage_metrics, schema)

    def build(self) -> StageMetrics:
        flights_path = FLIGHTS.path_in(self.data_dir)
        result = build_from_table(
            self.spark, flights_path, Geography.in_folder(self.data_dir), self.out_dir
        )
        return StageMetrics(
            read_table(self.spark, flights_path, "flight table").count(), result.n_rows
        )

    def profile(self) -> StageMetrics:
        input_path = processed_path(self.out_dir)
        stats = write_profile(self.spark, input_path, f"{self.out_dir}/report")
        return StageMetrics(
            read_table(self.spark, input_path, "processed table").count(), stats.count()
        )

    def train(self) -> StageMetrics:
        experiment = Experiment.load(self.spark, processed_path(self.out_dir))
        result = train_model(experiment, Logistic(), f"{self.out_dir}/models")
        return StageMetrics(
            result.metrics["n_train"], *_summarise_scores(result.scores)
        )

    def score(self) -> StageMetrics:
        sources = RequestSources.in_folder(self.data_dir)
        result = score_with_bundles(
            self.spark, sources, f"{self.out_dir}/models", self.out_dir
        )
        n_scored, mean_probability = _summarise_scores(result.scored)
        return StageMetrics(
            n_scored + result.rejected.count(), n_scored, mean_probability
        )


def _summarise_scores(scored: DataFrame) -> tuple[int, float | None]:
    return scored.agg(F.count("*"), F.avg("probability")).first()
