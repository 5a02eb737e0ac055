"""Histogram-based gradient-boosted trees with a leaf limit, L2 regularization and early stopping.

Spark ML's boosted trees support none of those three. Each boosting round grows one complete tree,
fitted to the gradients of the ensemble so far.

Rows stay on the executors, which aggregate them once per tree level. Sums are exact, so the trees
do not depend on partitioning. Models trained on the same rows share these passes.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.functions.metrics import sigmoid
from delaylab.models import histogram_trees as kernel
from delaylab.models.base import MAX_ROWS_PER_TASK, Learner, Model, TrainingSet, Trial
from delaylab.models.boosting_passes import DistributedBlocks, binned_blocks
from delaylab.models.preparation import Preparation
from delaylab.models.swapped_margins import swapped_margins
from delaylab.operators.quantiles import rank_values
from delaylab.operators.sampling import SEED, build_stratified_predicates
from delaylab.session import run_in_parallel, create_local_dataframe
from delaylab.sources.files import Location
from delaylab.sources.scratch import ship_code

MIN_IMPROVEMENT = 1e-7

_MAX_CONCURRENT_GROUPS = 4
_MIN_TASKS = 4
# Beyond the minimum task count, each task needs enough rows to justify its per-pass overhead.
_MIN_ROWS_PER_TASK = 100_000
# A task holds one margin per row for each model in a group (the models that share passes).
_MAX_MARGINS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BoostedModel(Model):
    preparation: Preparation
    edges: list[list[float]]
    trees: np.ndarray
    # Mean training loss and early-stopping holdout loss (None without a holdout) after each tree.
    losses: list[list[float | None]]

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        ship_code(encoded.sparkSession)
        trees = self.trees
        edges = self.edges
        is_numeric = _is_numeric(self.preparation)

        @F.arrow_udf("double")
        def margin_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            masks = kernel.leaf_masks(trees, is_numeric)
            for numeric_values, slots in batches:
                leaves = kernel.find_leaves(
                    masks, kernel.bin_features(numeric_values, slots, edges)
                )
                yield pa.array(
                    kernel.add_tree_margins(np.zeros(len(slots)), trees, leaves)
                )

        return encoded.withColumn(
            "probability", sigmoid(margin_udf("numeric_values", "slots"))
        )

    def score_swapped(self, pairs: DataFrame) -> DataFrame:
        ship_code(pairs.sparkSession)
        trees = self.trees
        edges = self.edges
        is_numeric = _is_numeric(self.preparation)

        @F.arrow_udf("array<double>")
        def margins_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            masks = kernel.leaf_masks(trees, is_numeric)
            for batch in batches:
                bins, donor_bins = (
                    kernel.bin_features(*cols, edges) for cols in batched(batch, 2)
                )
                values = swapped_margins(trees, masks, bins, donor_bins).ravel()
                yield pa.ListArray.from_arrays(
                    np.arange(0, len(values) + 1, len(bins)), values
                )

        margins = margins_udf(
            "numeric_values", "slots", "donor.numeric_values", "donor.slots"
        )
        exploded_df = pairs.select(
            "*", F.posexplode(margins).alias("feature", "probability")
        )
        scored_df = exploded_df.withColumn("probability", sigmoid(F.col("probability")))
        return scored_df.drop("numeric_values", "slots", "donor")

    def learning_curve(self) -> DataFrame:
        """Return training and holdout loss per round. Trees after the best round are not kept."""
        return create_local_dataframe(
            self.preparation.vocabulary.sparkSession,
            [
                (n, *losses, n == len(self.trees))
                for n, losses in enumerate(self.losses, start=1)
            ],
            "round_no INT, fit_loss DOUBLE, stop_loss DOUBLE, is_best BOOLEAN",
        )

    def save(self, folder: Location) -> None:
        trees = {name: self.trees[name].tolist() for name in kernel.TREE.names}
        payload = {"edges": self.edges, "losses": self.losses, "trees": trees}
        (folder / "model.json").write_json(payload, indent=None)

    @classmethod
    def load(cls, folder: Location, preparation: Preparation) -> BoostedModel:
        payload = (folder / "model.json").read_json()
        trees = np.array(
            list(zip(*map(payload["trees"].get, kernel.TREE.names))), kernel.TREE
        )
        return cls(preparation, payload["edges"], trees, payload["losses"])


@dataclass(frozen=True)
class Boosting(Learner):
    max_trees: int = 300
    learning_rate: float = 0.08
    max_depth: int = 7
    max_leaves: int = 48
    l2: float = 0.1
    min_leaf_rows: int = 20
    max_bins: int = 255
    # Fraction of rows held out for early stopping; 0 disables early stopping.
    stop_share: float = 0.12
    patience: int = 20
    seed: int = SEED

    model_id = "hgb"
    model_type = BoostedModel
    tunes_threshold = True
    # Candidate values for hyperparameter search.
    search_space = {
        "learning_rate": [0.05, 0.08, 0.1, 0.15, 0.2],
        "max_depth": [5, 7, 9],
        "max_leaves": [31, 48, 63],
        "l2": [0.0, 0.1, 0.5],
        "min_leaf_rows": [10, 20, 30],
    }
    search_candidates = 12
    trials_together = 48

    def __post_init__(self) -> None:
        if not 2 <= self.max_leaves <= kernel.MAX_LEAVES:
            raise ValueError(f"max_leaves must be from 2 to {kernel.MAX_LEAVES}")
        if not 2 <= self.max_bins < kernel.BINS:
            raise ValueError(f"max_bins must be from 2 to {kernel.BINS - 1}")
        if min(self.max_trees, self.max_depth, self.min_leaf_rows, self.patience) < 1:
            raise ValueError(
                "max_trees, max_depth, min_leaf_rows and patience must be positive"
            )

    def for_search(self) -> Boosting:
        """Return a copy without early stopping, since the search already cross-validates."""
        return replace(self, stop_share=0.0)

    @classmethod
    def fit_together(cls, trials: Sequence[Trial]) -> list[BoostedModel]:
        """Fit all trials, sharing one copy of the binned data among those on the same rows."""
        spark = trials[0].data.rows.sparkSession
        ship_code(spark)
        ids_by_key = {}
        for trial_id, (params, data) in enumerate(trials):
            ids_by_key.setdefault(
                (data, params.stop_share, params.seed, params.max_bins), []
            ).append(trial_id)
        cores = math.ceil(spark.sparkContext.defaultParallelism / len(ids_by_key))
        binned = run_in_parallel(
            spark, [partial(_bin_training_data, *key, cores) for key in ids_by_key]
        )
        with ExitStack() as stack:
            fit_jobs = []
            for ((data, *_), trial_ids), (edges, blocks) in zip(
                ids_by_key.items(), binned
            ):
                stack.callback(blocks.unpersist)
                group_size = max(
                    _MAX_MARGINS_PER_TASK * blocks.getNumPartitions() // data.size, 1
                )
                groups = (
                    {i: trials[i] for i in batch}
                    for batch in batched(trial_ids, group_size)
                )
                fit_jobs += [
                    partial(_fit_in_passes, group, edges, blocks) for group in groups
                ]
            models = ChainMap(*run_in_parallel(spark, fit_jobs, _MAX_CONCURRENT_GROUPS))
        return [models[trial_id] for trial_id in range(len(trials))]

    def grower(self, is_numeric: np.ndarray) -> kernel.TreeGrower:
        limits = (self.max_depth, self.max_leaves, self.min_leaf_rows)
        return kernel.TreeGrower(is_numeric, self.learning_rate, *limits, self.l2)


@dataclass
class _BoostingHistory:
    """One model's trees, per-round losses and early-stopping state."""

    settings: Boosting
    trees: list[np.ndarray] = field(default_factory=list)
    losses: list[list[float | None]] = field(default_factory=list)
    lowest: float = math.inf
    n_kept: int = 0
    n_without_gain: int = 0

    @property
    def goes_on(self) -> bool:
        within_patience = self.n_without_gain < self.settings.patience
        return within_patience and len(self.trees) < self.settings.max_trees

    def add(self, tree: np.ndarray, sums: np.ndarray) -> None:
        self.trees.append(tree)
        self.losses.append(
            [loss / weight if weight else None for loss, weight in sums.tolist()]
        )
        holdout_loss = self.losses[-1][1]
        improved = holdout_loss is None or holdout_loss < self.lowest - MIN_IMPROVEMENT
        self.n_without_gain = 0 if improved else self.n_without_gain + 1
        if holdout_loss is None or holdout_loss < self.lowest:
            self.lowest, self.n_kept = holdout_loss, len(self.trees)


def _is_numeric(preparation: Preparation) -> np.ndarray:
    return np.array([feature in preparation.scales for feature in preparation.features])


def _bin_training_data(
    data: TrainingSet, stop_share: float, seed: int, max_bins: int, cores: int
) -> tuple[list[list[float]], RDD]:
    """Return the bin edges, computed without the holdout, and the binned blocks of all rows."""
    is_holdout = F.lit(False)
    if stop_share:
        (is_holdout,) = build_stratified_predicates(
            data.rows, [stop_share], f"stop-{seed}"
        )
    edges = _bin_edges(
        data.rows.filter(~is_holdout), len(data.preparation.scales), max_bins
    )
    df = data.spread_over(_n_tasks(data.size, cores))
    return edges, binned_blocks(
        df.withColumn("set_aside", is_holdout), edges, data.class_weights
    )


def _n_tasks(n_rows: int, cores: int) -> int:
    """Return a task count that caps rows per task and, given enough rows, keeps all cores busy."""
    required_tasks = math.ceil(n_rows / MAX_ROWS_PER_TASK)
    full_wave_tasks = math.ceil(required_tasks / cores) * cores
    return max(
        required_tasks, min(full_wave_tasks, n_rows // _MIN_ROWS_PER_TASK), _MIN_TASKS
    )


def _bin_edges(rows: DataFrame, n_features: int, max_bins: int) -> list[list[float]]:
    """Compute the quantile bin edges of each numeric feature."""
    values_df = rows.select(F.posexplode("numeric_values").alias("input", "value"))
    start = F.col("below")
    end = F.col("below") + F.col("n")
    total = F.col("total")
    first_bin, next_bin = (F.floor(rank * max_bins / total) for rank in (start, end))
    edges_df = rank_values(values_df, ["input"]).filter(
        (first_bin < next_bin) & (end < total)
    )
    edges = [[] for _ in range(n_features)]
    for feature_index, value in sorted(edges_df.select("input", "value").collect()):
        edges[feature_index].append(value)
    return edges


def _fit_in_passes(
    trials: dict[int, Trial], edges: list[list[float]], blocks: RDD
) -> dict[int, BoostedModel]:
    """Add one tree per round to each model until it stops early or reaches ``max_trees``."""
    preparation = next(iter(trials.values())).data.preparation
    is_numeric = _is_numeric(preparation)
    growers = {i: trial.learner.grower(is_numeric) for i, trial in trials.items()}
    histories = {i: _BoostingHistory(trial.learner) for i, trial in trials.items()}
    with closing(DistributedBlocks(blocks, is_numeric, trials)) as dataset:
        progress = dataset.standings()
        while active_ids := [i for i in trials if histories[i].goes_on]:
            generators = {i: growers[i].grow(progress[i].root) for i in active_ids}
            trees = kernel.grow_trees_batched(generators, dataset.histograms)
            progress = dataset.add(trees)
            for i in active_ids:
                histories[i].add(trees[i], progress[i].losses)
    return {
        i: BoostedModel(
            preparation,
            edges,
            np.concatenate(history.trees[: history.n_kept]),
            history.losses,
        )
        for i, history in histories.items()
    }
