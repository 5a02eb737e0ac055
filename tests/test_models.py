"""Test preprocessing and training on synthetic flights with delays drawn from a known model."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from delaylab.errors import MissingColumnsError, TrainingDataError
from delaylab.models import boosting, boosting_passes, histogram_trees, logistic
from delaylab.models.base import TrainingSet, Trial
from delaylab.models.boosting import Boosting
from delaylab.models.experiment import Experiment
from delaylab.models.logistic import Logistic
from delaylab.models.preparation import category_vocabulary, numeric_scaling
from delaylab.models.search import Search
from delaylab.operators.evaluation import roc_auc
from delaylab.operators.sampling import with_folds
from delaylab.sources.csv_tables import export_csv
from delaylab.sources.scratch import materialize
from tests.samples import collect_sorted_tuples

SMALL_BOOSTING = Boosting(max_trees=20, learning_rate=0.3, max_depth=3, max_leaves=6)


@pytest.fixture(scope="module")
def processed(spark):
    """Generate flights delayed by late hours, rain and carrier Q0, with collinear w_tmin/w_tmax."""
    rng, n = np.random.default_rng(3), 3000
    hour = rng.uniform(0, 24, n)
    tmax = rng.normal(15, 8, n)
    rain = rng.exponential(2, n)
    carrier = rng.choice(["Q0", "Q1", "Q2", ""], n)
    log_odds = -4.5 + 0.17 * hour + 0.35 * rain + 1.5 * (carrier == "Q0")
    pandas_df = pd.DataFrame(
        {
            "row_id": np.arange(n),
            "is_delayed": (rng.logistic(size=n) < log_odds).astype("int32"),
            "dep_hour": hour,
            "month": rng.integers(1, 13, n, dtype="int32"),
            "day_of_week": np.int32(2),
            "distance": np.where(rng.random(n) < 0.3, np.nan, rng.uniform(99, 2999, n)),
            "dep_hour_sin": np.sin(2 * np.pi * hour / 24),
            "dep_hour_cos": np.cos(2 * np.pi * hour / 24),
            "w_tmax": tmax,
            "w_tmin": tmax - rng.uniform(7, 9, n),
            "w_prcp": rain,
            "w_wspd": np.nan,
            "op_carrier": carrier,
            "origin": rng.zipf(1.5, n).astype(str),
            "dest": "HUB",
        }
    )
    return materialize(spark.createDataFrame(pandas_df))


@pytest.fixture(scope="module")
def experiment(processed):
    return Experiment.of(processed)


def build_design_matrix(preparation, encoded_df):
    """Return the design matrix, with a trailing intercept column, and the labels."""
    rows = encoded_df.select(
        "numeric_values", preparation.hot_positions(), "is_delayed"
    ).collect()
    matrix = np.zeros((len(rows), len(preparation.inputs) + 1))
    for matrix_row, (numeric_values, one_hot_indices, _) in zip(
        matrix, rows, strict=True
    ):
        matrix_row[: len(numeric_values)], matrix_row[[*one_hot_indices, -1]] = (
            numeric_values,
            1,
        )
    return matrix, np.array([row.is_delayed for row in rows])


def compute_f1(y_pred, y_true):
    return 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())


@pytest.mark.parametrize("values", [[1, 2, 7, 30], [5, 1, 9], [4], [2, 2, 2, 2, 2, 9]])
def test_scaling_statistics_are_computed_after_imputation(table, values):
    rows = [(value, None) for value in [*map(float, values), None, math.nan, None]]
    imputed = [*values, *[np.median(values)] * 3]
    q1, center, q3 = np.quantile(imputed, [0.25, 0.5, 0.75])
    scaling_df = numeric_scaling(table("x DOUBLE, empty DOUBLE", rows), ["x", "empty"])
    assert collect_sorted_tuples(scaling_df) == [
        ("x", 3, np.median(values), center, q3 - q1 or 1)
    ]


@pytest.mark.parametrize(("n_codes", "pooled"), [(50, []), (51, ["00", "01"])])
def test_infrequent_categories_are_grouped_only_above_fifty_categories(
    table, n_codes, pooled
):
    train_df = table("origin STRING", [[f"{i:02d}"] for i in range(n_codes)])
    vocabulary = collect_sorted_tuples(
        category_vocabulary(train_df, ["origin"]), "category", "is_infrequent", "slot"
    )
    assert [code for code, is_infrequent, _ in vocabulary if is_infrequent] == pooled
    assert [slot for *_, slot in vocabulary] == [49] * len(pooled) + list(
        range(n_codes - len(pooled))
    )


def test_redundant_and_empty_features_are_dropped(experiment):
    assert experiment.dropped_features == ["w_tmin"]
    assert list(experiment.preparation.scales)[-2:] == ["w_tmax", "w_prcp"]


def test_feature_vectors_match_design_matrix_with_zeros_for_unseen_categories(
    experiment,
):
    test_df = experiment.encoded.where("split = 'test'").orderBy("row_id")
    matrix, _ = build_design_matrix(experiment.preparation, test_df)
    vectors = [
        row.features.toArray()
        for row in experiment.preparation.with_vector(test_df).collect()
    ]
    assert np.array_equal(vectors, matrix[:, :-1])
    assert set(matrix[:, experiment.preparation.spans["origin"]].sum(axis=1)) == {0, 1}


@pytest.mark.parametrize("c", [1e-4, 1.0, 100.0])
def test_logistic_fit_converges_to_optimum(experiment, c):
    model = experiment.fit(Logistic(c))
    x, y = build_design_matrix(
        experiment.preparation, experiment.encoded.where("split = 'train'")
    )
    sample_weights = c * (len(y) / 2 / np.bincount(y))[y]
    weights = [*model.weights, model.intercept]
    p = 1 / (1 + np.exp(-x @ weights))
    penalty_mask = np.append(np.ones(len(model.weights)), 0)
    gradient = x.T @ (sample_weights * (p - y)) + penalty_mask * weights
    hessian = x.T * (sample_weights * p * (1 - p)) @ x + np.diag(penalty_mask)
    assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-4
    assert model.converged and model.iterations < 20


def test_logistic_fit_reports_non_convergence_at_iteration_limit(experiment):
    assert not experiment.fit(Logistic(max_iterations=1)).converged


def test_training_requires_both_classes_and_all_features(experiment, processed):
    with pytest.raises(TrainingDataError):
        replace(experiment, encoded=experiment.encoded.where("is_delayed = 0")).fit(
            Logistic()
        )
    with pytest.raises(MissingColumnsError, match="month, dest"):
        Experiment.of(processed.drop("month", "dest"))


def compute_reference_leaves(tree, bins, is_numeric):
    leaves = np.zeros(bins.shape[1], int)
    depths = np.zeros(tree["n_leaves"], int)
    for leaf in range(1, tree["n_leaves"]):
        parent, column, split_bin = (
            tree[name][leaf] for name in ("parent", "column", "cut")
        )
        split_mask = (
            bins[column] > split_bin
            if is_numeric[column]
            else bins[column] == split_bin
        )
        leaves[(leaves == parent) & split_mask] = leaf
        depths[[parent, leaf]] = depths[parent] + 1
    return leaves, depths


def test_boosted_trees_respect_size_limits_and_take_exact_newton_steps(experiment):
    params = replace(SMALL_BOOSTING, stop_share=0.0, l2=2.0, min_leaf_rows=40)
    model = experiment.fit(params)
    train_table = experiment.encoded.where(
        "split = 'train' AND NOT is_validation"
    ).toArrow()
    numeric_values, slots = (
        train_table[name].combine_chunks() for name in ("numeric_values", "slots")
    )
    bins = histogram_trees.bin_features(numeric_values, slots, model.edges)
    y = train_table["is_delayed"].to_numpy()
    weights = (len(y) / 2 / np.bincount(y))[y]
    margins = np.zeros(len(y))
    assert len(model.trees) == params.max_trees
    for tree, (fit_loss, _) in zip(model.trees, model.losses, strict=True):
        leaves, depths = compute_reference_leaves(
            tree, bins, np.arange(len(bins)) < len(model.edges)
        )
        assert len(depths) <= params.max_leaves and depths.max() <= params.max_depth
        assert np.bincount(leaves).min() >= params.min_leaf_rows
        p = 1 / (1 + np.exp(-margins))
        gradients, hessians = (
            np.bincount(leaves, weights * x) for x in (y - p, p * (1 - p))
        )
        steps = params.learning_rate * gradients / (hessians + params.l2)
        assert tree["value"][: len(steps)] == pytest.approx(steps, abs=1e-5)
        margins += tree["value"][leaves]
        assert fit_loss == pytest.approx(
            np.average(np.logaddexp(0, (1 - 2 * y) * margins), weights=weights)
        )


def find_best_split(bins, is_numeric, gradients, hessians, params):
    """Return the gain, column and bin of the best split, found by exhaustive search."""

    def score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.l2)

    candidates = [(0.0, 0, 0)]
    for column, column_bins in enumerate(bins):
        for split_bin in np.unique(column_bins):
            split_mask = (
                column_bins > split_bin
                if is_numeric[column]
                else column_bins == split_bin
            )
            if min(split_mask.sum(), (~split_mask).sum()) >= params.min_leaf_rows:
                candidates.append(
                    (
                        score(split_mask) + score(~split_mask) - score(slice(None)),
                        column,
                        split_bin,
                    )
                )
    return max(candidates, key=lambda candidate: round(candidate[0], 9))


def test_boosted_trees_match_sequential_reference(experiment):
    params = replace(
        SMALL_BOOSTING, max_trees=10, max_leaves=9, max_depth=4, stop_share=0.0
    )
    model = experiment.fit(params)
    train_table = experiment.encoded.where(
        "split = 'train' AND NOT is_validation"
    ).toArrow()
    numeric_values, slots = (
        train_table[name].combine_chunks() for name in ("numeric_values", "slots")
    )
    bins = histogram_trees.bin_features(numeric_values, slots, model.edges)
    y = train_table["is_delayed"].to_numpy()
    assert max(map(len, model.edges)) == params.max_bins - 1
    is_numeric = np.arange(len(bins)) < len(model.edges)
    weights = (len(y) / 2 / np.bincount(y))[y]
    margins = np.zeros(len(y))
    for tree in model.trees:
        p = 1 / (1 + np.exp(-margins))
        g, h = weights * (y - p), weights * p * (1 - p)
        leaves, depths = np.zeros(len(y), int), [0]
        for new_leaf in range(1, params.max_leaves):
            candidates = [
                (
                    *find_best_split(
                        bins[:, mask], is_numeric, g[mask], h[mask], params
                    ),
                    leaf,
                )
                for leaf, mask in ((leaf, leaves == leaf) for leaf in range(new_leaf))
                if depths[leaf] < params.max_depth
            ]
            _, column, split_bin, parent = max(candidates)
            actual_split = [
                tree[name][new_leaf] for name in ("parent", "column", "cut")
            ]
            assert actual_split == [parent, column, split_bin]
            split_mask = (
                bins[column] > split_bin
                if is_numeric[column]
                else bins[column] == split_bin
            )
            leaves[(leaves == parent) & split_mask] = new_leaf
            depths[parent] += 1
            depths.append(depths[parent])
        steps = np.bincount(leaves, g) / (np.bincount(leaves, h) + params.l2)
        margins += params.learning_rate * steps[leaves]


def test_boosting_is_independent_of_partitioning(
    spark, experiment, monkeypatch, configure
):
    learners = [replace(SMALL_BOOSTING, max_trees=8, l2=l2) for l2 in (0.1, 9.0)]
    training_set = TrainingSet(experiment.encoded, experiment.preparation)
    trials = [Trial(learner, training_set) for learner in learners]
    baseline_models = Boosting.fit_together(trials)
    binned_rdds = []
    cache_counts = []

    def count_cached_rdds():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    def spy_add(blocks, tree, original_add=boosting_passes.DistributedBlocks.add):
        cache_counts.append(count_cached_rdds())
        return original_add(blocks, tree)

    def spy_binned_blocks(*args):
        binned_rdds.append(boosting_passes.binned_blocks(*args))
        return binned_rdds[-1]

    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 600)
    monkeypatch.setattr(boosting, "binned_blocks", spy_binned_blocks)
    monkeypatch.setattr(boosting_passes.DistributedBlocks, "add", spy_add)
    monkeypatch.setattr(boosting_passes, "_SUMS_PER_MERGE", 2)
    monkeypatch.setattr(boosting_passes, "_TREES_PER_LINEAGE", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    initial_count = count_cached_rdds()
    for model, baseline in zip(
        Boosting.fit_together(trials), baseline_models, strict=True
    ):
        assert np.array_equal(model.trees, baseline.trees)
    # Expect one cached copy of the bins, at most two of each model's margins, and no leaked RDDs.
    assert [blocks.getNumPartitions() for blocks in binned_rdds] == [5]
    assert (
        max(cache_counts) <= initial_count + 1 + 2 * len(trials)
        and count_cached_rdds() == initial_count
    )


def test_boosting_aggregates_small_inputs_across_multiple_partitions(
    experiment, monkeypatch
):
    partition_counts = []

    def spy_total(sums, original_total=boosting_passes._total):
        partition_counts.append(sums.getNumPartitions())
        return original_total(sums)

    monkeypatch.setattr(boosting_passes, "_total", spy_total)
    experiment.fit(replace(SMALL_BOOSTING, max_trees=2))
    assert partition_counts and min(partition_counts) > 1


def test_training_from_csv_export_produces_same_model(
    spark, experiment, processed, tmp_path
):
    export_csv(processed, str(tmp_path))
    csv_model = Experiment.load(spark, str(tmp_path)).fit(Logistic())
    assert csv_model.preparation.inputs == experiment.preparation.inputs
    assert csv_model.weights == pytest.approx(
        experiment.fit(Logistic()).weights, abs=1e-7
    )


def test_boosting_stops_early_after_patience_rounds(experiment):
    model = experiment.fit(Boosting(learning_rate=0.4, patience=5))
    curve = model.learning_curve().toPandas()
    (best_round,) = curve.round_no[curve.is_best]
    assert list(curve.round_no) == list(range(1, best_round + 6))
    assert best_round == len(model.trees) == curve.stop_loss.argmin() + 1
    assert curve.fit_loss.is_monotonic_decreasing


def test_cross_validation_does_not_leak_holdout_fold(experiment):
    search_result = experiment.search(Logistic(), Search(space={"c": [0.5]}))
    folds_df = with_folds(experiment.rows.where("split = 'train'"))
    fold_experiment = Experiment.of(folds_df.where("fold != 1"), test_share=0)
    scored = (
        fold_experiment.fit(Logistic(0.5)).score(folds_df.where("fold = 1")).toPandas()
    )
    assert search_result.fold_f1[0][1] == pytest.approx(
        compute_f1(scored.probability >= 0.5, scored.is_delayed)
    )


def test_logistic_fit_does_not_cache_dataframes(experiment, monkeypatch):
    cached_dfs = []
    for name in ("persist", "cache"):
        monkeypatch.setattr(
            type(experiment.rows), name, lambda df: cached_dfs.append(df) or df
        )
    assert experiment.fit(Logistic()).converged and not cached_dfs


@pytest.fixture
def boosting_pass_log(monkeypatch):
    passes = []
    original_total = boosting_passes._total
    monkeypatch.setattr(
        boosting_passes, "_total", lambda sums: passes.append(1) or original_total(sums)
    )
    return passes


def test_boosted_tree_takes_one_pass_per_level(experiment, boosting_pass_log):
    experiment.fit(replace(SMALL_BOOSTING, max_trees=4))
    assert len(boosting_pass_log) <= 1 + 4 * SMALL_BOOSTING.max_depth


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(3000, 4), (2_600_000, 12), (26_000_000, 36)]
)
def test_boosting_task_count_is_multiple_of_cores_for_large_inputs(n_rows, n_tasks):
    assert boosting._n_tasks(n_rows, cores=12) == n_tasks


def test_boosted_models_share_passes_and_stop_independently(
    experiment, boosting_pass_log
):
    training_set = TrainingSet(experiment.encoded, experiment.preparation)
    learners = [replace(SMALL_BOOSTING, max_trees=n, max_depth=6 - n) for n in (3, 4)]
    models = Boosting.fit_together(
        [Trial(learner, training_set) for learner in learners]
    )
    assert len(boosting_pass_log) <= 1 + 3 * 3 + 2
    for learner, model in zip(learners, models, strict=True):
        assert np.array_equal(model.trees, learner.fit(training_set).trees)


def test_logistic_models_share_passes_across_regularization_strengths(
    experiment, monkeypatch
):
    training_set = TrainingSet(experiment.encoded, experiment.preparation)
    passes = []
    baseline = Logistic(0.01).fit(training_set)
    original_loss_shapes = logistic.loss_shapes
    monkeypatch.setattr(
        logistic,
        "loss_shapes",
        lambda *args: passes.append(1) or original_loss_shapes(*args),
    )
    models = Logistic.fit_together(
        [Trial(Logistic(c), training_set) for c in (1e-4, 0.01, 1.0)]
    )
    assert len(passes) == max(model.iterations for model in models)
    assert models[1].weights == pytest.approx(baseline.weights, abs=1e-9)
