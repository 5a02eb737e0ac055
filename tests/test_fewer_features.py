"""Test experiments restricted to a feature subset, using synthetic flights."""

from dataclasses import replace

import pytest

from tests import test_models
from tests.samples import collect_sorted_tuples

processed = test_models.processed
experiment = test_models.experiment


@pytest.mark.parametrize(
    "features", [["origin", "w_prcp", "month"], ["distance"], ["origin"]]
)
def test_feature_subset_reuses_materialized_inputs(experiment, features):
    subset = replace(experiment, rows=None).only(features, store_inputs=False)
    reencoded_df = experiment.preparation.only(features).encode(experiment.rows)
    assert subset.encoded.dtypes == experiment.encoded.dtypes
    assert collect_sorted_tuples(subset.encoded) == collect_sorted_tuples(
        reencoded_df, *subset.encoded.columns
    )
    assert set(subset.encoded.inputFiles()) == set(experiment.encoded.inputFiles())
