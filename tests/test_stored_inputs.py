"""Test that model inputs are materialized only when doing so avoids recomputation."""

import pytest

from delaylab.models.experiment import Experiment
from delaylab.models.preparation import CATEGORICAL_FEATURES, SCHEDULE_FEATURES
from tests.samples import collect_sorted_tuples


@pytest.fixture(scope="module")
def made_up_flights(spark):
    numeric_exprs = [
        f"sin(id * {i}) AS {name}" for i, name in enumerate(SCHEDULE_FEATURES, start=1)
    ]
    categorical_exprs = [f"string(id % 3) AS {name}" for name in CATEGORICAL_FEATURES]
    id_and_label_exprs = ["id AS row_id", "int(id % 2) AS is_delayed"]
    return spark.range(60, numPartitions=2).selectExpr(
        *id_and_label_exprs, *numeric_exprs, *categorical_exprs
    )


def test_single_use_inputs_are_not_materialized(made_up_flights, written_plans):
    experiment = Experiment.of(made_up_flights, store_inputs=False)
    assert "numeric_values" not in written_plans()
    assert collect_sorted_tuples(experiment.encoded) == collect_sorted_tuples(
        Experiment.of(made_up_flights).encoded
    )
    assert "numeric_values" in written_plans()


def test_selecting_all_features_reuses_materialized_inputs(made_up_flights):
    experiment = Experiment.of(made_up_flights)
    assert experiment.only(made_up_flights.columns).encoded is experiment.encoded
    assert len(experiment.only(["month"]).encoded.first().numeric_values) == 1
