"""Test permutation scoring on synthetic data, replacing one feature at a time from a donor row."""

import pytest

from delaylab.models.base import Model
from delaylab.models.boosting import BoostedModel
from delaylab.models.preparation import Preparation, Scaler
from tests.samples import collect_sorted_tuples
from tests.test_boosting_sums import make_random_trees


def test_boosted_model_scores_all_swaps_without_building_swapped_inputs(spark, capsys):
    scalers = dict.fromkeys(["dep_hour", "month"], Scaler(0.0, 0.0, 1.0))
    preparation = Preparation(scalers, {"origin": list("abcde")}, vocabulary=None)
    model = BoostedModel(preparation, [list(range(12))] * 2, make_random_trees(200), [])

    def make_feature_exprs(id_expr):
        numeric_expr = (
            f"array(double({id_expr} % 13), double({id_expr} % 11)) AS numeric_values"
        )
        return numeric_expr, f"array(nullif(int({id_expr} % 6), 5)) AS slots"

    donor_expr = f"struct({', '.join(make_feature_exprs('(7 * id + 3)'))}) AS donor"
    pairs_df = spark.range(300).selectExpr("id", *make_feature_exprs("id"), donor_expr)
    scored_df = model.score_swapped(pairs_df)
    scored_df.explain()
    assert "transform(" not in capsys.readouterr().out
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        Model.score_swapped(model, pairs_df)
    )
    assert scored_df.count() == 900
