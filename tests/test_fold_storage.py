"""Test cross-validation fold assignment and storage on synthetic flights."""

from hashlib import md5

from delaylab.models import search
from delaylab.operators import ordering
from delaylab.operators.sampling import with_folds
from tests.samples import collect_sorted_tuples


def flights(spark):
    return spark.range(900).selectExpr(
        "id AS row_id",
        "int(id % 4 = 0) AS is_delayed",
        "id / 7 AS distance",
        "'HUB' AS dest",
    )


def test_folds_are_sorted_in_bounded_slices_and_stored_without_hashes(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "_ROWS_PER_SLICE", 100, raising=False)
    folds_df = with_folds(flights(spark))
    expected = {}
    for is_delayed in (False, True):
        ids = [i for i in range(900) if (i % 4 == 0) == is_delayed]
        ids.sort(key=lambda i: md5(f"42:{i}".encode()).hexdigest())
        expected |= {row_id: position % 3 for position, row_id in enumerate(ids)}
    assert collect_sorted_tuples(folds_df, "row_id", "fold") == sorted(expected.items())
    assert len(folds_df.inputFiles()) == 9
    stored_df = spark.read.parquet(*folds_df.inputFiles())
    assert [name for name, dtype in stored_df.dtypes if dtype == "string"] == ["dest"]


def test_fitting_and_scoring_each_read_only_their_own_folds(spark):
    training_set, holdout_df = search._split_fold(
        0, with_folds(flights(spark)), ["distance", "dest"]
    )
    row_counts = [
        spark.read.parquet(*df.inputFiles()).count()
        for df in (training_set.rows, holdout_df)
    ]
    assert row_counts == [600, 300]
