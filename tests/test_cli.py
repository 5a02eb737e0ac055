"""End-to-end tests that run the jobs through the CLI."""

import pytest

from delaylab.cli import main
from delaylab.sources.outputs import Table
from tests.samples import collect_sorted_tuples


def test_table_can_be_updated_compacted_and_located(spark, data_dir, tmp_path, capsys):
    update_args = ["update", "processed", "--data", data_dir, "--out", str(tmp_path)]
    for cutoff in ("2000-01-01", "2001-01-01", "2024-01-01"):
        main([*update_args, "--before", cutoff])
    main(["compact", "--table", f"{tmp_path}/processed"])
    capsys.readouterr()
    main(["locate", "--output", f"{tmp_path}/processed"])
    df = spark.read.parquet(*capsys.readouterr().out.split())
    assert collect_sorted_tuples(df) == collect_sorted_tuples(
        Table(spark, f"{tmp_path}/processed").read()
    )
    assert set(collect_sorted_tuples(df, "changed_in_run")) == {(3,)}


def test_query_can_be_run_by_name(spark, data_dir, tmp_path, capsys):
    main(["query", "class_balance", "--data", data_dir, "--save", str(tmp_path)])
    assert "is_delayed" in capsys.readouterr().out
    assert Table(spark, str(tmp_path)).read().count() == 2


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("extra", "message"),
    [([], "No processed table"), (["--set", "n_trees=5"], "n_trees")],
)
def test_invalid_arguments_exit_with_error_message(tmp_path, extra, message):
    with pytest.raises(SystemExit, match=message):
        main(
            [
                "train",
                "--processed",
                f"{tmp_path}/absent",
                "--out",
                str(tmp_path),
                *extra,
            ]
        )
