"""Test versioned outputs, scratch storage and CSV import and export."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from delaylab.errors import MissingColumnsError, MissingInputError
from delaylab.sources import csv_tables, scratch
from delaylab.sources.csv_tables import (
    export_csv,
    read_airports,
    read_export,
    read_processed,
)
from delaylab.sources.inputs import read_table
from delaylab.sources.outputs import VersionedOutput, Table
from tests.samples import Stopped, collect_sorted_tuples, write_files

SCHEMA = "month STRING, n BIGINT"


def added_up(rows):
    return rows.groupBy("month").agg(F.sum("n").alias("n"))


def test_replace_supersedes_rows_without_deleting_files(spark, table, tmp_path):
    output_table = Table(spark, write_files(tmp_path, {"notes.txt": "not ours"}))
    output_table.replace(table(SCHEMA, [("jan", 1)]))
    assert collect_sorted_tuples(output_table.replace(table(SCHEMA, [("feb", 2)]))) == [
        ("feb", 2)
    ]
    assert len(output_table.superseded_folders()) == 1
    assert (tmp_path / "notes.txt").exists()


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    output_table = Table(spark, str(tmp_path), F.col("month"))
    output_table.merge(table(SCHEMA, [("jan", 1), ("feb", 1), ("feb", 1)]), added_up)
    january_files = output_table.read(["jan"]).inputFiles()
    output_table.merge(table(SCHEMA, [("feb", 5), ("mar", 1)]), added_up)
    assert collect_sorted_tuples(output_table.read()) == [
        ("feb", 7),
        ("jan", 1),
        ("mar", 1),
    ]
    assert output_table.read(["jan"]).inputFiles() == january_files


def test_direct_parquet_read_never_returns_stale_rows(spark, table, tmp_path):
    output_table = Table(spark, f"{tmp_path}/a [b]", F.col("month"))
    output_table.merge(table(SCHEMA, [("jan", 1), ("feb", 1)]), added_up)
    output_table.merge(table(SCHEMA, [("feb", 5)]), added_up)
    assert pyarrow.dataset.dataset(f"{tmp_path}/a [b]").files == []
    assert spark.read.schema(SCHEMA).parquet(output_table.root.pattern).count() == 0
    assert collect_sorted_tuples(spark.read.parquet(output_table.location())) == [
        ("feb", 6),
        ("jan", 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(output_table.location(["jan"]))
    ) == [("jan", 1)]
    (superseded,) = output_table.superseded_folders()
    assert (
        superseded.endswith("feb") and superseded not in output_table.current_folders()
    )


def test_compaction_is_atomic_and_idempotent(
    spark, table, tmp_path, stop_before_publishing
):
    output_table = Table(spark, f"{tmp_path}/counts", F.col("month"))
    output_table.append(table(SCHEMA, [("jan", 1)]), load=1)
    for n in range(6):
        output_table.append(table(SCHEMA, [("feb", n), ("feb", n)]).coalesce(1))
        assert output_table.version == n + 2
    rows = collect_sorted_tuples(output_table.read())
    january_folders = output_table.current_folders(["jan"])
    stop_before_publishing("counts")
    with pytest.raises(Stopped):
        output_table.compact()
    assert (output_table.file_counts(), collect_sorted_tuples(output_table.read())) == (
        {"jan": 1, "feb": 6},
        rows,
    )
    output_table.compact()
    output_table.compact()
    assert (output_table.file_counts(), collect_sorted_tuples(output_table.read())) == (
        {"jan": 1, "feb": 1},
        rows,
    )
    assert (output_table.version, output_table.notes) == (8, {"load": 1})
    assert output_table.current_folders(["jan"]) == january_folders
    output_table.append(table(SCHEMA, [("mar", 1)]))
    assert collect_sorted_tuples(output_table.read()) == [*rows, ("mar", 1)]


def test_compaction_uses_target_file_size(spark, tmp_path):
    output_table = Table(spark, str(tmp_path))
    output_table.append(
        spark.range(0, 40_000, numPartitions=20).select(F.xxhash64("id").alias("n"))
    )
    output_table.compact(target_bytes=80_000)
    assert (output_table.file_counts(), output_table.read().distinct().count()) == (
        {"all": 4},
        40_000,
    )


def test_empty_table_preserves_schema(spark, table, tmp_path):
    empty_df = Table(spark, str(tmp_path), F.col("month")).replace(table(SCHEMA, []))
    assert (empty_df.dtypes, empty_df.count()) == (
        [("month", "string"), ("n", "bigint")],
        0,
    )


def test_interrupted_write_is_not_visible_to_readers(
    spark, table, tmp_path, stop_before_publishing
):
    path = f"{tmp_path}/counts"

    def simulate_interrupted_append():
        stop_before_publishing("counts")
        with pytest.raises(Stopped):
            Table(spark, path).append(table(SCHEMA, [("lost", 1)]))

    simulate_interrupted_append()
    with pytest.raises(MissingInputError):
        read_table(spark, path, "counts")
    Table(spark, path).append(table(SCHEMA, [("jan", 1)]))
    simulate_interrupted_append()
    assert collect_sorted_tuples(read_table(spark, path, "counts")) == [("jan", 1)]


def test_concurrent_writer_fails_on_version_conflict(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.new_version():
        with output.new_version() as concurrent_folder:
            (concurrent_folder / "winner.txt").write_text("faster")
    assert (output.folder / "winner.txt").read_text() == "faster"


def test_append_rejects_schema_mismatch(spark, table, tmp_path):
    output_table = Table(spark, str(tmp_path))
    output_table.append(table(SCHEMA, [("jan", 1)]))
    with pytest.raises(ValueError, match="holds"):
        output_table.append(table("month STRING", [["feb"]]))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(
            urlparse(str(scratch.get_shared_folder(spark))).path
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_export_round_trips_exactly(spark, table, tmp_path):
    codes = [
        "",
        None,
        "nan",
        "09",
        "1e3",
        'a,"b"',
        "two\nlines",
        "c\r\nd",
        "\\N",
        " x ",
        "#",
        '"',
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, 1e22] * 3
    df = table("code STRING, value DOUBLE", zip(codes, numbers, strict=True))
    export_csv(df, str(tmp_path))
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path))
    ) == collect_sorted_tuples(df)
    assert read_export(spark, str(tmp_path), ["value", "absent"]).dtypes == [
        ("value", "double")
    ]
    assert list(tmp_path.rglob("*.csv.gz"))


def test_plain_csv_types_are_resolved_by_column_name(spark, tmp_path):
    files = {
        "a.csv.gz": gzip.compress(
            b'row_id,op_carrier,distance,is_delayed\n1,"",,1\n2,09,5.5,0\n'
        ),
        "b.csv": "IS_DELAYED,DISTANCE,row_id,OP_CARRIER\r\n1,7,3,nan\r\n",
        "notes.txt": "is_delayed",
    }
    columns = ("row_id", "op_carrier", "distance", "is_delayed")
    expected = [(1, "", None, 1), (2, "09", 5.5, 0), (3, "nan", 7.0, 1)]
    assert (
        collect_sorted_tuples(
            read_processed(spark, write_files(tmp_path, files)), *columns
        )
        == expected
    )
    assert (
        collect_sorted_tuples(read_processed(spark, f"{tmp_path}/a.csv.gz"))
        == expected[:2]
    )


def test_missing_export_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_export(spark, str(tmp_path))


def test_airport_csv_rows_are_numbered_in_file_order(spark, tmp_path):
    csv_text = "name,latitude_deg,longitude_deg,iso_country,iata_code\n"
    csv_text += '"Z, ""Old""",1.5,x,US,AAA\nA,2,3,NA,\n'
    folder = write_files(
        tmp_path, {"list.csv": csv_text, "short.csv": "iso_country,iata_code\n"}
    )
    assert collect_sorted_tuples(read_airports(spark, f"{folder}/list.csv")) == [
        (1, 'Z, "Old"', 1.5, None, "US", "AAA"),
        (2, "A", 2.0, 3.0, "NA", None),
    ]
    with pytest.raises(MissingColumnsError, match="latitude_deg, longitude_deg"):
        read_airports(spark, f"{folder}/short.csv")


def test_export_splits_large_partition_into_multiple_gzip_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_tables, "_ROWS_PER_FILE", 40)
    df = spark.range(100, numPartitions=1).selectExpr(
        "id AS row_id", "int(id % 2) AS is_delayed"
    )
    export_csv(df, str(tmp_path))
    assert len(read_export(spark, str(tmp_path)).inputFiles()) == 3
    assert collect_sorted_tuples(
        read_processed(spark, str(tmp_path))
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize(("chosen", "in_force"), [(None, "32"), ("0", "0")])
def test_partitioned_write_enables_concurrent_writers_unless_overridden(
    spark, tmp_path, chosen, in_force
):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if chosen:
        session.conf.set(config_key, chosen)
    df = session.range(200, numPartitions=1).selectExpr(
        "string(id % 40) AS month", "id AS n"
    )
    output_table = Table(session, str(tmp_path), F.col("month"))
    assert collect_sorted_tuples(output_table.replace(df)) == collect_sorted_tuples(df)
    assert len(output_table.file_counts()) == 40
    assert session.conf.get(config_key) == in_force
