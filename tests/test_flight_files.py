"""Test reading CSV directories from disk. All data, including malformed rows, is synthetic."""

import pytest

from delaylab.errors import MissingColumnsError, MissingInputError
from delaylab.sources import flight_csv
from delaylab.sources.outputs import Table
from delaylab.streaming.batches import Pace
from delaylab.streaming.files import watch_flight_files
from tests.samples import EDGE_CASE_FILE_NAMES, collect_sorted_tuples, write_files

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = (
    "FL_DATE,OP_CARRIER,ORIGIN,DEST,CRS_DEP_TIME,ARR_DELAY,CANCELLED,DIVERTED,DISTANCE"
)
LINE = "2024-01-15,Q1,AAA,BBB,930,20,0,0,500"
CELLS = tuple(LINE.split(","))


def test_columns_are_matched_by_name_across_file_layouts(spark, tmp_path):
    aliased_header = (
        ' distance,"Note",DIVERTED,Cancelled,ARR  DELAY,CRSDepTime,Dest,Origin,'
        "Reporting_Airline,FlightDate"
    )
    reordered_line = '500,"x, ""y""",0,0,20,930,BBB,AAA,"Q1",2024-01-15'
    files = {
        "plain.csv": f"{HEADER}\n{LINE}",
        "a b+c/[1] 50%.csv": f"{BOM}\r\n{aliased_header}\r\n{reordered_line}\r\n",
        "readme/kept.csv": f"{HEADER}\n\n{LINE},surplus\n",
        "ReadMe.csv": f"{HEADER}\n{LINE}\n",
        "upper.CSV": f"{HEADER}\n{LINE}\n",
        "empty.csv": "",
    }
    df = flight_csv.read_flight_folder(
        spark, write_files(tmp_path / "land [ing]", files)
    )
    assert collect_sorted_tuples(df.drop("row_id")) == [
        (path, *CELLS) for path in ("a b+c/[1] 50%.csv", "plain.csv", "readme/kept.csv")
    ]


def test_malformed_rows_are_kept_and_missing_values_are_null(spark, tmp_path):
    lines = [HEADER, 'NA," ""Q"", ",""', " ", HEADER, "x,lone\rreturn,null", HEADER]
    df = flight_csv.read_flight_folder(
        spark, write_files(tmp_path, {"a.csv": "\n".join(lines)})
    )
    assert collect_sorted_tuples(df, "fl_date", "op_carrier", "origin", "dest") == [
        (None, ' "Q", ', None, None),
        (" ", None, None, None),
        ("FL_DATE", "OP_CARRIER", "ORIGIN", "DEST"),
        ("FL_DATE", "OP_CARRIER", "ORIGIN", "DEST"),
        ("x", "lone\rreturn", None, None),
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("block_bytes", [7, 2000, 1 << 20])
def test_rows_and_ids_are_independent_of_block_size(spark, tmp_path, block_bytes):
    lines = [f"2024-01-15,Q1,AAA,BBB,930,20,0,0,{miles}\r\n" for miles in range(500)]
    first_csv, second_csv = (
        f"{HEADER}\n{''.join(chunk)}" for chunk in (lines[:400], lines[400:])
    )
    folder = write_files(tmp_path, {"a/z.csv": first_csv, "b.csv": second_csv.rstrip()})
    df = flight_csv.read_flight_folder(spark, folder, block_bytes)
    assert collect_sorted_tuples(df, "row_id", "distance") == [
        ((first_csv + second_csv).index(line), str(miles))
        for miles, line in enumerate(lines)
    ]


def test_edge_case_file_names_are_read_audited_and_streamed(spark, tmp_path):
    folder = write_files(
        tmp_path / "_in", dict.fromkeys(EDGE_CASE_FILE_NAMES, f"{HEADER}\n{LINE}")
    )
    df = flight_csv.read_flight_folder(spark, folder)
    assert collect_sorted_tuples(df.drop("row_id")) == [
        (name, *CELLS) for name in EDGE_CASE_FILE_NAMES
    ]
    audit_df = flight_csv.audit_folder(spark, folder)
    assert collect_sorted_tuples(audit_df) == [
        (name, "complete", []) for name in EDGE_CASE_FILE_NAMES
    ]
    watch_flight_files(
        spark, folder, f"{tmp_path}/out", Pace(files_per_batch=3)
    ).awaitTermination()
    load_log_df = Table(spark, f"{tmp_path}/out/load_log").read()
    assert collect_sorted_tuples(load_log_df) == [
        (name, 1, 1, 1) for name in EDGE_CASE_FILE_NAMES
    ]


@pytest.mark.parametrize(
    ("given", "renamed"),
    [
        (["Origin", "ORIGIN"], ["Origin", "ORIGIN"]),
        (
            ["dest", "Dest", "fl_date", " FL DATE"],
            ["DEST", "Dest", "fl_date", "FL_DATE"],
        ),
        (
            ["IATA Code Reporting Airline", "reporting_airline"],
            ["IATA_Code_Reporting_Airline", "OP_CARRIER"],
        ),
    ],
)
def test_canonical_names_and_earlier_aliases_take_precedence(spark, given, renamed):
    df = spark.range(1).select(*["id"] * len(given)).toDF(*given)
    assert flight_csv.normalize_columns(df).columns == renamed


def test_folder_without_flight_files_raises_missing_input_error(spark, tmp_path):
    for folder in (
        write_files(tmp_path, {"readme.csv": HEADER}),
        str(tmp_path / "absent"),
    ):
        with pytest.raises(MissingInputError):
            flight_csv.read_flight_folder(spark, folder)


def test_error_lists_columns_missing_from_all_files(spark, tmp_path):
    files = {
        "a.csv": "FL_DATE,OP_CARRIER,ORIGIN,DEST\n",
        "b.csv": "CRS_DEP_TIME,CANCELLED,DIVERTED\n",
    }
    with pytest.raises(MissingColumnsError) as exc_info:
        flight_csv.read_flight_folder(spark, write_files(tmp_path, files))
    assert exc_info.value.columns == ["ARR_DELAY", "DISTANCE"]


def test_audit_covers_every_file(spark, tmp_path):
    files = {
        "a b.csv": HEADER,
        "c.csv": HEADER.removesuffix(",DISTANCE"),
        "d.csv": "",
        "e.txt": HEADER,
    }
    assert collect_sorted_tuples(
        flight_csv.audit_folder(spark, write_files(tmp_path, files))
    ) == [
        ("a b.csv", "complete", []),
        ("c.csv", "incomplete", ["DISTANCE"]),
        ("d.csv", "empty", HEADER.split(",")),
        ("e.txt", "skipped", None),
    ]


@pytest.mark.parametrize("stopped", ["clean", "load_log"])
def test_stream_logs_each_file_exactly_once_across_restarts(
    spark, tmp_path, stop_before_publishing, stopped
):
    def ingest_files(files):
        landing_dir = write_files(tmp_path / "landing", files)
        query = watch_flight_files(
            spark, landing_dir, f"{tmp_path}/out", Pace(files_per_batch=4)
        )
        query.awaitTermination()

    cancelled_line = LINE.replace("20,0", "20,1")
    ingest_files({})
    assert Table(spark, f"{tmp_path}/out/load_log").read().count() == 0
    stop_before_publishing(stopped)
    with pytest.raises(Exception, match="Stopped"):
        ingest_files(
            {
                "x/a 1.csv": f"{HEADER}\n{LINE}\n{LINE}\n{cancelled_line}",
                "empty.csv": "",
                "readme.csv": "",
            }
        )
    ingest_files(
        {
            "blank.csv": "\n\r\n",
            "header.csv": HEADER,
            "mark.csv": BOM,
            "other.csv": "a\nb",
        }
    )
    ingest_files({"last and empty.csv": ""})
    zero_row_files = [
        "blank.csv",
        "empty.csv",
        "header.csv",
        "last and empty.csv",
        "mark.csv",
    ]
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/out/load_log").read()) == [
        *((name, 0, 0, 0) for name in zero_row_files),
        ("other.csv", 1, 0, 0),
        ("x/a 1.csv", 3, 2, 2),
    ]
    assert Table(spark, f"{tmp_path}/out/clean").read().count() == 2
