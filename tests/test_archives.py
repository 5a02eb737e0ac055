"""Tests for archive extraction. The corrupt and malicious archives are synthetic."""

import io
import zipfile

import pytest

from delaylab.sources.archives import extract_archives
from delaylab.sources.flight_csv import audit_folder
from tests.samples import collect_sorted_tuples, write_files


def make_zip_archive(*members: tuple[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


def read_files(folder) -> dict[str, str]:
    files = [path for path in folder.rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_text() for path in files}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_extracts_valid_archives_and_reports_unreadable_ones(spark, tmp_path):
    accented_name = "in/\N{LATIN SMALL LETTER E WITH ACUTE}.csv.gz"
    valid_zip = make_zip_archive(
        ("a.csv", "old"), ("in/", ""), (accented_name, "1\n2\n"), ("a.csv", "")
    )
    archives = {
        "good.zip": valid_zip,
        "cut.zip": valid_zip[:-30],
        "empty.zip": b"",
        "page.zip": "<html>Not found</html>",
        "flipped.zip": make_zip_archive(("fine.csv", "x"), ("a.csv", "intact")).replace(
            b"intact", b"broken"
        ),
    }
    raw_dir = tmp_path / "raw"
    result = extract_archives(
        spark, write_files(tmp_path / "landing", archives), str(raw_dir)
    )
    assert collect_sorted_tuples(result.members) == [
        ("good.zip", "a.csv", 0, 0),
        ("good.zip", accented_name, 4, 2),
    ]
    assert {row.archive_name for row in result.unreadable.collect()} == set(
        archives
    ) - {"good.zip"}
    assert read_files(raw_dir / "good.zip") == {"a.csv": "", accented_name: "1\n2\n"}
    assert [path.name for path in raw_dir.glob("*.zip")] == ["good.zip"]


def test_extraction_prevents_path_traversal(spark, tmp_path):
    names = ["../../up.csv", f"{tmp_path}/absolute.csv", "both", "both/file", "x" * 300]
    landing_dir = write_files(
        tmp_path / "landing",
        {"a.zip": make_zip_archive(*((name, name) for name in names))},
    )
    result = extract_archives(spark, landing_dir, str(tmp_path / "raw"))
    assert {row.member_path for row in result.members.collect()} == set(names)
    assert sorted(read_files(tmp_path / "raw" / "a.zip").values()) == sorted(names)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["landing", "raw"]


def test_rerun_skips_extracted_archives_and_completes_partial_ones(spark, tmp_path):
    archive = make_zip_archive(("a.csv", "whole\n"), ("b.csv", "too\n"))
    raw_dir = tmp_path / "raw"
    extract_archives(
        spark, write_files(tmp_path / "landing", {"first.zip": archive}), str(raw_dir)
    )
    original_mtime = (raw_dir / "first.zip" / "a.csv").stat().st_mtime_ns
    write_files(raw_dir, {"second.zip/a.csv": "wh"})
    result = extract_archives(
        spark, write_files(tmp_path / "landing", {"second.zip": archive}), str(raw_dir)
    )
    assert result.members.count() == 4
    assert (raw_dir / "first.zip" / "a.csv").stat().st_mtime_ns == original_mtime
    assert read_files(raw_dir / "second.zip") == read_files(raw_dir / "first.zip")


def test_archives_and_members_with_edge_case_names_are_not_skipped(spark, tmp_path):
    names = [".h.zip", "06:00.zip", "_contents", "_dir/x.zip", "_x.zip"]
    archive = make_zip_archive(("_a.csv", "FL_DATE\n"))
    raw_dir = str(tmp_path / "raw")
    landing_dir = write_files(tmp_path / "landing", dict.fromkeys(names, archive))
    members_df = extract_archives(spark, landing_dir, raw_dir).members
    assert collect_sorted_tuples(members_df) == [
        (name, "_a.csv", 8, 1) for name in names
    ]
    assert audit_folder(spark, raw_dir).filter("status != 'skipped'").count() == len(
        names
    )
