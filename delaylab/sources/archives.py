"""Idempotently extract ZIP archives from the landing directory on the executors.

Each archive is fully verified before anything is written, so a corrupt archive produces no files.
A receipt is written last as a completion marker. Later runs skip archives that have a receipt and
re-extract those that do not, which completes any partial output from an interrupted run.
"""

from __future__ import annotations

import hashlib
import json
import lzma
import posixpath
import re
import shutil
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from delaylab.sources.files import Location, resolve_task_file_system
from delaylab.sources.inputs import require_location
from delaylab.sources.landed import list_files
from delaylab.sources.outputs import Table
from delaylab.sources.scratch import materialize

# Job metadata under the raw directory. These contain no CSV files, so are not read as flight data.
RECEIPTS_DIR = "_receipts"
CONTENTS_DIR = "_contents"
UNREADABLE_DIR = "_unreadable"

_CHUNK_BYTES = 1 << 20
_ARCHIVES_PER_TASK = 64
_MAX_NAME_BYTES = 255
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zlib.error,
)
_MEMBER_TYPE = pa.struct(
    {"member_path": pa.string(), "n_bytes": pa.int64(), "n_line_feeds": pa.int64()}
)
_REPORT_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "members": pa.list_(_MEMBER_TYPE),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class ExtractionResult:
    """The members of all readable archives, and the archives that could not be read."""

    members: DataFrame
    unreadable: DataFrame


def extract_archives(
    spark: SparkSession, landing_dir: str, raw_dir: str
) -> ExtractionResult:
    """Extract each archive under ``landing_dir`` to a same-named directory under ``raw_dir``."""
    landing = require_location(spark, landing_dir, "archive folder")
    raw = Location(spark, raw_dir)
    paths_df = materialize(list_files(landing).select("file_path"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, paths_df.count() // _ARCHIVES_PER_TASK
    )
    reports_df = paths_df.repartition(num_partitions, "file_path").mapInArrow(
        partial(_extract_batches, str(landing), str(raw)),
        from_arrow_schema(_REPORT_SCHEMA),
    )
    contents_df = Table(spark, f"{raw}/{CONTENTS_DIR}").replace(reports_df)
    unreadable_df = contents_df.where(F.col("problem").isNotNull()).drop("members")
    return ExtractionResult(
        members=contents_df.select("archive_name", F.inline("members")),
        unreadable=Table(spark, f"{raw}/{UNREADABLE_DIR}").replace(unreadable_df),
    )


def _extract_batches(
    landing: str, raw: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source_fs, landing_path = resolve_task_file_system(landing)
    target_fs, raw_path = resolve_task_file_system(raw)

    def extract_archive(name: str) -> dict:
        receipt_path = f"{raw_path}/{RECEIPTS_DIR}/{name}.json"
        if target_fs.get_file_info(receipt_path).type == FileType.File:
            with target_fs.open_input_file(receipt_path) as receipt_file:
                return {"members": json.loads(receipt_file.read())}
        with source_fs.open_input_file(f"{landing_path}/{name}") as archive_file:
            try:
                archive = ZipFile(archive_file)
                members = _verify_members(archive)
            except _CORRUPT_ARCHIVE_ERRORS as error:
                return {"problem": f"{type(error).__name__}: {error}"}
            is_reserved = name.partition("/")[0] in (
                RECEIPTS_DIR,
                CONTENTS_DIR,
                UNREADABLE_DIR,
            )
            target_dir = f"{raw_path}/{_make_safe_name(name) if is_reserved else name}"
            for member, relative_path in _resolve_member_paths(
                [entry["member_path"] for entry in members]
            ).items():
                with archive.open(member) as member_file:
                    _store(target_fs, f"{target_dir}/{relative_path}", member_file)
        _store(target_fs, receipt_path, pa.BufferReader(json.dumps(members).encode()))
        return {"members": members}

    for batch in batches:
        reports = [
            {"archive_name": name} | extract_archive(name)
            for name in batch["file_path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)


def _verify_members(archive: ZipFile) -> list[dict]:
    """Read each member fully to verify its checksum. For duplicate names, keep the last entry."""
    members = {}
    for entry in archive.infolist():
        if entry.is_dir():
            continue
        member = {"member_path": entry.filename, "n_bytes": 0, "n_line_feeds": 0}
        with archive.open(entry) as member_file:
            while chunk := member_file.read(_CHUNK_BYTES):
                member["n_bytes"] += len(chunk)
                member["n_line_feeds"] += chunk.count(b"\n")
        members[entry.filename] = member
    return list(members.values())


def _resolve_member_paths(members: list[str]) -> dict[str, str]:
    """Map each member to a relative path inside its archive's output directory.

    Names that would cause path traversal or are not valid file paths get a safe, flat file name.
    """
    parent_dirs = {
        name[: slash.start()] for name in members for slash in re.finditer("/", name)
    }

    def resolve_path(name: str) -> str:
        has_valid_parts = all(
            part not in ("", ".", "..") and len(part.encode()) <= _MAX_NAME_BYTES
            for part in name.split("/")
        )
        if (
            has_valid_parts
            and name not in parent_dirs
            and not re.search(r"[\\:]", name)
        ):
            return name
        return _make_safe_name(name)

    return {name: resolve_path(name) for name in members}


def _make_safe_name(name: str) -> str:
    suffix = re.sub(r"[^\w.-]", "_", name[-40:])
    return f"renamed-{hashlib.sha256(name.encode()).hexdigest()[:16]}-{suffix}"


def _store(fs: FileSystem, path: str, input_stream) -> None:
    """Write to a temporary file and rename it, so that readers never see a partial file."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/_draft-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as output_stream:
        shutil.copyfileobj(input_stream, output_stream, _CHUNK_BYTES)
    fs.move(temp_path, path)
