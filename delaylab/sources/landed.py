"""List and read landed files on the executors, regardless of file name.

Spark's built-in readers list folders on the driver, skip names that start with an underscore or
a dot, and fail on names containing a colon. File names in a landing folder are arbitrary, so these
functions use PyArrow's file systems instead.
"""

from __future__ import annotations

import io
import math
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from delaylab.session import create_local_dataframe
from delaylab.sources.files import Location, resolve_task_file_system
from delaylab.sources.scratch import ship_code

BLOCK_BYTES = 8 << 20

_BLOCKS_PER_TASK = 16
_FILES_PER_TASK = 1024
_FILE_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "n_bytes": pa.int64()})


def list_files(folder: Location) -> DataFrame:
    """Recursively list the relative ``file_path`` and ``n_bytes`` of every file in a folder.

    One task lists the top level. Subfolders are then traversed in parallel.
    """
    spark = folder.spark
    schema = from_arrow_schema(_FILE_ENTRY_SCHEMA)
    ship_code(spark)
    # A null size marks a folder that has not been listed yet.
    return (
        create_local_dataframe(spark, [("", None)], schema.toDDL())
        .mapInArrow(partial(_expand_directories, str(folder), False), schema)
        .repartition(spark.sparkContext.defaultParallelism, "file_path")
        .mapInArrow(partial(_expand_directories, str(folder), True), schema)
    )


def with_header(files_df: DataFrame, folder: Location) -> DataFrame:
    """Add each file's ``header`` (first non-empty line, or null) and ``body_start`` byte offset.

    The byte order mark and line ending are stripped from the header.
    """
    schema = (
        StructType(list(files_df.schema))
        .add("header", "binary")
        .add("body_start", "long")
    )
    repartitioned_df = files_df.repartition(
        folder.spark.sparkContext.defaultParallelism, "n_bytes", "file_path"
    )
    headers_df = repartitioned_df.mapInArrow(
        partial(_read_first_lines, str(folder)), schema
    )
    return headers_df.withColumn("header", F.col("header").cast("string"))


def read_body_lines(
    files_df: DataFrame, folder: Location, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Expand each file's row into one row per ``line``, starting at ``body_start``.

    ``offset`` is the line's byte offset in its file. Lines keep any trailing carriage return and
    may be empty. Files are read in blocks, so a large file is split across many tasks.
    """
    start, end = F.col("body_start"), F.col("n_bytes")
    n_files, n_bytes = files_df.agg(
        F.count("*"), F.coalesce(F.sum(end), F.lit(0))
    ).first()
    estimated_tasks = (
        n_files / _FILES_PER_TASK + n_bytes / block_bytes / _BLOCKS_PER_TASK
    )
    n_tasks = max(
        math.ceil(estimated_tasks), folder.spark.sparkContext.defaultParallelism
    )
    blocks_df = (
        files_df.where(start < end)
        .withColumn("offset", F.explode(F.sequence(start, end - 1, F.lit(block_bytes))))
        .repartition(n_tasks, "file_path", "offset")
    )
    schema = StructType(list(blocks_df.schema)).add("line", "binary")
    lines_df = blocks_df.mapInArrow(
        partial(_read_block_lines, str(folder), block_bytes), schema
    )
    return lines_df.withColumn("line", F.col("line").cast("string"))


def _expand_directories(
    folder: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_task_file_system(folder)
    root = root.rstrip("/")
    entry_types = {FileType.File} if recursive else {FileType.File, FileType.Directory}
    for batch in batches:
        yield batch.filter(batch["n_bytes"].is_valid())
        for path in batch["file_path"].filter(batch["n_bytes"].is_null()).to_pylist():
            selector = FileSelector(
                f"{root}/{path}", allow_not_found=True, recursive=recursive
            )
            entries = [
                entry
                for entry in fs.get_file_info(selector)
                if entry.type in entry_types
            ]
            paths = [entry.path[len(root) + 1 :] for entry in entries]
            yield pa.record_batch(
                [paths, [entry.size for entry in entries]], schema=_FILE_ENTRY_SCHEMA
            )


def _read_first_lines(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_task_file_system(folder)

    def read_header(path: str) -> tuple[bytes | None, int]:
        position = 0
        with io.BufferedReader(fs.open_input_file(f"{root}/{path}")) as file:
            for line in file:
                text = line.removeprefix(b"" if position else BOM_UTF8)
                position += len(line)
                if text := text.removesuffix(b"\n").removesuffix(b"\r"):
                    return text, position
        return None, position

    for batch in batches:
        headers, body_starts = zip(
            *map(read_header, batch["file_path"].to_pylist()), strict=True
        )
        batch = batch.append_column("header", pa.array(headers, pa.binary()))
        yield batch.append_column("body_start", pa.array(body_starts, pa.int64()))


def _read_block_lines(
    folder: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's lines, skipping a leading partial line and reading the last one in full."""
    fs, root = resolve_task_file_system(folder)

    def read_block(block: pa.RecordBatch) -> pa.RecordBatch:
        (row,) = block.select(["file_path", "offset", "n_bytes"]).to_pylist()
        with io.BufferedReader(
            fs.open_input_file(f"{root}/{row['file_path']}")
        ) as file:
            file.seek(row["offset"] - 1)
            file.readline()
            start = file.tell()
            text = file.read(
                max(min(row["offset"] + block_bytes, row["n_bytes"]) - start, 0)
            )
            if text and not text.endswith(b"\n"):
                text += file.readline()
        lines = pc.split_pattern(pa.array([text]), b"\n").values
        sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
        offsets = pa.array(start + sizes.cumsum() - sizes)
        file_metadata = block.drop_columns("offset").take(
            np.zeros(len(lines), np.int32)
        )
        return file_metadata.append_column("offset", offsets).append_column(
            "line", lines
        )

    # Combine small files into one batch to reduce per-batch overhead.
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for i in range(len(batch)):
            buffer.append(read_block(batch[i : i + 1]))
            buffered_bytes += buffer[-1]["line"].nbytes
            if buffered_bytes >= block_bytes or i == len(batch) - 1:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
