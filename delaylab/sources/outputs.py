"""Versioned outputs with atomic commits.

A job writes to a new folder under the output path, then publishes a numbered manifest in
``_versions`` listing the folders that make up the output. Readers use the latest manifest, so an
interrupted job leaves the previous version readable, partial writes are never visible, and nothing
is ever overwritten. An output supports only one writer at a time.

Data folders are stored under ``_data``, which Spark, Hive and PyArrow ignore, so a direct read of
the output path never mixes old and new rows. Other tools should read ``Table.location`` instead.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylab.errors import MissingInputError
from delaylab.operators.projection import quoted
from delaylab.sources.files import Location, escape_glob

TARGET_FILE_BYTES = 128 << 20

_DATA_DIR = "_data"
_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


class VersionedOutput:
    """A versioned folder of files, such as a report or a model bundle."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._data = self.root / _DATA_DIR

    @property
    def version(self) -> int:
        """The latest published version number, or 0 if there is none.

        Versions are contiguous, so an exponential search finds it in O(log n) existence checks.
        """
        upper_bound = 1
        while self._record_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        n_existing = bisect_left(
            candidates, True, key=lambda n: not self._record_file(n).exists()
        )
        return upper_bound // 2 + n_existing

    def exists(self) -> bool:
        return self._record_file(1).exists()

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata that the writer stored with the latest version."""
        return self._record()["notes"]

    @property
    def folder(self) -> Location:
        """The folder containing the latest version."""
        return self._data / self._published_record()["folders"][_DEFAULT_PARTITION][-1]

    @contextmanager
    def new_version(self) -> Iterator[Location]:
        """Yield an empty folder and publish it if the block exits without an error."""
        base_manifest = self._record()
        folder = self._new_folder()
        yield folder
        self._publish(
            base_manifest, folders={_DEFAULT_PARTITION: [folder.name]}, notes={}
        )

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest version, for a retention policy to expire."""
        referenced = {
            folder
            for folders in self._record()["folders"].values()
            for folder in folders
        }
        partition_parents = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        names = [
            name for name in self._data.children() if name not in partition_parents
        ]
        for name in sorted(partition_parents):
            names += _list_partition_folders(self._data / name).values()
        return [f"{self._data}/{name}" for name in names if name not in referenced]

    def _new_folder(self, suffix: str = "") -> Location:
        return self._data / f"{uuid.uuid4().hex}{suffix}"

    def _record_file(self, version: int) -> Location:
        return self.root / f"{_VERSIONS_DIR}/{version:08d}.json"

    def _record(self) -> dict[str, Any]:
        version = self.version
        if not version:
            return {"version": 0, "folders": {}, "notes": {}}
        return self._record_file(version).read_json()

    def _published_record(self) -> dict[str, Any]:
        manifest = self._record()
        if not manifest["version"]:
            raise MissingInputError(f"Nothing has been published at {self.root}")
        return manifest

    def _publish(self, base_manifest: dict[str, Any], **fields: Any) -> None:
        version = base_manifest["version"] + 1
        self._record_file(version).write_json({"version": version, **fields})


class Table(VersionedOutput):
    """A versioned table of Parquet or JSON files.

    ``partition`` assigns each row a short, non-null partition label, such as its month. Reads can
    prune partitions by label, and a merge rewrites only the partitions that its rows belong to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path)
        self.partition = partition
        self.file_format = file_format

    def holds_rows(self) -> bool:
        """Return whether a table, rather than another kind of output, is published at this path."""
        return "schema" in self._record()

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        manifest = self._published_record()
        return self._read(manifest, _get_folders_for_labels(manifest, labels))

    def stamps(self) -> dict[str, str]:
        """Return a version token per partition that changes on every write to that partition."""
        return {label: names[-1] for label, names in self._record()["folders"].items()}

    def current_folders(self, labels: Iterable[str] | None = None) -> list[str]:
        """List the current data folders, which together contain each row exactly once."""
        return [
            f"{self._data}/{name}"
            for name in _get_folders_for_labels(self._published_record(), labels)
        ]

    def location(self, labels: Iterable[str] | None = None) -> str:
        """Return ``current_folders`` as a single glob that any Hadoop reader accepts as a path."""
        names = _get_folders_for_labels(self._published_record(), labels)
        return f"{self._data.pattern}/{{{','.join(names)}}}"

    def file_counts(self) -> dict[str, int]:
        """Return the number of current data files in each partition."""
        return {
            label: sum((self._data / name).data_files()[0] for name in names)
            for label, names in self._published_record()["folders"].items()
        }

    def labels_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition labels of ``rows``."""
        if self.partition is None:
            return [_DEFAULT_PARTITION]
        return [label for (label,) in rows.select(self.partition).distinct().collect()]

    def replace(
        self, rows: DataFrame, *, rebalance: bool = False, **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result.

        ``rebalance`` first shuffles the rows by partition into tasks of bounded size.
        """
        self._commit(self._record(), {}, rows, notes, rebalance=rebalance)
        return self.read()

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` without modifying existing files."""
        manifest = self._record()
        self._commit(manifest, manifest["folders"], rows, manifest["notes"] | notes)

    def replace_partitions(
        self, labels: list[str], rows: DataFrame, **notes: Any
    ) -> None:
        """Overwrite the partitions in ``labels`` with ``rows`` and retain all others."""
        manifest = self._record()
        retained_folders = {
            label: names
            for label, names in manifest["folders"].items()
            if label not in labels
        }
        self._commit(
            manifest, retained_folders, rows, manifest["notes"] | notes, rebalance=True
        )

    def revise(
        self,
        rows: DataFrame,
        find_changed_partitions: Callable[[DataFrame], set[str]],
        **notes: Any,
    ) -> None:
        """Write ``rows``, then replace only the partitions returned by ``find_changed_partitions``.

        The callback reads the written data, so ``rows`` are computed and written only once. Data
        for other partitions stays unpublished and is listed by ``superseded_folders``.
        """
        manifest = self._record()
        self._require_stored_schema(manifest, manifest["folders"], rows)
        layout = {"format": self.file_format, "schema": rows.schema.jsonValue()}
        staged_folders = self._write(rows, self._new_folder(), rebalance=False)
        labels = find_changed_partitions(
            self._read(layout, list(staged_folders.values()))
        )
        folders = {
            label: names
            for label, names in manifest["folders"].items()
            if label not in labels
        }
        folders |= {
            label: [name] for label, name in staged_folders.items() if label in labels
        }
        self._publish(
            manifest, folders=folders, notes=manifest["notes"] | notes, **layout
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Upsert ``updates_df``, using ``combine`` to reduce existing and new rows to one per key.

        ``combine`` must accept its own output. ``updates_df`` is read twice, first to find the
        affected partitions.
        """
        labels = self.labels_of(updates_df)
        if self.exists():
            updates_df = (
                self.read(labels).select(*updates_df.columns).unionByName(updates_df)
            )
        self.replace_partitions(labels, combine(updates_df), **notes)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each partition's small files into files of about ``target_bytes``.

        Folders of large files and the output of a previous compaction are skipped, so the cost
        scales with the data appended since then. Row content is unchanged.
        """
        manifest = self._published_record()
        suffix = f"-compacted-{target_bytes}"
        if self.partition is None and set(manifest["folders"]) - {_DEFAULT_PARTITION}:
            raise ValueError(f"Compacting {self.root} needs its partition column")
        retained_folders = dict(manifest["folders"])
        folders_to_compact = []
        target_counts = {}
        for label, names in manifest["folders"].items():
            folder_stats = {name: (self._data / name).data_files() for name in names}
            candidates = [
                name
                for name, (n, size) in folder_stats.items()
                if 2 * size < n * target_bytes
            ]
            n_files, n_bytes = (
                sum(folder_stats[name][i] for name in candidates) for i in (0, 1)
            )
            n_target_files = max(round(n_bytes / target_bytes), 1)
            if n_files > n_target_files and (
                len(candidates) > 1 or suffix not in candidates[0]
            ):
                retained_folders[label] = [
                    name for name in names if name not in candidates
                ]
                folders_to_compact, target_counts[label] = (
                    folders_to_compact + candidates,
                    n_target_files,
                )
        if not folders_to_compact:
            return
        rows = self._read(manifest, folders_to_compact)
        # Use one task per output file.
        label = F.lit(_DEFAULT_PARTITION) if self.partition is None else self.partition
        label_index = (
            F.array_position(F.lit(list(target_counts)), label).cast("int") - 1
        )
        *task_offsets, n_tasks = accumulate(target_counts.values(), initial=0)
        row_hash = F.hash(*map(quoted, rows.columns))
        task_id = F.lit(task_offsets)[label_index] + F.pmod(
            row_hash, F.lit(list(target_counts.values()))[label_index]
        )
        self._commit(
            manifest,
            retained_folders,
            rows.repartitionById(n_tasks, task_id),
            manifest["notes"],
            suffix,
        )

    def _read(self, manifest: dict[str, Any], folders: list[str]) -> DataFrame:
        data_dir = str(self._data)
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.load(
            [escape_glob(f"{data_dir}/{name}") for name in folders], manifest["format"]
        )

    def _commit(
        self,
        base_manifest: dict[str, Any],
        retained_folders: dict[str, list[str]],
        rows: DataFrame,
        notes: dict[str, Any],
        suffix: str = "",
        rebalance: bool = False,
    ) -> None:
        self._require_stored_schema(base_manifest, retained_folders, rows)
        folders = dict(retained_folders)
        for label, folder in self._write(
            rows, self._new_folder(suffix), rebalance
        ).items():
            folders[label] = [*retained_folders.get(label, []), folder]
        self._publish(
            base_manifest,
            folders=folders,
            notes=notes,
            format=self.file_format,
            schema=rows.schema.jsonValue(),
        )

    def _require_stored_schema(
        self,
        manifest: dict[str, Any],
        retained_folders: dict[str, list[str]],
        rows: DataFrame,
    ) -> None:
        if retained_folders:
            stored_schema = StructType.fromJson(manifest["schema"])
            new_schema = rows.schema
            if stored_schema.simpleString() != new_schema.simpleString():
                raise ValueError(
                    f"{self.root} holds {stored_schema.simpleString()}, not {new_schema.simpleString()}"
                )

    def _write(
        self, rows: DataFrame, folder: Location, rebalance: bool
    ) -> dict[str, str]:
        if self.partition is None:
            rows.write.format(self.file_format).save(str(folder))
            return {_DEFAULT_PARTITION: folder.name}
        output_df = rows.withColumn(_PARTITION_COLUMN, self.partition)
        if rebalance:
            # Coalesce small partitions into few files and split large ones across many tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        _enable_concurrent_writers(rows.sparkSession)
        output_df.write.partitionBy(_PARTITION_COLUMN).format(self.file_format).save(
            str(folder)
        )
        return _list_partition_folders(folder)


def requires_sort_on_write(spark: SparkSession, n_partitions: int) -> bool:
    """Return whether a task writing to this many partitions must sort its rows first."""
    return n_partitions >= int(
        spark.conf.get(_MAX_OPEN_FILES_SETTING, str(_MAX_OPEN_FILES))
    )


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent per-partition file writers, unless the session already sets the limit.

    By default a task first sorts all its rows by partition in memory, even for a single partition.
    The setting is not restored, because a write in another thread may have been planned with it.
    """
    if spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)


def _list_partition_folders(folder: Location) -> dict[str, str]:
    prefix = f"{_PARTITION_COLUMN}="
    parent = folder.name
    names = [name for name in folder.children() if name.startswith(prefix)]
    return {name.removeprefix(prefix): f"{parent}/{name}" for name in names}


def _get_folders_for_labels(
    manifest: dict[str, Any], labels: Iterable[str] | None
) -> list[str]:
    folders_by_label = manifest["folders"]
    selected_labels = folders_by_label if labels is None else labels
    return [
        name for label in selected_labels for name in folders_by_label.get(label, [])
    ]
