"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from delaylab.sources.files import Location, ManagedFolder

_lock = threading.RLock()
_application_folders: dict[str, str] = {}
_applications_with_shipped_code: set[str] = set()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="delaylab-"))
    return Location(spark, sc.getCheckpointDir())


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = ManagedFolder(get_shared_folder(spark), "delaylab")
            folder.remove_on_exit()
            _application_folders[app_id] = str(folder)
        return _application_folders[app_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the scope or the application ends."""
    return (
        f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, as required for long-running streams."""
    folder = ManagedFolder(Location(spark, _get_application_folder(spark)), "scope")
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it supports
    column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    return Location(spark, scratch_path(spark, "table")).write_table(rows, compression)


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even if it is not installed on executors."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _applications_with_shipped_code:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, files("delaylab"), "delaylab")
        target = (
            Location(spark, _get_application_folder(spark))
            / f"code-{uuid.uuid4().hex}.zip"
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(target))
        _applications_with_shipped_code.add(app_id)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
