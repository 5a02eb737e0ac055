from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from delaylab.session import build_session, create_local_dataframe
from delaylab.sources.outputs import VersionedOutput
from tests.comparing import connect_duckdb
from tests.samples import Stopped


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def database(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def table(spark) -> Callable:
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable partition coalescing and auto-broadcast joins so small tables are planned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_plans(monkeypatch, capsys, configure) -> Callable[[], str]:
    """Provide a function that returns the query plans of all writes and explains since its last call."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def wrap_with_explain(write: Callable) -> Callable:
        def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            writer._df.explain("formatted")
            write(writer, *args, **kwargs)

        return explain_and_write

    for name in ("save", "parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_with_explain(getattr(DataFrameWriter, name))
        )
    return lambda: capsys.readouterr().out


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[[str], None]:
    """Fail a job once, after it writes the named output's files but before it publishes them."""

    def inject_failure(output_name: str) -> None:
        original_publish = VersionedOutput._publish
        pending_failures = [output_name]

        def failing_publish(output: VersionedOutput, *args, **kwargs) -> None:
            if output.root.name in pending_failures:
                raise Stopped(pending_failures.pop())
            original_publish(output, *args, **kwargs)

        monkeypatch.setattr(VersionedOutput, "_publish", failing_publish)

    return inject_failure
