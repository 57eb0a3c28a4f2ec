"""Shared Spark session and data directory fixtures."""

import os
import sys
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playlake.session import create_session
from tests import samples

# The tables are tiny, so runtime is dominated by compilation and the chmod process Hadoop spawns for each file.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("playlake tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scratch_folder(
    monkeypatch: pytest.MonkeyPatch, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Redirect scratch storage to a per-test temporary directory."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(
        "playlake.storage.scratch.shared_root", lambda spark: str(scratch_dir)
    )
    return scratch_dir


@pytest.fixture
def mount(spark: SparkSession) -> Callable[[str], str]:
    """Return a function that mounts a local directory at a ViewFs URI, which only Hadoop can resolve."""

    def mount_viewfs(local_dir: str) -> str:
        name = f"store{uuid.uuid4().hex}"
        spark.sparkContext._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{name}.link./data", f"file://{local_dir}"
        )
        return f"viewfs://{name}/data"

    return mount_viewfs


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a dataset with enough listeners to measure model accuracy meaningfully."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))
