import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from mobility.operators import joins, ordering
from mobility.session import CHECKPOINT_DIR_KEY, build_session
from mobility.sources.warehouse import PartitionedTable
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose time zone dependencies.

    Failed tasks are retried, as they would be on a cluster.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Thousands of small plans gain nothing from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(tmp_path):
    """Provide a function that writes tables to the test's data directory and returns its path."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def warehouse(tmp_path) -> Path:
    return tmp_path / "warehouse"


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Provide a function that lowers size thresholds so small tables use large-table plans."""

    def lower_thresholds(broadcast_bytes: int = 0, group_limit: int = 3) -> None:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
        monkeypatch.setattr(ordering, "GROUP_LIMIT", group_limit)
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
        settings("spark.sql.adaptive.coalescePartitions.enabled", "false")

    return lower_thresholds


@pytest.fixture
def stop_after_writes(monkeypatch):
    """Provide a context manager that fails a job right after its nth partitioned table write."""

    @contextmanager
    def inject_failure(count: int):
        original_write = PartitionedTable._write
        write_counter = itertools.count(1)

        def write_then_fail(*args):
            original_write(*args)
            if next(write_counter) >= count:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(PartitionedTable, "_write", write_then_fail)
            yield

    return inject_failure
