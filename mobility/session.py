"""Spark session helpers and the shared directory for intermediate job results."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Trips expand to about 15 times their Parquet size during a sort.
SORTED_SPLIT_BYTES = 16 * 2**20

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each task handles only a few months, so it can use concurrent writers and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming and iterative jobs reuse more plans than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression takes longer than a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on its settings."""
    builder = SparkSession.builder.appName("mobility")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged."""
    derived = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - derived.conf.getAll.items():
        # Spark rejects changes to static, application-wide settings.
        with suppress(AnalysisException):
            derived.conf.set(key, value)
    return derived


def derive_sorting_session(spark: SparkSession) -> SparkSession:
    """Return a session for scans that feed a partitioned write without a shuffle.

    Each task of such a write sorts its entire input. This session caps input splits at
    ``SORTED_SPLIT_BYTES``, so more data produces more tasks instead of larger ones. Parquet row
    groups are never split.
    """
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") <= SORTED_SPLIT_BYTES:
        return spark
    return derive_session(spark, {MAX_PARTITION_BYTES_KEY: str(SORTED_SPLIT_BYTES)})


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible to all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a new
    temporary directory when it is not.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
            )
        folder = _get_temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_observe(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect ``aggregates`` as observed metrics, without an extra job."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="mobility-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
