"""Spark session setup, shared temporary storage, and caching and concurrency helpers."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Repeated loads and micro-batches run the same plans, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_conf_override_lock = threading.Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. These settings do not affect query results."""
    builder = SparkSession.builder.appName("parcelhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which must be accessible to all executors."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class TempFolder:
    """A unique temporary directory, under ``within`` or from ``new_temp_path``, that the caller can delete."""

    def __init__(self, spark: SparkSession, prefix: str, within: str | None = None):
        self._spark = spark
        self.path = (
            f"{within}/{prefix}-{uuid.uuid4().hex}"
            if within
            else new_temp_path(spark, prefix)
        )

    def remove(self) -> None:
        """Delete the directory recursively."""
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing Parquet to shared storage. The result survives executor loss and has a known size."""
    path = new_temp_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a Spark setting. With concurrent contexts, the last to exit restores the previous value."""
    with _conf_override_lock:
        ref_count, previous = _conf_overrides.get(
            (spark, setting), (0, spark.conf.get(setting, None))
        )
        _conf_overrides[spark, setting] = ref_count + 1, previous
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_count, previous = _conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _conf_overrides[spark, setting] = ref_count - 1, previous
            elif previous is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, previous)


def _persist_coalesced(rows: DataFrame) -> DataFrame:
    """Persist with partition coalescing enabled, so a small batch does not write one file per shuffle partition.

    Cached plans keep every shuffle partition by default. Spark reads the override at persist time, so it is set only then.
    """
    with switched_on(rows.sparkSession, _COALESCE_CACHED_CONF):
        return rows.persist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context and unpersist on exit, unless it was already cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield _persist_coalesced(rows)
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
