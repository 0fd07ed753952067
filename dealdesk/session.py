"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, so Spark is faster without whole-stage codegen for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs add no JARs, and generated code compiles faster without a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("dealdesk").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Streams open a state store for each shuffle partition, and the default of 200 is far too many for one machine.
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealdesk-"))
        checkpoint_dir = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/dealdesk/{uuid.uuid4().hex}"


def get_stable_path(spark: SparkSession, cache_key: str) -> str:
    """Return a deterministic path for ``cache_key`` in the shared directory, so later runs can reuse it."""
    return f"{get_shared_dir(spark)}/dealdesk/{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to the shared directory and reading back. The data survives executor loss."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for repeated scans and unpersist it on exit. Lineage is kept to recover from executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Result], at_once: int = 8
) -> list[Result]:
    """Run independent tasks in a thread pool so the cluster is not idle between short Spark jobs."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
