"""Size-aware helpers for collecting, broadcasting and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealdesk.session import materialize

SMALL_BYTES = 16 << 20
MOST_SALTS = 64

# Minimum compressed input per scan task, and the minimum that justifies a task for compute-heavy work.
_BYTES_PER_SCAN_TASK = 4 << 20
_BYTES_PER_COMPUTE_TASK = 128 << 10
_TEXT_BYTES_PER_TASK = 128 << 20

# Keep enough tasks available for executors added while the scan is running.
_MIN_SKETCH_PARTITIONS = 2_000


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate from file sizes, without running a job. An unknown size gives a very large value."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast or process in a single task."""
    return estimated_bytes(df) <= SMALL_BYTES


def collect_bounded(df: DataFrame, most: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's terms. Raise ``ValueError`` if it has more than ``most`` rows."""
    rows = df.take(most + 1)
    if len(rows) > most:
        raise ValueError(f"Found more than {most} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives it a known size and avoids Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def pin(summary: DataFrame) -> DataFrame:
    """Materialize a summary so that it can be reused without recomputation and has a known size.

    A small result is coalesced to a single partition to avoid downstream shuffles.
    """
    materialized = materialize(summary)
    return materialized.coalesce(1) if is_small(materialized) else materialized


def join_lookup(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table on ``join_keys`` using null-safe equality.

    A small lookup is broadcast. A large one uses a salted shuffle join to distribute hot keys across tasks.
    The salt count is capped so that replication does not grow the lookup beyond the fact table, and adaptive
    query execution handles any remaining skew. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    join_keys = list(join_keys)
    if is_small(lookup):
        lookup = F.broadcast(lookup)
    else:
        max_replicas = (
            MOST_SALTS
            if facts.isStreaming
            else estimated_bytes(facts) // max(estimated_bytes(lookup), 1)
        )
        n_salts = max(1, min(MOST_SALTS, max_replicas))
        facts = facts.withColumn("_salt", F.spark_partition_id() % n_salts)
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        join_keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def attach_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each group's summary columns to its rows. Without grouping keys, add them as literals."""
    if by:
        return join_lookup(df, pin(summary), by)
    row = summary.first()
    return df.withColumns(
        {
            field.name: F.lit(row[field.name] if row else None).cast(field.dataType)
            for field in summary.schema
        }
    )


def repartition_small_input(
    df: DataFrame, unique_key: str | None = None, size: int | None = None
) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A larger input already has enough partitions and is not shuffled. Streaming inputs require ``size``, in bytes.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df) if size is None else size
    n_partitions = min(n_cores, size // _BYTES_PER_COMPUTE_TASK)
    if n_partitions <= 1 or size >= n_cores * _BYTES_PER_SCAN_TASK // 2:
        return df
    return (
        df.repartition(n_partitions, unique_key)
        if unique_key
        else df.repartition(n_partitions)
    )


def repartition_by_size(df: DataFrame, size: int) -> DataFrame:
    """Repartition rows read from non-splittable files based on their total ``size`` in bytes."""
    usable_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _BYTES_PER_COMPUTE_TASK
    )
    n_partitions = max(usable_cores, size // _TEXT_BYTES_PER_TASK)
    return df.repartition(n_partitions) if n_partitions > 1 else df


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count of a large scan based on cluster parallelism, without a shuffle.

    Each partition builds a sketch and a single task merges them all, so the count must not grow with the data.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, _MIN_SKETCH_PARTITIONS)
    )


def split_codegen(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without moving any data.

    Spark fuses a chain of projections into one Java method, and the JVM does not JIT-compile methods over
    8,000 bytes, which then run several times slower. A no-op coalesce breaks the chain.
    """
    return df.coalesce(2**31 - 1)
