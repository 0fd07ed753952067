"""Streaming sinks that write all available input to a table and then stop.

Checkpoints are stored under ``checkpoints/`` in the output directory, so the next run, or a restart after a
failure, resumes without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dealdesk.session import cached
from dealdesk.sources.outputs import Outputs, bucket_by

# Late data must not be dropped, so there is no watermark and state must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session for one stream, applying state store defaults to settings not already configured."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _STATE_SETTINGS.items():
        session.conf.set(key, spark.conf.get(key, value))
    return session


def _run_available_now(
    writer: DataStreamWriter, outputs: Outputs, table_name: str
) -> None:
    writer.trigger(availableNow=True).start(
        checkpointLocation=outputs.path(f"checkpoints/{table_name}")
    ).awaitTermination()


def append_stream(stream_df: DataFrame, outputs: Outputs, table_name: str) -> DataFrame:
    """Append the stream's rows to a Parquet table exactly once, and return the full table."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option(
            "path", outputs.path(table_name)
        ),
        outputs,
        table_name,
    )
    return outputs.spark.read.schema(stream_df.schema).parquet(outputs.path(table_name))


def upsert_stream(
    aggregated_df: DataFrame,
    outputs: Outputs,
    table_name: str,
    merge_keys: Sequence[str],
    stored_by: Sequence[str],
    num_buckets: int = 16,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table, and return the full table.

    Rows hold totals rather than deltas, so replaying a batch is idempotent. ``stored_by`` is the subset
    of ``merge_keys`` used for bucketing, which determines the rows that are stored and rewritten together.
    """
    table = outputs.merged_table(table_name)

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(
            updates_df,
            [existing_df[key].eqNullSafe(updates_df[key]) for key in merge_keys],
            "anti",
        ).unionByName(updates_df)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            table.upsert(
                updates_df, bucket_by(F.struct(*stored_by), num_buckets), merge_updates
            )

    _run_available_now(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        outputs,
        table_name,
    )
    return table.read(aggregated_df.schema)
