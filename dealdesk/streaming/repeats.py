"""Streaming deduplication with no limit on the time between duplicates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealdesk.operators.columns import row_digest


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct row. The state store holds row digests rather than full rows.

    In a stream, Spark shuffles all duplicates of a row to the single task that holds its state. Deduplicating
    within each Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["_digest"]), batch["_digest"]))

    hashed_df = stream_df.withColumn("_digest", row_digest(stream_df))
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
