"""Track processed input files for incremental ingestion."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.sources import files
from dealdesk.sources.outputs import OverwriteTable

_CONSUMED = "_CONSUMED"


@dataclass(frozen=True)
class FileBatch:
    """New or modified files found in one run. ``rewrites`` is true if any replaced a previously processed file."""

    number: int
    paths: list[str]
    rewrites: bool


def _recover_pending_batch(manifest: OverwriteTable) -> Iterator[FileBatch]:
    if manifest.exists() and not files.exists(
        manifest.spark, commit_marker := f"{manifest.latest()}/{_CONSUMED}"
    ):
        rows = manifest.read().filter("is_newest").collect()
        yield FileBatch(
            rows[0].delivery,
            sorted(row.path for row in rows),
            any(row.rewrites for row in rows),
        )
        files.touch(manifest.spark, commit_marker)


def iter_unprocessed_batches(
    manifest: OverwriteTable, listing: DataFrame
) -> Iterator[FileBatch]:
    """Yield any uncommitted batch from an interrupted run, then a batch of the new or modified files in ``listing``.

    Each batch is recorded in ``manifest`` before it is yielded, so it has the same number and files after a
    restart. It is committed only when the caller requests the next batch.
    """
    yield from _recover_pending_batch(manifest)
    processed_files = (
        manifest.read()
        if manifest.exists()
        else listing.limit(0).withColumn("delivery", F.lit(0))
    )
    new_files = listing.join(processed_files, listing.columns, "anti")
    if not new_files.isEmpty():
        batch_number = (processed_files.agg(F.max("delivery")).first()[0] or 0) + 1
        new_files = new_files.join(
            processed_files.select("path", F.lit(True).alias("rewrites")).distinct(),
            "path",
            "left",
        )
        entries = processed_files.unionByName(
            new_files.withColumn("delivery", F.lit(batch_number)),
            allowMissingColumns=True,
        )
        manifest.replace(
            entries.withColumn("is_newest", F.col("delivery") == batch_number)
        )
        yield from _recover_pending_batch(manifest)
