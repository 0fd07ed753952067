"""Versioned output tables.

Each write goes to a new version directory, such as ``<output_dir>/<table>/v000001``, and becomes visible
only once it is committed with a marker file. Readers therefore never see partial output from an interrupted
job, and a table can be rebuilt from its own earlier version. Nothing is ever deleted: ``superseded``
lists the directories that a retention policy may remove.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealdesk.operators.sizing import create_local_dataframe
from dealdesk.session import run_concurrently, new_scratch_path
from dealdesk.sources import files
from dealdesk.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"
_MANIFEST = "_buckets.json"
_VERSION_NAME = re.compile(r"v(\d+)(?:-.+)?")


def bucket_by(bucket_key: Column, buckets: int) -> Column:
    """Compute a row's :class:`UpsertTable` bucket. Rows with the same ``bucket_key`` are stored and rewritten together.

    The bucket key must be derived from the row's key, and should be a value shared by the changes in
    one load, such as their month.
    """
    return F.pmod(F.hash(bucket_key), F.lit(buckets)).alias("bucket")


class VersionedDirectory:
    """The version directories of one table or model. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _numbered(self) -> list[tuple[int, str]]:
        matches = map(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.path))
        return sorted(
            (int(match[1]), f"{self.path}/{match[0]}") for match in matches if match
        )

    def _newest_first(self, suffix: str = "") -> Iterator[str]:
        """Yield committed version paths ending in ``suffix``, newest first. Commit markers are checked lazily."""
        version_dirs = (
            version_dir
            for _, version_dir in reversed(self._numbered())
            if version_dir.endswith(suffix)
        )
        return (
            version_dir
            for version_dir in version_dirs
            if files.exists(self.spark, f"{version_dir}/{_COMPLETE}")
        )

    def complete(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._newest_first())

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        if (version_dir := next(self._newest_first(), None)) is None:
            raise FileNotFoundError(f"Nothing complete has been written to {self.path}")
        return version_dir

    def find(self, tag: str) -> str | None:
        """Return the path of the latest committed version with this tag, or None."""
        return next(self._newest_first(f"-{tag}"), None) if tag else None

    def publish(self, write_fn: Callable[[str], None], tag: str = "") -> str:
        """Write the next version with ``write_fn``, then commit it. ``tag`` is appended to the directory name."""
        next_version = 1 + max((version for version, _ in self._numbered()), default=0)
        version_dir = f"{self.path}/v{next_version:06d}" + (f"-{tag}" if tag else "")
        write_fn(version_dir)
        files.touch(self.spark, f"{version_dir}/{_COMPLETE}")
        log.info("Wrote %s", version_dir)
        return version_dir

    def _read_parquet(
        self, paths: Sequence[str], schema: StructType | None
    ) -> DataFrame:
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"{self.path} holds no such rows")
            return create_local_dataframe(self.spark, [], schema.toDDL())
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)


class OverwriteTable(VersionedDirectory):
    """A Parquet table that is fully replaced on each write."""

    def _write(self, df: DataFrame, version_dir: str) -> None:
        df.write.parquet(version_dir)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version."""
        return self._read_parquet([self.latest()], schema)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and read back the new version."""
        self.publish(lambda version_dir: self._write(df, version_dir), tag)
        return self.read(df.schema)

    def is_current(self, tag: str) -> bool:
        """Return whether the latest version was built from the input identified by ``tag``."""
        return next(self._newest_first(), "").endswith(f"-{tag}")

    def build_once(self, tag: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table if it is up to date; otherwise rebuild it."""
        return self.read() if self.is_current(tag) else self.replace(build_fn(), tag)

    def superseded(self) -> list[str]:
        """Return the paths of committed versions that are no longer visible to readers."""
        return self.complete()[:-1]


class CsvTable(OverwriteTable):
    """A table of CSV files with headers that is fully replaced on each write."""

    def _write(self, df: DataFrame, version_dir: str) -> None:
        write_csv(df, version_dir)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version. All columns are strings unless a schema is given."""
        return read_csv(self.spark, self.latest(), schema)


class AppendTable(VersionedDirectory):
    """A Parquet table with atomic appends.

    ``section`` is an optional partition column; its partitions can be read individually.
    """

    def __init__(self, spark: SparkSession, path: str, section: str | None = None):
        super().__init__(spark, path)
        self.section = section

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append the rows, unless a write with this ``tag`` has already been committed."""
        if not self.find(tag):
            self.publish(
                lambda version_dir: df.write.parquet(
                    version_dir, partitionBy=self.section
                ),
                tag,
            )

    def read(
        self, partition_values: Sequence[str] = (), schema: StructType | None = None
    ) -> DataFrame:
        """Read all committed versions. A partitioned table requires the ``partition_values`` to read."""
        paths = self.complete()
        if self.section:
            partition_paths = [
                f"{path}/{self.section}={value}"
                for path in paths
                for value in partition_values
            ]
            paths = [path for path in partition_paths if files.exists(self.spark, path)]
        return self._read_parquet(paths, schema)


class UpsertTable(VersionedDirectory):
    """A Parquet table maintained by upserts that rewrite only the affected buckets.

    Each version has a manifest mapping every live bucket to its version, so only the latest manifest is read.
    """

    def _manifest(self) -> dict[str, str]:
        latest_dir = next(self._newest_first(), None)
        return (
            files.read_json(self.spark, f"{latest_dir}/{_MANIFEST}")
            if latest_dir
            else {}
        )

    def _read_buckets(
        self, manifest: Mapping[str, str], schema: StructType | None
    ) -> DataFrame:
        return self._read_parquet(
            [f"{self.path}/{version}/{bucket}" for bucket, version in manifest.items()],
            schema,
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot."""
        return self._read_buckets(self._manifest(), schema)

    def upsert(
        self,
        updates_df: DataFrame,
        bucket: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str = "",
    ) -> None:
        """Rewrite affected buckets with ``merge_fn(existing_df, updates_df)``, unless ``tag`` is already committed.

        ``bucket`` comes from :func:`bucket_by` and must not change over the lifetime of the table.
        """
        if self.find(tag):
            return
        affected_buckets = {
            f"bucket={row.bucket}"
            for row in updates_df.select(bucket).distinct().collect()
        }
        if not affected_buckets:
            return
        manifest = self._manifest()
        existing_df = self._read_buckets(
            {name: manifest[name] for name in affected_buckets & manifest.keys()},
            updates_df.schema,
        )
        # Rebalancing keeps the file count per bucket low while splitting large buckets across tasks.
        merged_df = (
            merge_fn(existing_df, updates_df)
            .select("*", bucket)
            .hint("rebalance", "bucket")
        )

        def write_version(version_dir: str) -> None:
            merged_df.write.partitionBy("bucket").parquet(version_dir)
            written_buckets = affected_buckets.intersection(
                files.list_names(self.spark, version_dir)
            )
            unchanged_entries = {
                name: version
                for name, version in manifest.items()
                if name not in affected_buckets
            }
            files.write_json(
                self.spark,
                f"{version_dir}/{_MANIFEST}",
                unchanged_entries
                | dict.fromkeys(written_buckets, basename(version_dir)),
            )

        self.publish(write_version, tag)

    def superseded(self) -> list[str]:
        """Return the paths of older committed versions that the latest manifest no longer references."""
        referenced_versions = set(self._manifest().values())
        return [
            version_dir
            for version_dir in self.complete()[:-1]
            if basename(version_dir) not in referenced_versions
        ]


class Outputs:
    """A job's output directory. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            new_scratch_path(spark)
            if output_dir is None
            else str(output_dir).rstrip("/")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> OverwriteTable:
        """Return a Parquet table that is fully replaced on each write."""
        return OverwriteTable(self.spark, self.path(name))

    def csv_table(self, name: str) -> CsvTable:
        """Return a CSV table that is fully replaced on each write."""
        return CsvTable(self.spark, self.path(name))

    def appended_table(self, name: str, section: str | None = None) -> AppendTable:
        """Return an append-only table, optionally partitioned by ``section``."""
        return AppendTable(self.spark, self.path(name), section)

    def merged_table(self, name: str) -> UpsertTable:
        """Return a table maintained by upserts."""
        return UpsertTable(self.spark, self.path(name))

    def model(self, name: str) -> VersionedDirectory:
        """Return the versioned directory for a model."""
        return VersionedDirectory(self.spark, self.path(f"models/{name}"))

    def report(self, **summaries: DataFrame) -> None:
        """Write each summary to the report table ``reports/<name>``."""
        tables = {
            self.table(f"reports/{name}"): summary_df
            for name, summary_df in summaries.items()
        }
        run_concurrently(
            self.spark,
            *[
                partial(table.publish, summary_df.write.parquet)
                for table, summary_df in tables.items()
            ],
        )
