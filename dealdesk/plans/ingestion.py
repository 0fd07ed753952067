"""Jobs that ingest upstream data: export files, nightly order lines and geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.operators import deliveries, locations
from dealdesk.operators.sizing import repartition_small_input
from dealdesk.sources import export_files
from dealdesk.sources.arrivals import iter_unprocessed_batches
from dealdesk.sources.csv_files import read_malformed_sales_records
from dealdesk.sources.lookups import read_lookup
from dealdesk.sources.outputs import Outputs, bucket_by
from dealdesk.sources.tables import list_files, read_table, table_path

# Consecutive orders are exported together, so each load touches only a few order number ranges of this size.
_ORDERS_PER_BLOCK = 1_000_000
_ORDER_BUCKETS = 4_096


def ingest_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new branch exports into one table and return all records accepted so far.

    ``export_records`` is partitioned by outcome: accepted records, rejected files and records, and headers
    of valid files. A single write appends to all three, so each file is loaded atomically.
    """
    table = Outputs(spark, output_dir).appended_table(
        "export_records", section="outcome"
    )
    files = read_table(spark, data_dir, "export_files")
    if table.exists():
        loaded_file_ids = table.read(
            ["header", "rejected"], files.select("file_id").schema
        )
        files = files.join(loaded_file_ids.distinct(), "file_id", "anti")
    records = export_files.parse_files(repartition_small_input(files, "file_id"))
    if not files.isEmpty():
        table.append(records)
    return table.read(
        ["accepted"], records.select("file_id", *export_files.EXPORT_COLUMNS).schema
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's header and link duplicate files to their first occurrence."""
    return export_files.audit_files(read_table(spark, data_dir, "export_files"))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate export rows with their delivery counts and times."""
    raw = repartition_small_input(read_table(spark, data_dir, "raw_order_lines"))
    return deliveries.repeated_rows(
        raw, [*deliveries.LINE_KEY, "productcode", "status"]
    )


def upsert_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert the latest version of each order line into ``current_order_lines`` and return the table.

    Only files that are new since the last run are read. They are merged in ``n_loads`` export time ranges, each
    committed separately, so a restart resumes at the first uncommitted range. Rows with an incomplete key are
    quarantined in ``keyless_order_lines``, and CSV records with the wrong field count in ``malformed_order_lines``.
    """
    outputs = Outputs(spark, output_dir)
    source_name = "raw_order_lines"
    raw = read_table(spark, data_dir, source_name)
    target_table = outputs.merged_table("current_order_lines")
    keyless_table = outputs.appended_table("keyless_order_lines")
    bucket = bucket_by(F.expr(f"ordernumber DIV {_ORDERS_PER_BLOCK}"), _ORDER_BUCKETS)
    for batch in iter_unprocessed_batches(
        outputs.table("consumed_order_files"), list_files(spark, data_dir, source_name)
    ):
        batch_df = read_table(spark, data_dir, source_name, batch.paths)
        tag = f"delivery{batch.number}"
        quarantines = {keyless_table: deliveries.keyless_rows(batch_df)}
        if table_path(spark, data_dir, source_name).endswith(".csv"):
            malformed_table = outputs.appended_table("malformed_order_lines")
            quarantines[malformed_table] = read_malformed_sales_records(
                spark, batch.paths
            )
        for quarantine, rows in quarantines.items():
            quarantine.append(
                (
                    rows.exceptAll(quarantine.read(schema=rows.schema))
                    if batch.rewrites
                    else rows
                ),
                tag,
            )
        for load_no, updates in enumerate(
            deliveries.split_by_export_time(
                deliveries.line_versions(batch_df), n_loads
            ),
            1,
        ):
            target_table.upsert(
                updates,
                bucket,
                deliveries.merge_versions,
                tag=f"{tag}-{load_no}of{n_loads}",
            )
    return target_table.read(deliveries.line_versions(raw).schema)


def refresh_gazetteer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge geocoder responses into the stored gazetteer and return all locations."""
    table = Outputs(spark, output_dir).table("gazetteer")
    merged = locations.merge_geocoder_responses(
        read_lookup(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "geocode_replies"),
        earlier=table.read() if table.exists() else None,
    )
    return table.replace(merged).drop("replied_at", "reply_id")
