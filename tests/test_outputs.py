"""Test output tables and job behaviour under crashes, reruns and out-of-order input."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.plans.features import publish_deals_csv
from dealdesk.plans.ingestion import refresh_gazetteer, upsert_order_lines
from dealdesk.plans.pricing import export_to_recommendation, recommend_discounts
from dealdesk.session import materialize, get_shared_dir
from dealdesk.sources import files
from dealdesk.sources.outputs import Outputs, bucket_by
from tests import made_up
from tests.helpers import SimulatedCrash, stopping_before


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.replace(table.read().filter("id > 0"))) == [1, 2]
    assert table.superseded() == [f"{tmp_path}/numbers/v000001"]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    def union_distinct(existing_df, updates_df):
        return existing_df.union(updates_df).distinct()

    table = Outputs(spark, tmp_path).merged_table("numbers")
    bucket = bucket_by(F.expr("id DIV 10"), buckets=1000)
    table.upsert(spark.range(0, 25), bucket, union_distinct)
    table.upsert(spark.range(22, 30), bucket, union_distinct)
    assert ids(spark.read.parquet(table.latest())) == list(range(20, 30))
    assert ids(table.read()) == list(range(30)) and table.superseded() == []
    table.upsert(spark.range(5, 15), bucket, union_distinct)
    assert (
        ids(table.read()) == list(range(30))
        and table.superseded() == table.complete()[:1]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_source_files_are_upserted_incrementally(spark, tmp_path):
    def write_source_file(name, *order_numbers):
        rows = [
            {
                "ordernumber": order_number,
                "orderlinenumber": 1,
                "exported_at": made_up.START,
            }
            for order_number in order_numbers
        ]
        made_up.write_table(
            tmp_path / "raw_order_lines.parquet" / f"{name}.parquet",
            "raw_order_lines",
            rows,
        )

    def run_upsert():
        current_df = upsert_order_lines(spark, str(tmp_path), tmp_path / "out")
        return (
            sorted(row.ordernumber for row in current_df.collect()),
            null_key_table.read().count(),
        )

    outputs = Outputs(spark, tmp_path / "out")
    table = outputs.merged_table("current_order_lines")
    null_key_table = outputs.appended_table("keyless_order_lines")
    write_source_file("monday [1] 100%", 1, 5_000_000, None, None)
    assert (
        run_upsert() == run_upsert() == ([1, 5_000_000], 2)
        and len(table.complete()) == 1
    )

    write_source_file("tuesday", 2)
    assert run_upsert() == ([1, 2, 5_000_000], 2)
    assert sorted(
        row.ordernumber for row in spark.read.parquet(table.latest()).collect()
    ) == [1, 2]

    write_source_file("wednesday", 3, None)
    with stopping_before("current_order_lines"), pytest.raises(SimulatedCrash):
        run_upsert()
    write_source_file("thursday", 4, None)
    assert run_upsert() == ([1, 2, 3, 4, 5_000_000], 4)

    write_source_file("thursday", 4, None, 6)
    assert run_upsert() == ([1, 2, 3, 4, 6, 5_000_000], 4)


def test_upsert_filesystem_calls_stay_constant_as_history_grows(spark, tmp_path):
    table = Outputs(spark, tmp_path).merged_table("numbers")
    call_counts = []
    for batch_id in range(5):
        with mock.patch.object(files, "_open", wraps=files._open) as open_spy:
            table.upsert(
                spark.range(batch_id, batch_id + 1),
                bucket_by(F.col("id"), 1000),
                DataFrame.union,
                f"t{batch_id}",
            )
        call_counts.append(open_spy.call_count)
    assert call_counts[1] == call_counts[4] and ids(table.read()) == list(range(5))
