"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from dealdesk.catalog import jobs
from dealdesk.operators import sizing
from dealdesk.operators.sizing import join_lookup
from dealdesk.sources.tables import read_table
from tests.helpers import physical_plan

JOBS = jobs()


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "design_matrix",
        "discount_curves",
        "jitter_deals",
        "price_line_quotes",
        "recommend_discounts",
        "scenario_sweep",
        "score_deals",
        "stratified_split",
        "stress_test",
    ],
)
def test_row_wise_jobs_avoid_shuffles_python_udfs_and_cross_joins(
    spark, small_dir, name
):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    JOBS["score_deals"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*GreaterThan\(msrp,0.0\)", plan)
    assert not re.search("ReadSchema: .*(status|customername|orderdate)", plan)


def test_large_lookup_join_is_salted_to_reduce_skew(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    fact_df = session.range(0, 64_000, numPartitions=32).selectExpr(
        "nullif(id DIV 63990, 0) AS place"
    )
    lookup_df = session.range(2).selectExpr(
        "nullif(id, 0) AS place", "id + 10 AS height"
    )
    joined_df = join_lookup(fact_df, lookup_df, ["place"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    joined_pdf = joined_df.toPandas()
    assert "Broadcast" not in physical_plan(joined_df)
    assert joined_pdf.height.value_counts().to_dict() == {10: 63_990, 11: 10}
    assert joined_pdf.task.value_counts().max() < len(joined_pdf) / 3
