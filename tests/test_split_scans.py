"""Check how many times a stratified split scans a table of synthetic deals."""

from unittest import mock

from dealdesk.operators import sampling


def test_two_scan_split_matches_full_radix_select(spark, monkeypatch):
    deals = spark.range(3_000, numPartitions=2).selectExpr(
        "id", "int(id % 3 = 0) AS is_closed"
    )

    def collect_holdout() -> list:
        return sorted(
            sampling.stratified_split(deals, "id", "is_closed")
            .filter("split_name = 'test'")
            .collect()
        )

    monkeypatch.setattr(sampling, "_DIGIT_BITS", 3)
    with mock.patch.object(
        sampling, "_digit_counts", wraps=sampling._digit_counts
    ) as scan_spy:
        holdout_rows = collect_holdout()
    assert scan_spy.call_count == 2 and len(holdout_rows) == 600
    monkeypatch.setattr(sampling, "_MOST_LISTED_LOTS", 0)
    assert holdout_rows == collect_holdout()
