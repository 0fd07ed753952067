"""Test data cleaning on synthetic contacts and order lines."""

import pytest

from dealdesk.operators.cleaning import fill_territory
from dealdesk.operators.columns import with_row_id
from dealdesk.operators.features import with_size_buckets
from dealdesk.operators.sizing import create_local_dataframe
from dealdesk.sources.tables import read_table

PHONE_CASES = [
    ("2125550100", "USA", "NYC", "+12125550100", "valid"),
    ("1-212-555-0100", " USA ", "NYC", "+12125550100", "valid"),
    ("555-0100", "USA", "Boston", "+16175550100", "valid"),
    ("555-0100", "USA", "Nowhere", None, "bad_length"),
    ("617-0100", "USA", "Boston", None, "bad_length"),
    ("01.23.45.67.89", "France", "Paris", "+33123456789", "valid"),
    ("012345678", "France", "Paris", "+33012345678", "valid"),
    ("26.47.0100", "France", "Reims", "+33326470100", "valid"),
    ("020 7946 0100", "UK", "London", "+442079460100", "valid"),
    ("+44 (0)20 7946 0100", "UK", "London", "+4402079460100", "valid"),
    ("0044 20 7946 0100", "UK", "London", "+440442079460100", "valid"),
    ("+358 9 8045 010", None, None, "+35898045010", "valid"),
    ("+55 11 5555 0100", "USA", "NYC", None, "no_code"),
    ("07-98 0100", "Norway", "Stavern", "+473307980100", "valid"),
    ("6555 0100", "Singapore", "Singapore", "+6565550100", "valid"),
    ("035-640100", "Italy", "Bergamo", "+3903535640100", "valid"),
    ("9555 0100", "Australia", "Glen Waverly", "+61395550100", "valid"),
    ("9555 0100", "Australia", "Glen Waverley", "+61395550100", "valid"),
    ("2125550100", "usa", "NYC", None, "no_code"),
    ("+44", "UK", "London", None, "bad_length"),
    (None, "Canada", "Montreal", None, "no_digits"),
]


def test_fills_missing_territory_only_for_north_america(spark):
    rows = [("USA", None), ("Canada", "APAC"), ("Japan", None)]
    filled_df = fill_territory(
        create_local_dataframe(spark, rows, "country string, territory string")
    )
    assert dict(filled_df.collect()) == {"USA": "NA", "Canada": "APAC", "Japan": None}


def test_row_ids_match_only_for_equal_rows(spark):
    rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("a,", "", 0.0),
        ("a", ",", 0.0),
        ("a", None, -0.0),
    ]
    ids = [
        row.id
        for row in with_row_id(
            create_local_dataframe(spark, rows, "a string, b string, c double"), "id"
        ).collect()
    ]
    assert len(set(ids)) == 5 and ids[0] == ids[-1]


@pytest.mark.parametrize(
    ("sizes", "buckets"),
    [
        ([10, 20, 30, 40], ["Small", "Medium", "Large", "Large"]),
        ([5, 5, 5, 9], ["Small", "Small", "Small", "Large"]),
    ],
)
def test_size_buckets(spark, sizes, buckets):
    bucketed_df = with_size_buckets(
        create_local_dataframe(spark, zip(sizes), "deal_size double")
    )
    assert [row.deal_size_buckets for row in bucketed_df.collect()] == buckets
