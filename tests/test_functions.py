"""Test column expressions against hand-calculated expected values."""

import math
from datetime import UTC, date, datetime

import pytest
import regex
from pyspark.sql import functions as F

from dealdesk.functions import pricing
from dealdesk.functions.literals import double_sql, text_sql
from dealdesk.functions.parsing import parse_number, parse_timestamp, parse_whole_number
from dealdesk.functions.probability import argmax_class
from dealdesk.functions.text import WHITE_SPACE, has_content, strip
from dealdesk.functions.times import from_micros, to_micros, utc_date
from dealdesk.operators.sizing import create_local_dataframe


def evaluate(spark, column_fn, data_type, cases):
    """Apply ``column_fn`` to each key of ``cases`` and return a dict mapping inputs to results."""
    input_rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    df = create_local_dataframe(
        spark,
        input_rows,
        ", ".join(f"c{index} {data_type}" for index in range(len(input_rows[0]))),
    )
    return dict(
        zip(
            cases,
            [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()],
        )
    )


def test_whitespace_matches_unicode_property():
    assert set(WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    cases = {
        None: None,
        "": "",
        WHITE_SPACE: "",
        "a b": "a b",
        "\xa0é\t x\r\n": "é\t x",
        "~a ": "~a",
        "\x1fa": "\x1fa",
    }
    assert evaluate(spark, strip, "string", cases) == cases
    has_content_cases = {
        text: None if stripped is None else bool(stripped)
        for text, stripped in cases.items()
    }
    assert (
        evaluate(spark, has_content, "string", has_content_cases) == has_content_cases
    )


def test_numbers_are_parsed_strictly(spark):
    cases = {"5.": 5.0, ".5": 0.5, "-1.2E2": -120.0, "+0": 0.0}
    cases |= dict.fromkeys(
        ["$9", "12,50", "7d", "0x1F", "inf", "NaN", "1e999", ".", "", "1\n", "１", None]
    )
    assert evaluate(spark, parse_number, "string", cases) == cases


def test_parse_whole_number_rejects_fractions_and_overflow(spark):
    cases = {
        "41.0": 41,
        "4e1": 40,
        "-2147483648": -(2**31),
        "2.5": None,
        "2147483648": None,
        "1e999": None,
    }
    assert evaluate(spark, parse_whole_number, "string", cases) == cases


def test_timestamps_are_parsed_strictly_without_time_zone(spark):
    cases = {
        "2/29/2024": datetime(2024, 2, 29),
        "3/14/2021 2:30": datetime(2021, 3, 14, 2, 30),
        "0001-01-01 23:59:59": datetime(1, 1, 1, 23, 59, 59),
    }
    cases |= dict.fromkeys(
        [
            "2/29/2023",
            "2021-3-4",
            "1/1/2021 24:00",
            "1/1/21",
            "0000-01-01",
            "2021-01-01T07:00",
        ]
    )
    assert evaluate(spark, parse_timestamp, "string", cases) == cases


def test_time_conversions_ignore_session_time_zone(spark):
    timestamp_cases = {
        ts: ts
        for ts in (
            datetime(2021, 3, 14, 2, 30),
            datetime(9999, 12, 31, 1, 2, 3, 456_789),
        )
    }
    assert (
        evaluate(
            spark,
            lambda ts: from_micros(to_micros(ts)),
            "timestamp_ntz",
            timestamp_cases,
        )
        == timestamp_cases
    )
    date_cases = {datetime(2025, 1, 2, 0, 30, tzinfo=UTC): date(2025, 1, 2)}
    assert evaluate(spark, utc_date, "timestamp", date_cases) == date_cases


def test_discount_features(spark):
    def build_features(msrp, price):
        discount = pricing.discount_pct(msrp, price)
        return F.array(
            discount,
            pricing.discount_outlier_flag(discount),
            pricing.clip_discount(discount),
        )

    cases = {
        (100, 75): [25, 0, 25],
        (100, 50): [50, 0, 50],
        (100, 25): [75, 1, 50],
        (100, 125): [-25, 1, -10],
        (None, 10): [None, 0, None],
        (0, 10): [None, 0, None],
    }
    assert evaluate(spark, build_features, "double", cases) == cases


def test_rounded_discount_rounds_half_to_even_and_is_never_null(spark):
    cases = {
        (3, 2): 33.33,
        (800, 799): 0.12,
        (800, 797): 0.38,
        (0, 10): 0,
        (None, 1): 0,
        (math.inf, 1): 0,
    }
    assert evaluate(spark, pricing.discount_pct_rounded, "double", cases) == cases


def test_status_classes(spark):
    cases = {
        "Shipped": 2,
        "RESOLVED\xa0": 2,
        "on-hold": 1,
        " In Progress": 1,
        "Cancelled": 0,
        "disputed": 0,
    }
    cases |= dict.fromkeys(["In Process", "Canceled", "On  Hold", "Shipped-", "", None])
    assert evaluate(spark, pricing.status_class, "string", cases) == cases


def test_expected_profit_weights_pending_deals_at_40_percent(spark):
    def compute_margin(p_won, p_pending, deal_size):
        return pricing.profit_margin(
            pricing.expected_profit(p_won, p_pending, deal_size), deal_size
        )

    cases = {(0.5, 0.25, 1000): pytest.approx(60), (0.5, 0.25, 0): None}
    assert evaluate(spark, compute_margin, "double", cases) == cases


def test_argmax_breaks_ties_by_lowest_class(spark):
    cases = {(0.2, 0.3, 0.5): 2, (0.4, 0.2, 0.4): 0, (0.2, 0.4, 0.4): 1}
    assert (
        evaluate(spark, lambda *_: argmax_class(["c0", "c1", "c2"]), "double", cases)
        == cases
    )


def test_sql_literals_round_trip(spark):
    texts = ["", "it's", "\\'", "${env:HOME}", "é😀\n"]
    numbers = [0.1 + 0.2, -5e-324, -math.inf, 1e308, None]
    row = (
        spark.range(1)
        .selectExpr(*map(text_sql, texts), *map(double_sql, numbers))
        .first()
    )
    assert list(row) == texts + numbers
