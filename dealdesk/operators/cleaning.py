"""Clean exported order lines: cast types, geocode locations and normalize phone numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dealdesk.functions.parsing import parse_number, parse_timestamp, parse_whole_number
from dealdesk.functions.text import strip, token_to_null
from dealdesk.operators.columns import (
    columns_of_type,
    drop_columns,
    normalize_headers,
    require_columns,
)
from dealdesk.operators.locations import (
    LOCATION_COLUMNS,
    geocode_join,
    normalize_locations,
)
from dealdesk.operators.phones import PhoneRules, normalize_phones
from dealdesk.operators.profiling import mode_with_count, pad_column_counts
from dealdesk.operators.sizing import split_codegen

# Address, contact name and deal size columns are not used downstream.
DROPPED_COLUMNS = (
    "addressline1",
    "addressline2",
    "postalcode",
    "contactfirstname",
    "contactlastname",
    "dealsize",
)
TRIMMED_COLUMNS = ("status", "productline", "productcode")

PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "quantityordered": parse_whole_number,
    "priceeach": parse_number,
    "msrp": parse_number,
    "salesamount": parse_number,
    "orderdate": parse_timestamp,
}
_ID_TYPES = {
    "ordernumber": "bigint",
    "orderlinenumber": "int",
    "qtr_id": "int",
    "month_id": "int",
    "year_id": "int",
}

# The territory NA is North America, not a missing value.
NORTH_AMERICA = "NA"
NORTH_AMERICAN_COUNTRIES = ("USA", "Canada")


@dataclass(frozen=True)
class Lookups:
    """Reference data used during cleaning."""

    city_fixes: DataFrame
    gazetteer: DataFrame
    phone_rules: PhoneRules


def strip_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to string and trim them, skipping any that do not exist."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: strip(F.col(name).cast("string"))
            for name in columns
            if name in existing_columns
        }
    )


def apply_null_tokens(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace missing-value tokens with null in the given columns (default: all string columns)."""
    columns = columns_of_type(df, StringType) if columns is None else columns
    return df.withColumns(
        {
            name: token_to_null(
                F.col(name), keep=[NORTH_AMERICA] if name == "territory" else []
            )
            for name in columns
        }
    )


def coerce_fields(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]] = PARSERS
) -> DataFrame:
    """Parse numeric and date strings into typed columns; unparseable values become null."""
    return strip_text(df, parsers).withColumns(
        {name: parse(F.col(name)) for name, parse in parsers.items()}
    )


def coerce_ids(df: DataFrame) -> DataFrame:
    """Parse order and calendar ID columns as integers, skipping any that do not exist."""
    parsers = {
        name: partial(parse_whole_number, to=_ID_TYPES[name])
        for name in df.columns
        if name in _ID_TYPES
    }
    return split_codegen(coerce_fields(df, parsers))


def profile_coercion_failures(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]] = PARSERS
) -> DataFrame:
    """Count missing, parsed and unparseable values per column, and report the most frequent unparseable value."""
    outcome_exprs = []
    for name, parse in parsers.items():
        raw_value = F.col(name)
        # Map missing values to null and parsed values to '', so only unparseable values get their own groups.
        outcome = F.when(parse(raw_value).isNotNull(), "").otherwise(
            token_to_null(raw_value)
        )
        outcome_exprs.append(outcome.alias(name))
    outcomes = (
        strip_text(df, parsers)
        .select(*outcome_exprs)
        .unpivot([], list(parsers), "column_name", "outcome")
    )
    counts = pad_column_counts(
        outcomes.groupBy("column_name", "outcome").count(), list(parsers)
    )
    outcome, count = F.col("outcome"), F.col("count")
    top_bad, top_bad_count = mode_with_count("outcome", where=outcome != "")
    return counts.groupBy("column_name").agg(
        F.sum(F.when(outcome.isNull(), count).otherwise(0)).alias("n_missing"),
        F.sum(F.when(outcome == "", count).otherwise(0)).alias("n_parsed"),
        F.sum(F.when(outcome != "", count).otherwise(0)).alias("n_bad"),
        top_bad.alias("top_bad"),
        top_bad_count.alias("top_bad_count"),
    )


def fill_territory(df: DataFrame) -> DataFrame:
    """Fill null territories with NA (North America) for order lines from the USA and Canada."""
    inferred_territory = F.when(
        F.col("country").isin(*NORTH_AMERICAN_COUNTRIES), NORTH_AMERICA
    )
    return df.withColumn("territory", F.coalesce("territory", inferred_territory))


def clean_lines(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Apply row-level cleaning to batch or streaming order lines. Extra columns are retained."""
    lines = normalize_headers(raw_df)
    require_columns(
        lines,
        [*PARSERS, *TRIMMED_COLUMNS, "phone", "city", "country", "territory"],
        "The export",
    )
    lines = coerce_fields(drop_columns(lines, DROPPED_COLUMNS).drop("exported_at"))
    lines = strip_text(lines, TRIMMED_COLUMNS)
    lines = apply_null_tokens(
        lines,
        [
            name
            for name in columns_of_type(lines, StringType)
            if name not in LOCATION_COLUMNS
        ],
    )
    lines = geocode_join(
        normalize_locations(split_codegen(lines), lookups.city_fixes), lookups.gazetteer
    )
    lines = normalize_phones(split_codegen(lines), lookups.phone_rules).withColumn(
        "phone", F.col("phone_e164")
    )
    return fill_territory(lines).drop("is_known", "phone_e164", "phone_verdict")


def clean_sales(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Clean and deduplicate exported order lines. Deduplication is the only shuffle."""
    return clean_lines(raw_df, lookups).distinct()
