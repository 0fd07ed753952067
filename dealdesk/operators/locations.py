"""Location normalization and geocoding.

Coordinates come from a gazetteer, a lookup table with one row per location. Unmatched locations are listed
for a geocoding service and its responses are merged back, so no job blocks on network calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.numeric import nan_to_null
from dealdesk.functions.text import strip, token_to_null
from dealdesk.operators.sizing import attach_summary, join_lookup, pin

LOCATION_COLUMNS = ("city", "state", "country")
COORDINATE_COLUMNS = ("latitude", "longitude")


def correct_city_names(df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Replace each ``misspelt`` city with its ``corrected`` name. Corrections are not chained."""
    lookup_df = corrections_df.select(
        F.col("misspelt").alias("city"), F.col("corrected").alias("_corrected")
    )
    return (
        join_lookup(df, lookup_df, ["city"])
        .withColumn("city", F.coalesce("_corrected", "city"))
        .drop("_corrected")
    )


def normalize_locations(df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Trim location columns, convert missing-value tokens to null and correct city names. ``state`` is optional."""
    if "state" not in df.columns:
        df = df.withColumn("state", F.lit(None).cast("string"))
    trimmed_df = df.withColumns({name: strip(F.col(name)) for name in LOCATION_COLUMNS})
    return correct_city_names(
        trimmed_df.withColumns(
            {name: token_to_null(F.col(name)) for name in LOCATION_COLUMNS}
        ),
        corrections_df,
    )


def geocode_join(df: DataFrame, gazetteer_df: DataFrame) -> DataFrame:
    """Add ``is_known``, ``latitude`` and ``longitude`` from the gazetteer, keeping unmatched rows."""
    lookup_df = gazetteer_df.select(
        *LOCATION_COLUMNS,
        F.lit(True).alias("is_known"),
        *[nan_to_null(F.col(name)).alias(name) for name in COORDINATE_COLUMNS],
    )
    return join_lookup(df, lookup_df, LOCATION_COLUMNS).withColumn(
        "is_known", F.col("is_known").isNotNull()
    )


def find_unmatched_locations(
    df: DataFrame, gazetteer_df: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return locations that have a city and country but no gazetteer match, with their geocoder query text.

    ``n_lines`` is the row count per location; ``extra_aggs`` are additional aggregates over those rows.
    """
    unmatched_df = join_lookup(
        df.dropna(subset=["city", "country"]),
        gazetteer_df.select(*LOCATION_COLUMNS),
        LOCATION_COLUMNS,
        "anti",
    )
    return unmatched_df.groupBy(*LOCATION_COLUMNS).agg(
        F.concat_ws(", ", *LOCATION_COLUMNS).alias("lookup_text"),
        *extra_aggs,
        F.count("*").alias("n_lines"),
    )


def count_missing_coordinates(lines_df: DataFrame) -> DataFrame:
    """Count lines with a null coordinate by coordinate, city and country, and add the total per coordinate."""
    missing_df = lines_df.unpivot(
        ["city", "country"], list(COORDINATE_COLUMNS), "coordinate", "value"
    ).filter("value IS NULL")
    per_city_df = pin(
        missing_df.groupBy("coordinate", "city", "country").agg(
            F.count("*").alias("n_lines")
        )
    )
    totals_df = per_city_df.groupBy("coordinate").agg(
        F.sum("n_lines").alias("coordinate_total")
    )
    return attach_summary(per_city_df, totals_df, ["coordinate"])


def merge_geocoder_responses(
    gazetteer_df: DataFrame, responses_df: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Upsert geocoder responses into the gazetteer, returning one row per location.

    Both coordinates come from the latest valid response; failed responses never overwrite them. ``replied_at``
    and ``reply_id`` identify that response, so when this result is passed as ``earlier`` to a later merge, a
    late-arriving older response cannot replace it. ``change_kind`` is relative to the gazetteer; ``n_replies``
    counts the location's rows in ``responses_df``.
    """
    sources = {
        "gazetteer": gazetteer_df.select(*LOCATION_COLUMNS, *COORDINATE_COLUMNS),
        "reply": responses_df,
        "earlier": earlier,
    }
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            df.withColumn("_source", F.lit(name))
            for name, df in sources.items()
            if df is not None
        ],
    )
    is_gazetteer_row = F.col("_source") == "gazetteer"
    is_valid_response = F.expr(
        "reply_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    change_kind = (
        F.when(~F.bool_or(is_gazetteer_row), "inserted")
        .when(F.bool_or(is_valid_response), "updated")
        .otherwise("kept")
    )
    merged_df = combined_df.groupBy(*LOCATION_COLUMNS).agg(
        F.max(
            F.when(
                is_gazetteer_row | is_valid_response,
                F.struct("replied_at", "reply_id", *COORDINATE_COLUMNS),
            )
        ).alias("_answer"),
        change_kind.alias("change_kind"),
        F.count_if(F.col("_source") == "reply").alias("n_replies"),
    )
    return merged_df.select(*LOCATION_COLUMNS, "_answer.*", "change_kind", "n_replies")
