"""Helpers for validating, renaming, selecting and casting DataFrame columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class SchemaError(ValueError):
    """Raised when a DataFrame's columns do not match what a job requires."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, raising ``SchemaError`` if this produces duplicates."""
    names = [name.strip().lower() for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise SchemaError(
            f"Columns differ only in case or padding: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_label: str = "The table"
) -> None:
    """Raise a ``SchemaError`` listing all missing columns, if there are any."""
    existing_columns = set(df.columns)
    if missing_columns := [name for name in columns if name not in existing_columns]:
        raise SchemaError(
            f"{table_label} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    optional: Collection[str] = (),
    table_label: str = "The table",
) -> DataFrame:
    """Select and cast columns to match ``schema``, after trimming and lowercasing the input column names.

    Missing ``optional`` columns are filled with nulls; any other missing column raises ``SchemaError``.
    """
    df = normalize_headers(df)
    require_columns(
        df, [name for name in schema.names if name not in optional], table_label
    )
    if df.schema == schema:
        return df
    existing_columns = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in existing_columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns, failing if any is missing so that a renamed PII column is not silently retained."""
    require_columns(df, columns)
    return df.drop(*columns)


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of columns matching the given Spark types, such as ``NumericType`` or ``StringType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a null-safe, 32-byte SHA-256 hash of the given columns (default: all columns).

    Use it in place of a wide row in shuffles or streaming state when rows are only compared for equality.
    """
    double_columns = columns_of_type(df, DoubleType)
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    fields = [
        (F.col(name) + 0.0).alias(name) if name in double_columns else name
        for name in columns or df.columns
    ]
    return F.unhex(
        F.sha2(F.to_json(F.struct(*fields), _LOSSLESS_TIMESTAMP_OPTIONS), 256)
    )


def with_row_id(
    df: DataFrame, id_column: str, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Prepend a deterministic string ID hashed from ``key_columns`` (default: all columns)."""
    return df.select(F.hex(row_digest(df, key_columns)).alias(id_column), "*")
