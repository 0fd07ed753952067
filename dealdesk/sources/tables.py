"""Readers for the input tables, each stored as the Parquet file or directory ``<data_dir>/<table_name>.parquet``.

Two tables can also be read in their raw format: order lines from the Latin-1 file or directory
``raw_order_lines.csv``, and branch exports from the files in the ``export_files`` directory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dealdesk.functions.literals import name_sql, text_sql
from dealdesk.operators.columns import conform_to_schema
from dealdesk.sources.csv_files import read_sales_csv
from dealdesk.sources.export_files import read_export_folder
from dealdesk.sources.files import exists, total_bytes
from dealdesk.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS

_RAW_FORMAT_READERS = {
    "raw_order_lines": (".csv", read_sales_csv),
    "export_files": ("", read_export_folder),
}

# Sentinels that never occur in real data. A stream uses them as defaults for missing columns and fails on reading one.
_MISSING_COLUMN_SENTINELS = {
    StringType: "'(this file has no such column)'",
    NumericType: "-2147483641",
    (TimestampType, TimestampNTZType): "'0001-02-03 04:05:06.000007'",
}


def find_table(spark: SparkSession, data_dir: str, table_name: str) -> str | None:
    """Return the path of an input table, or None if it does not exist."""
    suffixes = (
        [".parquet", _RAW_FORMAT_READERS[table_name][0]]
        if table_name in _RAW_FORMAT_READERS
        else [".parquet"]
    )
    return next(
        (
            path
            for suffix in suffixes
            if exists(spark, path := f"{data_dir}/{table_name}{suffix}")
        ),
        None,
    )


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of a required input table, raising ``FileNotFoundError`` if it does not exist."""
    if (path := find_table(spark, data_dir, table_name)) is None:
        raise FileNotFoundError(f"{data_dir} has no table {table_name}")
    return path


def _apply_declared_schema(df: DataFrame, table_name: str) -> DataFrame:
    return conform_to_schema(
        df,
        StructType.fromDDL(SCHEMAS[table_name]),
        OPTIONAL_COLUMNS,
        f"Table {table_name}",
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, only_files: Sequence[str] = ()
) -> DataFrame:
    """Read an input table, or a subset of its files, with its declared schema. Fail if a required column is missing."""
    path = table_path(spark, data_dir, table_name)
    # Spark treats paths as glob patterns, so escape wildcards in file names.
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in only_files] or [path]
    source_df = (
        spark.read.parquet(*paths)
        if path.endswith(".parquet")
        else _RAW_FORMAT_READERS[table_name][1](spark, paths)
    )
    return _apply_declared_schema(source_df, table_name)


def _build_missing_column_check(
    field: StructField, table_name: str
) -> tuple[StructField, str]:
    """Return a read-schema field and a select expression that raises an error if a file lacks the required column."""
    sentinel = next(
        (
            value
            for data_type, value in _MISSING_COLUMN_SENTINELS.items()
            if isinstance(field.dataType, data_type)
        ),
        None,
    )
    column = name_sql(field.name)
    if sentinel is None or field.name.strip().lower() in OPTIONAL_COLUMNS:
        return field, column
    sentinel = f"try_cast({sentinel} AS {field.dataType.simpleString()})"
    error_message = text_sql(
        f"A file of table {table_name} lacks the column '{field.name}'"
    )
    check_expr = (
        f"IF({column} = {sentinel}, raise_error({error_message}), {column}) AS {column}"
    )
    return (
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}),
        check_expr,
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet input table as a file stream with its declared schema.

    Names and types are resolved as in :func:`read_table`, and a missing column raises before the stream starts.
    An individual file that lacks a referenced column fails its micro-batch, so it is not marked as processed.
    """
    if not exists(spark, path := f"{data_dir}/{table_name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no Parquet table {table_name}")
    source_schema = (
        spark.read.parquet(path).schema
        if total_bytes(spark, path)
        else StructType.fromDDL(SCHEMAS[table_name])
    )
    fields, check_exprs = zip(
        *(_build_missing_column_check(field, table_name) for field in source_schema)
    )
    # The default maxFileAge skips files that are more than a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source accepts a directory or a glob but not a single file; a glob matches both files and directories.
    stream_df = reader.schema(StructType(list(fields))).parquet(
        f"{data_dir}/{table_name}[.]parquet"
    )
    return _apply_declared_schema(stream_df.selectExpr(*check_exprs), table_name)


def list_files(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of every file in the given tables."""
    paths = [
        path
        for table_name in table_names
        if (path := find_table(spark, data_dir, table_name))
    ]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .drop("content")
    )


def fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a short hash that changes when a file in any of the tables is added, removed or rewritten."""
    files_df = list_files(spark, data_dir, *table_names)
    return files_df.agg(F.hex(F.bit_xor(F.xxhash64(*files_df.columns)))).first()[0]
