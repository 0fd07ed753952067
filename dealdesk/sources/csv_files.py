"""Read and write CSV files with headers, the exchange format for users and downstream tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from dealdesk.functions.numeric import nan_to_null
from dealdesk.operators.cleaning import apply_null_tokens, coerce_ids
from dealdesk.operators.columns import columns_of_type, normalize_headers
from dealdesk.operators.sizing import repartition_by_size
from dealdesk.sources.files import total_bytes

LATIN_1 = "ISO-8859-1"

# Spark's defaults would trim text, backslash-escape quotes, rewrite line breaks and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so cap their size.
_RECORDS_PER_FILE = 1_000_000

_CORRUPT_RECORD_COLUMN = "_malformed"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory, quoting fields where needed."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, failing if a header or value does not match the schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def missing_as_null(df: DataFrame) -> DataFrame:
    """Convert NaN and missing-value tokens to null, matching how CSV consumers interpret them."""
    double_exprs = {
        name: nan_to_null(F.col(name)) for name in columns_of_type(df, DoubleType)
    }
    return apply_null_tokens(df.withColumns(double_exprs))


def _read_raw_sales_records(
    spark: SparkSession, paths: str | Sequence[str], encoding: str
) -> DataFrame:
    """Read records as strings. ``_malformed`` holds the raw record if its field count differs from the header's."""
    options = {
        **_CSV_OPTIONS,
        "encoding": encoding,
        "multiLine": True,
        "enforceSchema": False,
        "columnPruning": False,
    }
    header_schema = spark.read.options(**options).csv(paths).schema
    reader = spark.read.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    raw_df = reader.csv(paths, header_schema.add(_CORRUPT_RECORD_COLUMN, "string"))
    metadata_columns = {
        "exported_at": F.col("_metadata.file_modification_time"),
        "_file": F.col("_metadata.file_path"),
    }
    records_df = normalize_headers(raw_df.withColumns(metadata_columns))
    # Records are split on LF, which leaves the CR of a CRLF in the last field, or alone on a blank line.
    first_column, *_, last_column = records_df.drop(
        _CORRUPT_RECORD_COLUMN, *metadata_columns
    ).columns
    is_blank = (
        records_df[first_column].eqNullSafe("\r") & records_df[last_column].isNull()
    )
    return records_df.filter(~is_blank).withColumn(
        last_column, F.regexp_replace(last_column, r"\r\z", "")
    )


def read_sales_csv(
    spark: SparkSession, paths: str | Sequence[str], encoding: str = LATIN_1
) -> DataFrame:
    """Read raw order lines for cleaning from CSV exports that share the same header.

    Order and calendar ids are cast; other fields remain strings. ``sales`` is renamed to ``salesamount``, and
    ``exported_at`` is the source file's modification time. Records with the wrong field count are dropped; see
    :func:`read_malformed_sales_records`. Each file is parsed by a single task, so rows are repartitioned immediately.
    """
    records_df = _read_raw_sales_records(spark, paths, encoding)
    input_bytes = sum(
        total_bytes(spark, path)
        for path in ([paths] if isinstance(paths, str) else paths)
    )
    valid_df = repartition_by_size(
        records_df.filter(F.col(_CORRUPT_RECORD_COLUMN).isNull()).drop(
            _CORRUPT_RECORD_COLUMN, "_file"
        ),
        input_bytes,
    )
    return coerce_ids(valid_df).withColumnRenamed("sales", "salesamount")


def read_malformed_sales_records(
    spark: SparkSession, paths: str | Sequence[str], encoding: str = LATIN_1
) -> DataFrame:
    """Return ``file_name``, ``reason`` and the raw ``record`` for each record :func:`read_sales_csv` rejects."""
    malformed_df = _read_raw_sales_records(spark, paths, encoding).filter(
        F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    )
    record = F.btrim(_CORRUPT_RECORD_COLUMN, F.lit("\r\n")).alias("record")
    return malformed_df.select(
        F.col("_file").alias("file_name"), F.lit("field_count").alias("reason"), record
    )
