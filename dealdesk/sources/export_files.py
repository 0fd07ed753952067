"""Parse branch exports: Latin-1 CSV files whose headers vary between files.

Spark's CSV reader applies one header to all files, so these are read as binary, one row per file, and
split into records and fields with column expressions. A malformed file cannot affect other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.functions.text import strip
from dealdesk.operators.cleaning import apply_null_tokens
from dealdesk.operators.sizing import join_lookup, split_codegen
from dealdesk.session import materialize
from dealdesk.sources.csv_files import LATIN_1
from dealdesk.sources.schemas import OPTIONAL_COLUMNS, column_names

EXPORT_COLUMNS = [
    name for name in column_names("raw_order_lines") if name != "exported_at"
]

# Possessive quantifiers prevent backtracking and stack growth on long fields.
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"'
_RECORD_PATTERN = rf'((?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++)'
_FIRST_RECORD_PATTERN = rf"\A(?:\r?\n)*+{_RECORD_PATTERN}"
_DELIMITED_FIELD_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)'


def read_export_folder(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read a directory into the ``export_files`` schema. ``file_id`` is a hash of the file path."""
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        "path AS file_name",
        "modificationTime AS received_at",
        "content AS file_bytes",
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes but leaving inner quotes escaped."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_DELIMITED_FIELD_PATTERN)
    )


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's decoded ``text``, parsed ``header``, ``missing`` required columns and validation ``verdict``."""
    first_record = F.col("_first")
    header = F.col("header")
    header_names = F.transform(
        _split_fields(F.lower(first_record)),
        lambda field: strip(_unescape_quotes(field)),
    )
    required_columns = sorted(
        name for name in EXPORT_COLUMNS if name not in OPTIONAL_COLUMNS
    )
    header_status = (
        F.when(F.size(header) == 0, "empty")
        .when(F.size(F.array_distinct(header)) < F.size(header), "repeated_column")
        .when(F.size("missing") > 0, "missing_column")
        .otherwise("ok")
    )
    return (
        files_df.withColumn("text", F.decode("file_bytes", LATIN_1))
        .withColumn("_first", F.regexp_extract("text", _FIRST_RECORD_PATTERN, 1))
        .withColumn(
            "header", F.when(first_record != "", header_names).otherwise(F.array())
        )
        .withColumn("missing", F.array_except(F.lit(required_columns), header))
        .withColumn("verdict", header_status)
        .drop("_first")
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its header validation results and the lowest file id with identical content."""
    unknown_columns = F.array_sort(F.array_except("header", F.lit(EXPORT_COLUMNS)))
    # Materialize this narrow projection so that the self-join below does not scan the files twice.
    audit_df = materialize(
        validate_headers(files_df).select(
            "file_id",
            "verdict",
            F.array_join("missing", ",").alias("missing_columns"),
            F.array_join(unknown_columns, ",").alias("unknown_columns"),
            F.array_contains("header", "state").alias("has_state"),
            F.sha2("file_bytes", 256).alias("digest"),
        )
    )
    duplicates_df = (
        audit_df.groupBy("digest")
        .agg(F.min("file_id").alias("original"))
        .filter(F.count("*") > 1)
    )
    return (
        join_lookup(audit_df, duplicates_df, ["digest"])
        .withColumn("first_file_id", F.coalesce("original", "file_id"))
        .drop("digest", "original")
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse files into rows, each with one of three ``outcome`` values.

    ``accepted``: a valid record, with the export columns as strings.
    ``rejected``: a record with the wrong field count, or an entire file (``record_no`` 0), with the ``reason``.
    ``header``: the header of a valid file, so that every file produces at least one row.
    """
    has_valid_header = F.col("verdict") == "ok"
    records = F.regexp_extract_all("text", F.lit(_RECORD_PATTERN))
    positions = F.transform(
        F.lit(EXPORT_COLUMNS),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    validated_files_df = validate_headers(files_df).select(
        "file_id",
        "verdict",
        F.size("header").alias("n_fields"),
        positions.alias("positions"),
        F.when(has_valid_header, records)
        .otherwise(F.array(F.array_join("header", ",")))
        .alias("records"),
    )
    # File sizes are heavily skewed, so repartition the records before splitting and writing their fields.
    records_df = (
        validated_files_df.select(
            "*", F.posexplode_outer("records").alias("record_no", "record")
        )
        .drop("records")
        .repartition("file_id", "record_no")
        .withColumn("fields", _split_fields(F.col("record")))
    )
    reason = F.when(~has_valid_header, F.col("verdict")).when(
        F.size("fields") != F.col("n_fields"), "field_count"
    )
    outcome = (
        F.when(reason.isNotNull(), "rejected")
        .when(F.col("record_no") == 0, "header")
        .otherwise("accepted")
    )
    is_accepted = F.col("outcome") == "accepted"
    classified_df = records_df.withColumns(
        {"reason": reason, "outcome": outcome}
    ).withColumns(
        {
            "fields": F.when(is_accepted, F.col("fields")),
            "record": F.when(~is_accepted, F.col("record")),
        }
    )
    field_exprs = [
        _unescape_quotes(F.expr(f"get(fields, positions[{index}])")).alias(name)
        for index, name in enumerate(EXPORT_COLUMNS)
    ]
    parsed_df = classified_df.select(
        "file_id", "record_no", "reason", "record", *field_exprs, "outcome"
    )
    return apply_null_tokens(split_codegen(parsed_df), EXPORT_COLUMNS)
