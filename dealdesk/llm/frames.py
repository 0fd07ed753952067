"""What the corpus operators share: reading texts, adding columns, running Python per row and joining on hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SALT_BUCKETS = 1024
_ROWS_PER_BATCH = 256


def text_of(column: str) -> Column:
    """A text as the operators see it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """Tells documents apart even if ids are null or reused. Only rows with the same id and text share a key."""
    # With nullable fields the key keeps its type when stored, so a join on it needs no cast and no extra shuffle.
    return F.struct(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """A name for a working column that no column of the table has."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing any columns of the same names."""
    name = unused_column_name(df, "fields")
    df = df.withColumn(name, fields)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def apply_row_udf(
    prepare: Callable[[], Callable], result_type: str, *columns: Column
) -> Column:
    """A column computed in Python from Arrow batches.

    Each task calls ``prepare`` once and then its result with the values of ``columns`` for every row. Only a few
    rows of a batch are Python objects at a time.
    """
    kind = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(kind)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                values = [
                    field.to_pylist()
                    for field in batch.slice(start, _ROWS_PER_BATCH).flatten()
                ]
                yield pa.array(list(map(function, *values)), arrow_type)

    return F.arrow_udf(compute, kind)(F.struct(*columns))


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: Column, how: str = "left"
) -> DataFrame:
    """Join facts to a large table with one row per ``key``, although one key may hold any share of the facts.

    The facts of a key are dealt over up to ``SALTS`` tasks by ``spread_by``, and a lookup row is copied only for
    the salts that its key really has. ``facts`` is scanned twice, so it should be a stored table.
    """
    salt = unused_column_name(facts, "salt")
    salted = facts.withColumn(
        salt, F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).cast("short")
    )
    copies = salted.select(key, salt).distinct().join(lookup, key)
    return salted.join(copies, [key, salt], how).drop(salt)
