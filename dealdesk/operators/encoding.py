"""Encode features as model inputs, with scales and vocabularies fitted on one DataFrame and reusable on others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.literals import double_sql, lookup_sql, name_sql
from dealdesk.functions.numeric import finite_or_null
from dealdesk.operators.ordering import top_k
from dealdesk.operators.profiling import value_counts
from dealdesk.operators.sizing import join_lookup, create_local_dataframe

# Name of the MLlib feature vector column, which holds one row of the design matrix.
INPUTS = "_inputs"

# Lookups in a Spark map literal are linear scans, so use a join above this many categories.
MOST_LITERAL_CATEGORIES = 64

# Columns that would cause target leakage and must never be used as features.
LEAKING_COLUMNS = ("status", "is_closed", "status_class")

_ZERO_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature and label columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str

    def __post_init__(self):
        if leaking_features := [
            name for name in self.names if name in (*LEAKING_COLUMNS, self.label)
        ]:
            raise ValueError(
                f"These columns reveal the outcome and cannot be features: {', '.join(leaking_features)}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names."""
        return (*self.categorical, *self.numeric)


@dataclass(frozen=True)
class Scale:
    """Standardization parameters for one feature. A constant feature uses a deviation of 1 and scales to 0."""

    mean: float | None
    deviation: float

    def sql(self, column: str) -> str:
        """Return the SQL expression for the column's z-score."""
        return f"({name_sql(column)} - {double_sql(self.mean)}) / {double_sql(self.deviation)}"


def scale_aggregates(column: str) -> dict[str, Column]:
    """Return aggregate expressions for the fields of a :class:`Scale`, using the population standard deviation."""
    column_sql = name_sql(column)
    has_variance = (
        f"min({column_sql}) < max({column_sql}) AND stddev_pop({column_sql}) > 0"
    )
    return {
        "mean": F.expr(f"IF({has_variance}, avg({column_sql}), min({column_sql}))"),
        "deviation": F.expr(f"IF({has_variance}, stddev_pop({column_sql}), 1D)"),
    }


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit standardization parameters for each column in a single scan."""
    row = df.agg(
        *[F.array(*scale_aggregates(name).values()).alias(name) for name in columns]
    ).first()
    return {name: Scale(*row[name]) for name in columns}


def standardize(
    df: DataFrame, scales: Mapping[str, Scale], prefix: str = "z_"
) -> DataFrame:
    """Add a prefixed z-score column for each column in ``scales``; non-finite results become null."""
    return df.withColumns(
        {
            prefix + name: finite_or_null(F.expr(scale.sql(name)))
            for name, scale in scales.items()
        }
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_ones``) per ``column`` and ``category``, where categories are non-null values cast to string."""
    string_exprs = [F.col(name).cast("string").alias(name) for name in columns]
    unpivoted_df = df.unpivot([], string_exprs, "column", "category").dropna()
    return unpivoted_df.groupBy("column", "category").agg(F.count("*").alias("n_ones"))


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's sorted categories in a single scan.

    The vocabularies are part of the model, so the data collected to the driver is bounded by the model size.
    """
    rows = category_counts(df, columns).collect()
    return {
        name: sorted(row.category for row in rows if row.column == name)
        for name in columns
    }


def fit_scales_and_counts(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> tuple[dict[str, Scale], dict[str, dict[str, int]]]:
    """Fit numeric scales and count rows per category in a single scan. Counts are ordered by category."""
    string_exprs = [
        F.lit("").alias("_all"),
        *[F.col(name).cast("string").alias(name) for name in categorical],
    ]
    unpivoted_df = df.unpivot(
        list(numeric), string_exprs, "_column", "_category"
    ).dropna(subset="_category")
    masked_df = unpivoted_df.withColumns(
        {name: F.when(F.col("_column") == "_all", F.col(name)) for name in numeric}
    )
    scale_aggs = [F.array(*scale_aggregates(name).values()) for name in numeric]
    counts = {name: {} for name in categorical}
    scales = dict.fromkeys(numeric, Scale(None, 1.0))
    stats_df = masked_df.groupBy("_column", "_category").agg(F.count("*"), *scale_aggs)
    for column, category, row_count, *scale_params in sorted(stats_df.collect()):
        if column == "_all":
            scales = {
                name: Scale(*params) for name, params in zip(numeric, scale_params)
            }
        else:
            counts[column][category] = row_count
    return scales, counts


def with_category_values(
    df: DataFrame, column: str, mappings: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Add one column per entry in ``mappings``, mapping the row's category to a number (0 if unmapped)."""
    categories = sorted(set().union(*mappings.values()))
    if len(categories) <= MOST_LITERAL_CATEGORIES:
        return df.withColumns(
            {
                name: F.expr(lookup_sql(column, mapping))
                for name, mapping in mappings.items()
            }
        )
    rows = [
        (category, *[mapping.get(category, 0) for mapping in mappings.values()])
        for category in categories
    ]
    lookup_df = create_local_dataframe(
        df.sparkSession,
        rows,
        ", ".join(["_category string", *[f"{name} double" for name in mappings]]),
    )
    joined_df = join_lookup(
        df.withColumn("_category", F.col(column).cast("string")),
        lookup_df,
        ["_category"],
    )
    return joined_df.withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in mappings}
    ).drop("_category")


@dataclass(frozen=True)
class Encoding:
    """Design matrix layout: standardized numeric features followed by one-hot indicators.

    No categories are dropped or merged. Categories not seen in training are encoded as all zeros.
    """

    scales: Mapping[str, Scale]
    vocabularies: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> Encoding:
        """Fit scales and vocabularies on the training data."""
        scales, counts = fit_scales_and_counts(
            train_df, features.numeric, features.categorical
        )
        return cls(
            scales, {column: list(categories) for column, categories in counts.items()}
        )

    @property
    def names(self) -> list[str]:
        """Design matrix column names; indicators are named ``<column>_<category>``."""
        indicators = [
            f"{column}_{category}"
            for column, categories in self.vocabularies.items()
            for category in categories
        ]
        return [*self.scales, *indicators]

    def scaled_sql(self) -> list[str]:
        """Return SQL expressions for the standardized numeric features."""
        return [scale.sql(name) for name, scale in self.scales.items()]

    def _with_slots(self, df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Add a vocabulary index column per categorical feature, and return the DataFrame and vocabulary sizes.

        Unseen categories get an index equal to the vocabulary size.
        """
        vocab_sizes = {
            f"_slot_{column}": len(categories)
            for column, categories in self.vocabularies.items()
        }
        for (column, categories), (index_column, size) in zip(
            self.vocabularies.items(), vocab_sizes.items()
        ):
            df = with_category_values(
                df, column, {index_column: dict(zip(categories, range(size, 0, -1)))}
            )
            df = df.withColumn(index_column, (size - F.col(index_column)).cast("int"))
        return df, vocab_sizes

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column ``INPUTS``. It is sparse, so its cost does not grow with vocabulary size."""
        encoded_df, vocab_sizes = self._with_slots(df)
        for index_column, size in vocab_sizes.items():
            # Setting num_vals avoids a scan when fitting the encoder. It drops the last index, reserved for unseen categories.
            encoded_df = encoded_df.withMetadata(
                index_column, {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
        one_hot_columns = [f"{index_column}_block" for index_column in vocab_sizes]
        scaled_columns = [f"_scaled_{name}" for name in self.scales]
        encoded_df = encoded_df.withColumns(
            dict(zip(scaled_columns, map(F.expr, self.scaled_sql())))
        )
        encoded_df = (
            OneHotEncoder(inputCols=list(vocab_sizes), outputCols=one_hot_columns)
            .fit(encoded_df)
            .transform(encoded_df)
        )
        assembler = VectorAssembler(
            inputCols=[*scaled_columns, *one_hot_columns],
            outputCol=INPUTS,
            handleInvalid="keep",
        )
        return assembler.transform(encoded_df).drop(
            *vocab_sizes, *one_hot_columns, *scaled_columns
        )

    def compact(self, df: DataFrame) -> tuple[DataFrame, list[Column], list[Column]]:
        """Return the indexed DataFrame, plus expressions over it for scaled features and indicator positions.

        Unseen categories get a position equal to the design matrix width.
        """
        indexed_df, vocab_sizes = self._with_slots(df)
        *offsets, width = accumulate(vocab_sizes.values(), initial=len(self.scales))
        positions = [
            f"IF({index_column} < {vocab_sizes[index_column]}, {offset} + {index_column}, {width})"
            for index_column, offset in zip(vocab_sizes, offsets)
        ]
        inputs = [
            F.expr(sql).alias(f"_input_{index}")
            for index, sql in enumerate([*self.scaled_sql(), *positions])
        ]
        return indexed_df, inputs[: len(self.scales)], inputs[len(self.scales) :]

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``indicators``, a dense integer array of all one-hot encoded features."""
        indexed_df, vocab_sizes = self._with_slots(df)
        # Slice each one-hot array from a constant array to keep generated code small for any vocabulary size.
        one_hot_exprs = [
            f"slice(concat(array_repeat(0, {size}), array(1), array_repeat(0, {size})), {size + 1} - {index_column}, {size})"
            for index_column, size in vocab_sizes.items()
        ]
        indicators = F.expr(
            f"concat({', '.join(['CAST(array() AS array<int>)', *one_hot_exprs])})"
        )
        return indexed_df.withColumn("indicators", indicators).drop(*vocab_sizes)

    def with_products(
        self, df: DataFrame, vectors: Mapping[str, Sequence[float]]
    ) -> DataFrame:
        """Add the dot product of the feature vector with each named vector, without materializing the feature vector."""
        weight_iters = {name: iter(vector) for name, vector in vectors.items()}
        terms = {
            name: [
                f"{scaled_expr} * {double_sql(next(weights))}"
                for scaled_expr in self.scaled_sql()
            ]
            for name, weights in weight_iters.items()
        }
        original_columns = df.columns
        for column, categories in self.vocabularies.items():
            category_weights = {
                f"_{name}_{column}": dict(zip(categories, weights))
                for name, weights in weight_iters.items()
            }
            df = with_category_values(df, column, category_weights)
            for name, term in zip(vectors, category_weights):
                terms[name].append(term)
        return df.select(
            *original_columns,
            *[F.expr(" + ".join(parts)).alias(name) for name, parts in terms.items()],
        )


def design_matrix(df: DataFrame, encoding: Encoding, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, a ``z_`` column per numeric feature, and the ``indicators`` array."""
    scaled_exprs = [
        F.expr(sql).alias(f"z_{name}")
        for name, sql in zip(encoding.scales, encoding.scaled_sql())
    ]
    n_indicators = sum(map(len, encoding.vocabularies.values()))
    if len(scaled_exprs) + n_indicators != len(set(encoding.names)):
        raise ValueError("The feature names do not match the width of the matrix")
    return encoding.with_indicators(df).select(*keep, *scaled_exprs, "indicators")


def matrix_cells(df: DataFrame, encoding: Encoding, key: str) -> DataFrame:
    """Return the design matrix in long format, one row per cell: ``key``, ``column_no``, ``feature`` and ``value``."""
    feature_array = F.concat(
        F.array(*map(F.expr, encoding.scaled_sql())),
        F.col("indicators").cast("array<double>"),
    )
    exploded_df = encoding.with_indicators(df).select(
        key, F.posexplode(feature_array).alias("column_no", "value")
    )
    return join_lookup(exploded_df, column_names(df, encoding), ["column_no"]).select(
        key, "column_no", "feature", "value"
    )


def column_names(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return a lookup table mapping each design matrix ``column_no`` to its ``feature`` name."""
    return create_local_dataframe(
        df.sparkSession, enumerate(encoding.names), "column_no int, feature string"
    )


def matrix_density(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Return a single row with the design matrix's dimensions, nonzero count, density and sparsity.

    Each category has one indicator and each non-null value sets exactly one, so categories are counted
    without collecting them to the driver.
    """
    scales = fit_scales(df, features.numeric)
    nonzero_flags = [
        f"int(abs({scale.sql(name)}) > {_ZERO_TOLERANCE})"
        for name, scale in scales.items()
    ]
    nonzero_flags += [
        f"int({name_sql(name)} IS NOT NULL)" for name in features.categorical
    ]
    widths = [
        f"{len(features.numeric)}L",
        *[f"count(DISTINCT {name_sql(name)})" for name in features.categorical],
    ]
    totals = F.count("*").alias("_rows"), F.expr(
        f"sum({' + '.join(nonzero_flags)}) AS _nonzero"
    )
    stats_df = (
        df.groupBy(*features.categorical)
        .agg(*totals)
        .selectExpr(
            "coalesce(sum(_rows), 0) AS n_rows",
            f"{' + '.join(widths)} AS n_columns",
            "coalesce(sum(_nonzero), 0) AS n_nonzero",
        )
    )
    density = F.expr("try_divide(n_nonzero, double(n_rows) * n_columns)")
    return stats_df.withColumns({"density": density, "sparsity": 1.0 - density})


def indicator_frequencies(
    df: DataFrame, columns: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent one-hot indicators."""
    indicator_counts = category_counts(df, columns).select(
        F.concat_ws("_", "column", "category").alias("feature"), "n_ones"
    )
    return top_k(indicator_counts, k, "frequency_rank", F.desc("n_ones"), "feature")


def with_frequency_index(
    df: DataFrame, train_df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Index a column's values from 1 by descending frequency in ``train_df``; null and unseen values get 0."""
    vocabulary = value_counts(train_df.dropna(subset=column), column).select(
        column, F.col("frequency_rank").alias(output_column)
    )
    return join_lookup(df, vocabulary, [column]).fillna(0, [output_column])
