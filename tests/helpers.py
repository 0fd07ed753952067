"""Test helpers for comparing results and querying a data directory with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from dealdesk.models.base import STATUS_LINEAR_FEATURES
from dealdesk.sources import files
from dealdesk.statements import duckdb_sql


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
        )
    return connection


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-floating-point columns first, to minimize the effect of rounding error on the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point rounding."""
    actual, expected = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def run_sql_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run a reference SQL statement in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(duckdb_sql(name)).to_arrow_table()


def pairwise_auc(is_positive, scores) -> float:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    return float(
        np.sign(scores[is_positive, None] - scores[~is_positive]).mean() / 2 + 0.5
    )


def status_probabilities(terms_df: pd.DataFrame, deals_df: pd.DataFrame) -> np.ndarray:
    """Compute outcome probabilities by summing the status model's weighted terms and applying softmax."""
    features = STATUS_LINEAR_FEATURES
    encoded_df = pd.get_dummies(
        deals_df[list(features.names)].assign(intercept=1),
        columns=list(features.categorical),
    )
    logits = np.zeros((len(deals_df), 3))
    for term in terms_df.query("model_name == 'status' and class_id < 3").itertuples():
        logits[:, term.class_id] += term.weight * np.asarray(
            encoded_df.get(term.feature, 0)
        )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def selected_cases(request: pytest.FixtureRequest, parameter: str) -> list:
    """Return the distinct values of a parameter across the selected tests in the requesting module."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    return list(dict.fromkeys(case[parameter] for case in cases if parameter in case))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(folder: str) -> Iterator[None]:
    """Simulate a crash between writing and committing a directory whose path contains ``folder``."""
    original_touch = files.touch

    def touch_or_crash(spark, path):
        if folder in path:
            raise SimulatedCrash(path)
        original_touch(spark, path)

    with mock.patch.object(files, "touch", touch_or_crash):
        yield
