"""Helpers for rendering fitted model parameters as SQL literals.

A model has hundreds of terms. A single SQL expression reaches Spark in one Py4J call, whereas
composing Column objects would take several calls per term.
"""

from __future__ import annotations

import math
from collections.abc import Mapping


def name_sql(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Render a value as a full-precision SQL double."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text_sql(value: str) -> str:
    """Render a string as SQL, hex-encoded so that nothing in it is parsed as a quote, escape or variable."""
    return f"string(X'{value.encode().hex()}')"


def lookup_sql(column: str, mapping: Mapping[str, float]) -> str:
    """Build a SQL map lookup keyed on the column cast to string, defaulting to 0."""
    entries = ", ".join(
        f"{text_sql(key)}, {double_sql(value)}" for key, value in mapping.items()
    )
    return (
        f"coalesce(map({entries})[string({name_sql(column)})], 0D)" if mapping else "0D"
    )
