"""Reference implementations of the jobs in plain DuckDB SQL.

The statements are stored in the ``sql`` directories next to the jobs. They favour readability over
scalability and serve as an independent check on the Spark code. A first line of ``-- uses: a, b`` includes
other statements as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def duckdb_sql(name: str) -> str:
    """Return a statement with its dependencies as CTEs. The SQL expects views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if not (uses_match := _USES_PATTERN.match(sql)):
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{duckdb_sql(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
