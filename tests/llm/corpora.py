"""Synthetic text corpora and shared test helpers."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.operators.sizing import create_local_dataframe
from tests.helpers import physical_plan

_SYLLABLES = "ka lo mi ren tus vö shé pa dor in ul zen".split()
_STOPWORDS = "the of and to a in is that".split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with stopwords. Different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def documents(spark, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, non-BMP characters and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, generate_prose(1)),
        (None, None),
        (4, generate_prose(2)),
        (4, generate_prose(2)),
        (5, generate_prose(3)),
        (5, generate_prose(4)),
        (-(2**63), "😀 One"),
        (2**63 - 1, "漢字だけの文。" * 50),
        (6, generate_prose(5, 60_000)),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or intermediate columns, plus one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b c")})


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not [
        marker
        for marker in ("Python", "Pandas", "Arrow")
        if marker in physical_plan(df)
    ]
