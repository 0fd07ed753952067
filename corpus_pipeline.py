"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the
input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealdesk.llm import jobs
from dealdesk.session import materialize

STAGES = [
    ("quality_classifier", jobs.filter_quality),
    ("simhash_near_dedup", jobs.drop_near_duplicates),
    ("benchmark_decontamination", jobs.decontaminate),
    ("pii_redaction", jobs.redact),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = jobs.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
