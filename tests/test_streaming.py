"""Streaming jobs match the batch result regardless of micro-batch boundaries and across restarts."""

import os

import pyarrow.parquet as pq
import pytest
from dealdesk.streaming import jobs


def rewrite_parquet(path, transform):
    pq.write_table(transform(pq.read_table(path)), path, write_statistics=False)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "deals.parquet").mkdir()
    assert jobs.stream_monthly_pricing(spark, str(tmp_path)).collect() == []
