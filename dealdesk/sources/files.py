"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _open(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _open(spark, path)
    file_system.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Create a small JSON file."""
    file_system, hadoop_path = _open(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> object:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _open(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
