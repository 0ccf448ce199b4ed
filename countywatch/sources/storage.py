"""Lightweight file system operations that use the session's Hadoop configuration."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating any missing parent directories."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
