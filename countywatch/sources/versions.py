"""Atomic publishing of versioned outputs on non-transactional file systems."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from countywatch.runtime import write_table
from countywatch.sources import storage

PUBLISHED_MARKER = "_PUBLISHED"


class VersionedDirectory:
    """A directory of numbered versions, each visible only once its marker file is written.

    An interrupted job leaves an unmarked subdirectory that readers ignore. Published versions are
    immutable and are retained for readers still using them. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def published(self) -> Iterator[str]:
        """Return the paths of the published versions, newest first."""
        paths = map(self._path, sorted(self._numbers(), reverse=True))
        return (
            path
            for path in paths
            if storage.exists(self.spark, f"{path}/{PUBLISHED_MARKER}")
        )

    def current(self) -> str | None:
        """Return the path of the latest published version, or ``None`` if there is none."""
        return next(self.published(), None)

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the path of the next version, and publish it if the block succeeds."""
        path = self._path(max(self._numbers(), default=0) + 1)
        yield path
        storage.touch(self.spark, f"{path}/{PUBLISHED_MARKER}")

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next Parquet version and return a DataFrame that reads it back."""
        with self.publishing() as path:
            return write_table(df, path)

    def _numbers(self) -> list[int]:
        names = storage.list_child_names(self.spark, self.folder)
        return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)]

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"
