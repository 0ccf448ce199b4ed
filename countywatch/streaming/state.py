"""Keyed streaming state, bucketed so that micro-batches never shuffle or sort the stored rows."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from countywatch.functions.text import to_sql_literal
from countywatch.operators.reshape import conform_to_schema
from countywatch.runtime import write_bucketed_table
from countywatch.sources import storage
from countywatch.sources.tables import read_folders
from countywatch.sources.versions import VersionedDirectory

MANIFEST_FILE = "_MANIFEST"
MAX_PARTS = 8


class StateTable:
    """A snapshot of a table bucketed by key: the state before ``batch_id``, or the latest if omitted.

    Each batch publishes a version with new parts for the affected buckets and a manifest of all
    active parts. A batch reads only the buckets containing its keys and is repartitioned to match
    them, so it forms the build side of a hash join while the stored rows are streamed. A replayed
    batch starts from the same manifest, and its new version supersedes that of the first attempt.

    The number of ``buckets`` is fixed by the first batch and defaults to one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batch_id: int | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.batch_id = batch_id
        self.versions = VersionedDirectory(spark, self.path)
        manifests = (
            json.loads(storage.read_text(spark, f"{version_dir}/{MANIFEST_FILE}"))
            for version_dir in self.versions.published()
        )
        prior_snapshots = (
            m["parts"] for m in manifests if batch_id is None or m["batch"] < batch_id
        )
        num_buckets = buckets or spark.sparkContext.defaultParallelism
        self.parts: list[list[str]] = next(
            prior_snapshots, [[] for _ in range(num_buckets)]
        )

    def read(self) -> DataFrame:
        """Read all rows in the snapshot."""
        paths = [f"{self.path}/{part}" for parts in self.parts for part in parts]
        return read_folders(self.spark, paths, self.schema)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``."""
        return self._probe(self._buckets_of(df), df, "left_semi")

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not stored. Reduce hot keys first to avoid skew."""
        return self._dealt(df).join(self.matching(df), self.keys, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append the batch's new rows, compacting buckets that have reached ``MAX_PARTS`` parts."""
        buckets_to_compact = [
            bucket for bucket, parts in enumerate(self.parts) if len(parts) >= MAX_PARTS
        ]
        self._publish(df, buckets_to_compact, self._scan(buckets_to_compact))

    def replace(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows with the same keys. Rewrites only affected buckets."""
        affected_buckets = self._buckets_of(df)
        self._publish(
            df, affected_buckets, self._probe(affected_buckets, df, "left_anti")
        )

    def _publish(
        self, df: DataFrame, rewritten_buckets: list[int], retained_df: DataFrame
    ) -> None:
        output_df = self._dealt(
            conform_to_schema(df, self.schema, required=self.schema.names)
        )
        output_df = output_df.unionByName(retained_df).withColumn(
            "bucket", self._bucket()
        )
        parts = [
            [] if bucket in rewritten_buckets else list(old_parts)
            for bucket, old_parts in enumerate(self.parts)
        ]
        with self.versions.publishing() as version_dir:
            write_bucketed_table(
                output_df, version_dir, len(parts), self.keys, partition_by=["bucket"]
            )
            for name in storage.list_child_names(self.spark, version_dir):
                if name.startswith("bucket="):
                    part = f"{version_dir.removeprefix(self.path + '/')}/{name}"
                    parts[int(name.removeprefix("bucket="))].append(part)
            manifest = json.dumps({"batch": self.batch_id, "parts": parts})
            storage.write_text(self.spark, f"{version_dir}/{MANIFEST_FILE}", manifest)

    def _probe(self, buckets: Iterable[int], df: DataFrame, how: str) -> DataFrame:
        keys_df = self._dealt(df.select(*self.keys).distinct())
        return self._scan(buckets).join(keys_df.hint("shuffle_hash"), self.keys, how)

    def _scan(self, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets through the catalog, Spark's only source of bucketing metadata."""
        parts = [part for bucket in buckets for part in self.parts[bucket]]
        if not parts:
            return read_folders(self.spark, [], self.schema)
        digest = hashlib.sha256(self.path.encode()).hexdigest()[:16]
        table_name = f"countywatch_state_{digest}_{len(self.parts)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}, part string) USING parquet "
            f"PARTITIONED BY (part) CLUSTERED BY ({', '.join(self.keys)}) "
            f"INTO {len(self.parts)} BUCKETS LOCATION {to_sql_literal(self.path)}"
        )
        partition_specs = " ".join(
            f"PARTITION (part = {to_sql_literal(part)}) LOCATION {to_sql_literal(f'{self.path}/{part}')}"
            for part in parts
        )
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        return self.spark.table(table_name).filter(col("part").isin(parts)).drop("part")

    def _buckets_of(self, df: DataFrame) -> list[int]:
        """Return the ids of the buckets that may contain keys from ``df``."""
        return df.agg(collect_set(self._bucket())).first()[0] if any(self.parts) else []

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.keys), lit(len(self.parts)))

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(len(self.parts), *self.keys)
