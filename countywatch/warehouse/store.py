"""Storage backends for the warehouse tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import LongType, StringType, StructType

from countywatch.functions.text import quoted, to_sql_literal
from countywatch.operators.checks import any_check_fails, no_parent, reason
from countywatch.operators.reshape import conform_to_schema
from countywatch.runtime import (
    new_scratch_path,
    new_part_name,
    overwrite_table,
    get_parallelism,
    run_concurrently,
    write_bucketed_table,
)
from countywatch.sources import storage
from countywatch.sources.tables import read_folders, table_path
from countywatch.sources.versions import VersionedDirectory
from countywatch.warehouse.schema import (
    AIR,
    BASE_TABLES,
    COUNTIES,
    COUNTY_WAGES,
    FACT_TABLES,
    OVERVIEW,
    STATE_WAGES,
    WATER,
    Table,
)

LOAD_ID = "load_id"
BUCKETS_MARKER_PREFIX = "_BUCKETS_"
RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup true"


class Store(Protocol):
    """The interface that reports use to read warehouse tables."""

    spark: SparkSession

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""

    def read(self, table: Table) -> DataFrame:
        """Read the table, with at least its declared columns."""


class StoredTables:
    """A read-only copy of the warehouse, backed by the ``stored_*`` tables in a data directory."""

    NAMES = {
        COUNTIES: "stored_counties",
        STATE_WAGES: "stored_state_wages",
        COUNTY_WAGES: "stored_county_wages",
        AIR: "stored_air",
        WATER: "stored_water",
        OVERVIEW: "stored_overview",
    }
    COLUMN_NAMES = {"year": "wage_year", "state": "state_code"}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the data directory."""
        return storage.exists(self.spark, self._path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table using the warehouse's column names and types."""
        stored_names = self.COLUMN_NAMES if table in BASE_TABLES else {}
        read_schema = StructType()
        for field in table.fields:
            name = stored_names.get(field.name, field.name)
            read_schema.add(name, LongType() if name == "wage_year" else field.type)
        df = (
            self.spark.read.schema(read_schema)
            .parquet(self._path(table))
            .toDF(*table.columns)
        )
        return df.to(table.schema)

    def _path(self, table: Table) -> str:
        return table_path(self.data_dir, self.NAMES[table])


class Warehouse:
    """Parquet tables under ``location``, registered in a namespace of the session's catalog.

    Each table is a directory of numbered versions, and the latest published version is current.
    Appends add subdirectories to it. A replacement is written as the next version and published
    only once it is complete, so an interrupted job never leaves a table partially replaced. Old
    versions are retained for readers that still use them.

    Every row records the load that wrote it in ``load_id``. Concurrent writers are not supported.

    For a large warehouse, set ``buckets`` at creation to at least the number of shuffle
    partitions. The air and water tables are then bucketed by facility key, so a load can find new
    keys without shuffling the stored ones. The bucket count cannot be changed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.namespace = namespace or f"countywatch_{digest}"
        self.buckets = self._settle_buckets(buckets)
        self._registered: dict[Table, str] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table has a published version."""
        return self._versions(table).current() is not None

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version, which stays readable after it is replaced."""
        if self._is_bucketed(table):
            # Spark only gets bucketing metadata from the catalog.
            self._register(table)
            return self.spark.table(self.sql_name(table))
        reader = self.spark.read.schema(_get_stored_schema(table))
        return reader.parquet(self._current_path(table), recursiveFileLookup=True)

    def parts(self, table: Table) -> list[str]:
        """List the immutable part directories that make up the table's current version."""
        version_path = self._current_path(table)
        names = storage.list_child_names(self.spark, version_path)
        return [
            f"{version_path}/{name}"
            for name in names
            if not name.startswith(("_", "."))
        ]

    def read_parts(self, table: Table, parts: Iterable[str]) -> DataFrame:
        """Read only the given ``parts`` of the table."""
        return read_folders(self.spark, parts, _get_stored_schema(table))

    def create_tables(
        self, tables: tuple[Table, ...] = BASE_TABLES, source: Store | None = None
    ) -> None:
        """Create any missing tables, either empty or populated from ``source``."""

        def create_if_missing(table: Table) -> None:
            if self.has(table):
                self._register(table)
            else:
                self.replace(table, source.read(table) if source else None)

        run_concurrently(
            self.spark, *(partial(create_if_missing, table) for table in tables)
        )

    def recreate_tables(self) -> None:
        """Replace the five base tables with empty ones."""
        for table in BASE_TABLES:
            self.replace(table, None)

    def replace(self, table: Table, df: DataFrame | None) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the same table."""
        with self._versions(table).publishing() as path:
            if df is not None:
                conformed_df = conform_to_schema(
                    df, _get_stored_schema(table), required=table.columns
                )
                self._write(table, conformed_df, path)
        self._register(table)

    def append(self, table: Table, df: DataFrame, check_parents: bool = True) -> None:
        """Append rows, failing the whole write on a not-null, length or foreign key violation.

        Callers that have just looked up the foreign keys in the parent tables can disable
        ``check_parents``.
        """
        df = conform_to_schema(df, _get_stored_schema(table), required=table.columns)
        checks = table.checks()
        for field in table.fields:
            if field.parent and check_parents:
                df, fk_check = no_parent(df, field.name, self.read(field.parent))
                checks.append(fk_check)
        constraint_error = raise_error(
            concat(lit(f"{table.name} refuses a row: "), reason(checks))
        )
        load_id_or_error = (
            when(any_check_fails(checks), constraint_error)
            .otherwise(col(LOAD_ID))
            .alias(LOAD_ID)
        )
        self._write(
            table,
            df.select(*table.columns, load_id_or_error),
            self._current_path(table),
        )
        self._register(table)

    def quarantine(
        self, table: Table, load_id: str, rejected_df: DataFrame
    ) -> DataFrame:
        """Write a load's rejected rows, overwriting those from its earlier attempts."""
        return overwrite_table(
            rejected_df,
            f"{self.quarantine_path(table)}/{get_load_partition_dir(load_id)}",
        )

    def quarantine_path(self, table: Table) -> str:
        """Return the directory of the table's rejected rows, which is partitioned by load id."""
        return f"{self.location}/quarantine/{table.name}"

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified name in Spark SQL."""
        return f"{quoted(self.namespace)}.{table.name}"

    def _write(self, table: Table, df: DataFrame, version_path: str) -> None:
        path = f"{version_path}/{new_part_name()}"
        if not self._is_bucketed(table):
            df.write.parquet(path)
            return
        write_bucketed_table(
            df.repartition(self.buckets, *table.key), path, self.buckets, table.key
        )

    def _register(self, table: Table) -> None:
        """Register the current version as an external table, so the catalog never deletes files."""
        name = self.sql_name(table)
        path = self._current_path(table)
        if self._registered.get(table) == path:
            self.spark.catalog.refreshTable(name)
            return
        table_ddl = f"({_get_stored_schema(table).toDDL()}) USING parquet OPTIONS ({RECURSIVE_LOOKUP_OPTION})"
        if self._is_bucketed(table):
            table_ddl += (
                f" CLUSTERED BY ({', '.join(table.key)}) INTO {self.buckets} BUCKETS"
            )
        namespace_ddl = (
            f"{quoted(self.namespace)} LOCATION {to_sql_literal(self.location)}"
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace_ddl}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {table_ddl} LOCATION {to_sql_literal(path)}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(path)}")
        self._registered[table] = path

    def _is_bucketed(self, table: Table) -> bool:
        return self.buckets > 0 and table in FACT_TABLES.values()

    def _settle_buckets(self, requested: int) -> int:
        """Return the persisted bucket count, persisting ``requested`` if the warehouse is new."""
        names = storage.list_child_names(self.spark, self.location)
        marker_values = [
            name.removeprefix(BUCKETS_MARKER_PREFIX)
            for name in names
            if name.startswith(BUCKETS_MARKER_PREFIX)
        ]
        if (
            requested
            and not marker_values
            and not any(map(self.has, FACT_TABLES.values()))
        ):
            storage.touch(
                self.spark, f"{self.location}/{BUCKETS_MARKER_PREFIX}{requested}"
            )
            return requested
        persisted = int(marker_values[0]) if marker_values else 0
        if requested not in (0, persisted):
            raise ValueError(
                f"the warehouse was created with {persisted} buckets, not {requested}"
            )
        return persisted

    def _current_path(self, table: Table) -> str:
        path = self._versions(table).current()
        if not path:
            raise FileNotFoundError(
                f"the warehouse at {self.location} has no table {table.name}"
            )
        return path

    def _versions(self, table: Table) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.location}/{table.name}")


def get_load_partition_dir(load_id: str) -> str:
    """Return a load's partition directory name, validating the id to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
        raise ValueError(
            f"a load id holds letters, digits, '_', '.' and '-', not {load_id!r}"
        )
    return f"{LOAD_ID}={load_id}"


def create_working_copy(
    spark: SparkSession, data_dir: str, tables: tuple[Table, ...] = BASE_TABLES
) -> Warehouse:
    """Copy the stored tables in ``data_dir`` to a new bucketed warehouse in shared scratch space."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), buckets=get_parallelism(spark)
    )
    warehouse.create_tables(tables, source=StoredTables(spark, data_dir))
    return warehouse


def _get_stored_schema(table: Table) -> StructType:
    return (
        table.schema.add(LOAD_ID, StringType())
        if table in BASE_TABLES
        else table.schema
    )
