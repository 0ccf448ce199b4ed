"""Load cleaned records and wages into the warehouse.

Every load follows the same pattern: validate all input rows, quarantine the invalid ones, and
append the first valid row for each key that is not stored yet. Existing rows are never updated, so
loads are idempotent and an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from countywatch.ingest.cleaning import clean_records
from countywatch.operators.checks import (
    Check,
    any_check_fails,
    missing,
    no_parent,
    not_integer,
    screen,
    too_long,
)
from countywatch.operators.dedup import RowSelector, first_per_key
from countywatch.operators.merge import select_new_rows, anti_join_stored
from countywatch.operators.reshape import conform_to_schema, union_all_by_name
from countywatch.runtime import materialize, run_concurrently, session_settings
from countywatch.sources.feeds import AIR_FEED, FEEDS, WATER_FEED, Feed
from countywatch.sources.tables import read_for_cleaning, read_table, read_wage_sheet
from countywatch.sources.wages import WageTables
from countywatch.warehouse.counties import (
    assign_new_county_ids,
    get_incoming_county_names,
    with_county_id,
)
from countywatch.warehouse.profiles import COMPAT, LoadProfile
from countywatch.warehouse.schema import (
    CLEANED_COLUMN_NAMES,
    COUNTIES,
    COUNTY_WAGES,
    FACT_TABLES,
    LONG_TEXT_LENGTH,
    SHORT_TEXT_LENGTH,
    STATE_WAGES,
    Table,
)
from countywatch.warehouse.store import LOAD_ID, Warehouse, create_working_copy


@dataclass(frozen=True)
class LoadBatch:
    """The inputs to one load. The ``arrival`` columns define the order of a feed's records."""

    cleaned: Mapping[Feed, DataFrame]
    wages: WageTables
    arrival: Sequence[str] = ("record_id",)


@dataclass(frozen=True)
class TableLoadResult:
    """A table's input rows (``offered``) and the subset that was quarantined (``rejected``)."""

    table: Table
    offered: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class RecordSelection:
    """A feed's deduplicated records, split into ``accepted`` and ``rejected`` rows.

    ``picked`` holds the records before the split, including any extra aggregate columns.
    """

    picked: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def to_fact_rows(
    cleaned_df: DataFrame, feed: Feed, arrival: Sequence[str]
) -> DataFrame:
    """Conform cleaned records to the fact schema, with ``county`` in place of ``county_id``."""
    return conform_to_schema(
        cleaned_df,
        FACT_TABLES[feed].schema,
        CLEANED_COLUMN_NAMES[feed],
        required=("ai_combined", "county"),
        keep=(*arrival, "county"),
    ).drop("county_id")


def filter_loadable_cells(cells_df: DataFrame, profile: LoadProfile) -> DataFrame:
    """Keep the wage cells whose header contains the profile's ``wage_header_word``."""
    return cells_df.filter(col("header").contains(profile.wage_header_word))


def build_wage_checks(raw_col: str, parsed_col: str) -> list[Check]:
    """Build the checks that require a year and an integer wage."""
    return [missing("year"), missing(raw_col), not_integer(raw_col, parsed_col)]


def build_header_match_check() -> Check:
    """Build the check that a wage cell's header matches a stored county."""
    return Check("header", "unmatched", isnull("county_id"))


class Loader:
    """Runs a single load into a warehouse.

    Reuse the original ``load_id`` when retrying a load. The retry then overwrites its own
    quarantine partition and reports the same row counts as an uninterrupted run.
    """

    def __init__(
        self, warehouse: Warehouse, profile: LoadProfile, load_id: str | None = None
    ):
        self.warehouse = warehouse
        self.profile = profile
        self.load_id = load_id or f"load-{uuid.uuid4().hex[:12]}"

    def load_all(self, batch: LoadBatch) -> list[TableLoadResult]:
        """Load all five tables: the two parent tables first, then the three that reference them."""
        has_facts = any(
            self.warehouse.parts(FACT_TABLES[feed]) for feed in batch.cleaned
        )
        prepare = self._prepare_addition if has_facts else self._prepare_first_load
        parent_results, selections = prepare(batch)
        child_results = run_concurrently(
            self.warehouse.spark,
            *(
                partial(self._insert_records, df, feed, selection)
                for (feed, df), selection in zip(batch.cleaned.items(), selections)
            ),
            partial(self.load_county_wages, batch.wages.cells),
        )
        return parent_results + child_results

    def load_parents(self, batch: LoadBatch) -> list[TableLoadResult]:
        """Insert the batch's new counties and years into the parent tables."""
        names_df = get_incoming_county_names(
            batch.cleaned.values(), batch.wages.headers, self.profile
        )
        return run_concurrently(
            self.warehouse.spark,
            partial(self.load_counties, names_df),
            partial(self.load_state_wages, batch.wages.lines),
        )

    def load_counties(self, names_df: DataFrame) -> TableLoadResult:
        """Insert each distinct new ``county_name`` with the next id. Existing ids are unchanged."""
        valid_df, rejected_df = self.screen(
            COUNTIES, names_df, [too_long("county_name", SHORT_TEXT_LENGTH)]
        )
        stored_df = self.warehouse.read(COUNTIES)
        self._append(
            COUNTIES,
            assign_new_county_ids(valid_df, stored_df, self.profile.outside_marker),
        )
        return TableLoadResult(
            COUNTIES, valid_df.union(rejected_df.drop("reason")), rejected_df
        )

    def load_feed(
        self, cleaned_df: DataFrame, feed: Feed, arrival: Sequence[str] = ("record_id",)
    ) -> TableLoadResult:
        """Insert the first valid record for each new facility key, with its county id."""
        return self._insert_records(
            cleaned_df, feed, self._new_records(cleaned_df, feed, arrival)
        )

    def load_state_wages(self, lines_df: DataFrame) -> TableLoadResult:
        """Insert the first valid statewide wage for each new year."""
        length_check = too_long("date_created", SHORT_TEXT_LENGTH)
        if self.profile.drops_long_remarks:
            lines_df = lines_df.withColumn(
                "date_created", when(~length_check.broken, col("date_created"))
            )
        checks = [*build_wage_checks("statewide", "state_wage"), length_check]
        valid_df, rejected_df = self.screen(STATE_WAGES, lines_df, checks)
        wages_df = valid_df.withColumnRenamed("state_wage", "wage_that_year")
        stored_df = self.warehouse.read(STATE_WAGES)
        self._append(
            STATE_WAGES, select_new_rows(wages_df, stored_df, STATE_WAGES.key, "line")
        )
        return TableLoadResult(STATE_WAGES, lines_df, rejected_df)

    def load_county_wages(self, cells_df: DataFrame) -> TableLoadResult:
        """Insert the first valid cell for each new wage key."""
        input_df = filter_loadable_cells(cells_df, self.profile)
        with_county_df = self.locate_cells(input_df)
        if not self.profile.rejects_unmatched_wages:
            with_county_df = with_county_df.dropna(subset="county_id")
        joined_df, year_fk_check = no_parent(
            with_county_df, "year", self.warehouse.read(STATE_WAGES)
        )
        checks = [
            build_header_match_check(),
            *build_wage_checks("figure", "wage"),
            year_fk_check,
        ]
        valid_df, rejected_df = self.screen(COUNTY_WAGES, joined_df, checks)
        wages_df = valid_df.withColumn("wage_for_county", col("wage").cast("bigint"))
        stored_df = self.warehouse.read(COUNTY_WAGES)
        order_by = struct(*self.profile.wage_order)
        self._append(
            COUNTY_WAGES,
            select_new_rows(wages_df, stored_df, self.profile.wage_key, order_by),
        )
        return TableLoadResult(COUNTY_WAGES, input_df, rejected_df)

    def screen(
        self, table: Table, input_df: DataFrame, checks: Sequence[Check]
    ) -> tuple[DataFrame, DataFrame]:
        """Quarantine the rows that fail a check and return the valid and rejected rows.

        The input is materialized once, and both outputs are derived from that result.
        """
        return self._set_aside(table, materialize(input_df, table.name), checks)

    def choose_records(
        self,
        cleaned_df: DataFrame,
        feed: Feed,
        arrival: Sequence[str],
        pick: RowSelector,
        only_new: bool = False,
    ) -> RecordSelection:
        """Validate like ``screen``, using ``pick`` to deduplicate valid records by facility key.

        The feed is scanned and shuffled once. Each invalid record forms its own group in the
        deduplication aggregate, the anti-join against stored keys reuses that partitioning, and
        both outputs are derived from the much smaller result.
        """
        table = FACT_TABLES[feed]
        order_by = struct(*arrival)
        checks = table.checks()
        records_df = to_fact_rows(cleaned_df, feed, arrival)
        is_invalid = any_check_fails(checks)
        # The padding makes this key too long to collide with that of any valid or stored record.
        synthetic_key = concat(lit(" " * LONG_TEXT_LENGTH), to_json(order_by))
        # Reuse the key column as the grouping key so that valid records don't carry their key twice.
        keyed_df = records_df.withColumns(
            {
                "rejected_key": when(is_invalid, col("ai_combined")),
                "ai_combined": when(is_invalid, synthetic_key).otherwise(
                    col("ai_combined")
                ),
            }
        )
        deduped_df = pick(keyed_df, table.key, order_by)
        if only_new:
            deduped_df = anti_join_stored(
                deduped_df, self.warehouse.read(table), table.key
            )
        has_synthetic_key = too_long("ai_combined", LONG_TEXT_LENGTH).broken
        original_key = when(has_synthetic_key, col("rejected_key")).otherwise(
            col("ai_combined")
        )
        deduped_df = materialize(
            deduped_df.withColumn("ai_combined", original_key).drop("rejected_key"),
            table.name,
        )
        return RecordSelection(
            deduped_df,
            *self._set_aside(table, deduped_df.select(*records_df.columns), checks),
        )

    def locate_records(self, records_df: DataFrame, feed: Feed) -> DataFrame:
        """Add ``county_id`` by looking up each record's ``county``."""
        key_func = (
            self.profile.water_key if feed is WATER_FEED else self.profile.match_key
        )
        return self._locate(records_df, key_func("county"))

    def locate_cells(self, cells_df: DataFrame) -> DataFrame:
        """Add ``county_id`` by looking up each wage cell's ``header``."""
        return self._locate(cells_df, self.profile.match_key("header"))

    def read_back(self, table: Table) -> DataFrame:
        """Read the table, with ``is_new`` flagging the rows written by this load."""
        is_new = col(LOAD_ID).eqNullSafe(self.load_id)
        return self.warehouse.read(table).select(*table.columns, is_new.alias("is_new"))

    def account(self, results: Sequence[TableLoadResult]) -> DataFrame:
        """Return one row of counts per table, reconciling input rows with their outcomes."""
        return union_all_by_name(self._account(result) for result in results)

    def _prepare_addition(
        self, batch: LoadBatch
    ) -> tuple[list[TableLoadResult], list[RecordSelection]]:
        """Load the parent tables and select each feed's new records as independent parallel jobs."""
        feeds = batch.cleaned.items()
        parent_results, *selections = run_concurrently(
            self.warehouse.spark,
            partial(self.load_parents, batch),
            *(
                partial(self._new_records, df, feed, batch.arrival)
                for feed, df in feeds
            ),
        )
        return parent_results, selections

    def _prepare_first_load(
        self, batch: LoadBatch
    ) -> tuple[list[TableLoadResult], list[RecordSelection]]:
        """Like ``_prepare_addition``, but avoid a separate scan of the feeds for county names.

        While the fact tables are empty, the anti-join drops no groups. The deduplication aggregate
        can therefore collect every county name, even those found only in duplicate or rejected
        records.
        """
        spark = self.warehouse.spark
        feeds = batch.cleaned.items()
        pick = partial(first_per_key, also=[collect_set("county").alias("counties")])
        select_new_records = partial(
            self._new_records, arrival=batch.arrival, pick=pick
        )
        # With collect_set, Spark would try hash aggregation first and then fall back to a sort
        # that uses more memory.
        with session_settings(
            spark, {"spark.sql.execution.useObjectHashAggregateExec": False}
        ):
            selections = run_concurrently(
                spark, *(partial(select_new_records, df, feed) for feed, df in feeds)
            )
        counties_by_feed = {
            feed: selection.picked.select(explode("counties").alias("county"))
            for feed, selection in zip(batch.cleaned, selections)
        }
        return self.load_parents(replace(batch, cleaned=counties_by_feed)), selections

    def _new_records(
        self,
        cleaned_df: DataFrame,
        feed: Feed,
        arrival: Sequence[str],
        pick: RowSelector = first_per_key,
    ) -> RecordSelection:
        return self.choose_records(cleaned_df, feed, arrival, pick, only_new=True)

    def _insert_records(
        self, input_df: DataFrame, feed: Feed, selection: RecordSelection
    ) -> TableLoadResult:
        self._append(FACT_TABLES[feed], self.locate_records(selection.accepted, feed))
        return TableLoadResult(FACT_TABLES[feed], input_df, selection.rejected)

    def _set_aside(
        self, table: Table, df: DataFrame, checks: Sequence[Check]
    ) -> tuple[DataFrame, DataFrame]:
        valid_df, rejected_df = screen(df, checks)
        return valid_df, self.warehouse.quarantine(table, self.load_id, rejected_df)

    def _account(self, result: TableLoadResult) -> DataFrame:
        table = result.table
        is_missing_county = (
            isnull("county_id") if table in FACT_TABLES.values() else lit(False)
        )
        stored_kind = (
            when(~col("is_new"), "old")
            .when(is_missing_county, "unplaced")
            .otherwise("placed")
        )
        kinds_df = union_all_by_name(
            [
                result.offered.select(lit("offered").alias("kind")),
                result.rejected.select(lit("rejected").alias("kind")),
                self.read_back(table).select(stored_kind.alias("kind")),
            ]
        )

        def count_rows(*kinds: str) -> Column:
            return count_if(col("kind").isin(*kinds))

        inserted_count = count_rows("placed", "unplaced")
        return kinds_df.agg(
            lit(table.name).alias("table_name"),
            count_rows("old").alias("rows_before"),
            count_rows("offered").alias("offered"),
            count_rows("rejected").alias("rejected"),
            (count_rows("offered") - count_rows("rejected") - inserted_count).alias(
                "skipped"
            ),
            inserted_count.alias("inserted"),
            count_rows("old", "placed", "unplaced").alias("rows_after"),
            count_rows("unplaced").alias("without_county"),
        )

    def _locate(self, df: DataFrame, join_key: Column) -> DataFrame:
        return with_county_id(
            df, join_key, self.warehouse.read(COUNTIES), self.profile.match_key
        )

    def _append(self, table: Table, df: DataFrame) -> None:
        with_load_id_df = df.withColumn(LOAD_ID, lit(self.load_id))
        self.warehouse.append(table, with_load_id_df, check_parents=False)


def read_cleaned_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed from the data directory and clean its records."""
    return clean_records(read_for_cleaning(spark, data_dir, feed), feed)


def read_delivery(spark: SparkSession, data_dir: str) -> LoadBatch:
    """Read the data directory's feeds and wage sheet into a ``LoadBatch``."""
    cleaned_by_feed = {feed: read_cleaned_feed(spark, data_dir, feed) for feed in FEEDS}
    return LoadBatch(cleaned_by_feed, read_wage_sheet(spark, data_dir))


def build_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counties plus the new names from both feeds and the wage headers."""
    loader = Loader(create_working_copy(spark, data_dir, (COUNTIES,)), COMPAT)
    feed_dfs = [read_table(spark, data_dir, feed.table) for feed in FEEDS]
    loader.load_counties(
        get_incoming_county_names(
            feed_dfs, read_wage_sheet(spark, data_dir).headers, COMPAT
        )
    )
    return loader.read_back(COUNTIES)


def load_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored air facilities plus the new ones from the air feed."""
    return _load_single_feed(spark, data_dir, AIR_FEED)


def load_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored water facilities plus the new ones from the water feed."""
    return _load_single_feed(spark, data_dir, WATER_FEED)


def load_state_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored statewide wages plus the new years from the wage sheet."""
    loader = Loader(create_working_copy(spark, data_dir, (STATE_WAGES,)), COMPAT)
    loader.load_state_wages(read_wage_sheet(spark, data_dir).lines)
    return loader.read_back(STATE_WAGES)


def load_county_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wage sheet's years, then its county wages, and return the county wages table."""
    loader = Loader(
        create_working_copy(spark, data_dir, (COUNTIES, STATE_WAGES, COUNTY_WAGES)),
        COMPAT,
    )
    wages = read_wage_sheet(spark, data_dir)
    loader.load_state_wages(wages.lines)
    loader.load_county_wages(wages.cells)
    return loader.read_back(COUNTY_WAGES)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and the wage sheet into the stored tables and return per-table row counts."""
    loader = Loader(create_working_copy(spark, data_dir), COMPAT)
    return loader.account(loader.load_all(read_delivery(spark, data_dir)))


def _load_single_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = FACT_TABLES[feed]
    loader = Loader(create_working_copy(spark, data_dir, (COUNTIES, table)), COMPAT)
    loader.load_feed(read_cleaned_feed(spark, data_dir, feed), feed)
    return loader.read_back(table)
