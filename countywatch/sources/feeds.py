"""Schemas and field mappings for the air and water enforcement feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOCATION = "city_state_zip"
DOCUMENTS_COLUMN = "documents"
DOCUMENT_TYPE = StructType([StructField("url", StringType())])


@dataclass(frozen=True)
class Feed:
    """The definition of one publisher's dataset of enforcement records."""

    source: str
    dataset: str
    table: str
    fields: tuple[str, ...]
    facility_id: str
    facility_name: str
    address: str
    action: str
    case_no: str | None
    action_date: str
    counted_date: str

    @property
    def text_schema(self) -> StructType:
        """The schema with every field as a string, so that any JSON value can be parsed."""
        return StructType([StructField(name, StringType()) for name in self.fields])

    @property
    def table_schema(self) -> StructType:
        """The raw record schema: an ID in arrival order, the fetch time and the feed's fields."""
        schema = (
            StructType()
            .add("record_id", LongType())
            .add("fetched_at", TimestampNTZType())
        )
        for name in self.fields:
            schema.add(
                name, DOCUMENT_TYPE if name == DOCUMENTS_COLUMN else StringType()
            )
        return schema


AIR_FEED = Feed(
    source="air",
    dataset="air_enforcement",
    table="air_feed",
    fields=(
        "ai",
        "facility_name",
        "county",
        "action_description",
        "achieved_date",
        "addressinfo",
        LOCATION,
        DOCUMENTS_COLUMN,
    ),
    facility_id="ai",
    facility_name="facility_name",
    address="addressinfo",
    action="action_description",
    case_no=None,
    action_date="achieved_date",
    counted_date="achieved_date",
)

WATER_FEED = Feed(
    source="water",
    dataset="water_enforcement",
    table="water_feed",
    fields=(
        "ai_id",
        "ai_name",
        "county",
        "address",
        LOCATION,
        "upload_id",
        "program",
        "enforcement_action",
        "enforcement_action_no",
        "enforcement_action_issued",
        "case_closed",
        "media",
    ),
    facility_id="ai_id",
    facility_name="ai_name",
    address="address",
    action="enforcement_action",
    case_no="enforcement_action_no",
    action_date="enforcement_action_issued",
    counted_date="case_closed",
)

FEEDS = (AIR_FEED, WATER_FEED)
KNOWN_DATASETS = [feed.dataset for feed in FEEDS]


def select_common_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's records to the schema shared by both feeds, tagged with their ``source``."""
    return records.select(
        lit(feed.source).alias("source"),
        "record_id",
        "fetched_at",
        col(feed.facility_id).alias("facility_id"),
        col(feed.facility_name).alias("facility_name"),
        "county",
        col(feed.address).alias("address"),
        LOCATION,
        col(feed.action).alias("action"),
        (col(feed.case_no) if feed.case_no else lit(None).cast("string")).alias(
            "case_no"
        ),
        col(feed.action_date).alias("action_date_text"),
        col(feed.counted_date).alias("counted_date_text"),
    )


def union_feeds(air_df: DataFrame, water_df: DataFrame) -> DataFrame:
    """Union both feeds in the ``select_common_fields`` schema. Supports streaming DataFrames."""
    return select_common_fields(air_df, AIR_FEED).unionByName(
        select_common_fields(water_df, WATER_FEED)
    )
