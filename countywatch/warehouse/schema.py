"""Warehouse table definitions: columns, keys, length limits and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from countywatch.operators.checks import Check, missing, too_long
from countywatch.sources.feeds import AIR_FEED, WATER_FEED

SHORT_TEXT_LENGTH = 50
LONG_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Field:
    """A column definition. Setting ``parent`` makes it a foreign key to that table's same-named key."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def checks(self) -> list[Check]:
        """Return the row-level checks for required values and maximum lengths."""
        required_checks = [
            missing(field.name) for field in self.fields if field.required
        ]
        length_limited_fields = [field for field in self.fields if field.max_length]
        return required_checks + [
            too_long(field.name, field.max_length) for field in length_limited_fields
        ]


def _string_field(
    name: str, max_length: int = LONG_TEXT_LENGTH, required: bool = False
) -> Field:
    return Field(name, StringType(), required, max_length)


COUNTIES = Table(
    "counties",
    key=("county_id",),
    fields=(
        Field("county_id", LongType(), required=True),
        _string_field("county_name", SHORT_TEXT_LENGTH, required=True),
        _string_field("state", SHORT_TEXT_LENGTH, required=True),
    ),
)

STATE_WAGES = Table(
    "state_wages",
    key=("year",),
    fields=(
        Field("year", IntegerType(), required=True),
        Field("wage_that_year", IntegerType(), required=True),
        _string_field("date_created", SHORT_TEXT_LENGTH),
    ),
)

COUNTY_WAGES = Table(
    "county_wages",
    key=("county_id", "year"),
    fields=(
        Field("wage_for_county", LongType(), required=True),
        Field("year", IntegerType(), required=True, parent=STATE_WAGES),
        Field("county_id", LongType(), required=True, parent=COUNTIES),
    ),
)

AIR = Table(
    "air_enforcements",
    key=("ai_combined",),
    fields=(
        _string_field("ai_combined", required=True),
        _string_field("achieved_date"),
        _string_field("action_description"),
        _string_field("address"),
        _string_field("city", SHORT_TEXT_LENGTH),
        Field("zip_code", IntegerType()),
        Field("county_id", LongType(), parent=COUNTIES),
        _string_field("documents"),
    ),
)

WATER = Table(
    "water_enforcements",
    key=("ai_combined",),
    fields=(
        _string_field("ai_combined", required=True),
        _string_field("upload_id"),
        _string_field("address"),
        _string_field("city"),
        _string_field("program"),
        _string_field("enforcement_action"),
        _string_field("enforcement_number"),
        Field("zip_code", IntegerType()),
        Field("county_id", LongType(), parent=COUNTIES),
        _string_field("enforcement_action_issued"),
        _string_field("case_closed"),
        _string_field("media"),
    ),
)

OVERVIEW = Table(
    "overview",
    key=(),
    fields=(
        _string_field("county", SHORT_TEXT_LENGTH),
        Field("year", IntegerType(), required=True),
        Field("total_enforcements", IntegerType(), required=True),
        Field("average_wage", DoubleType()),
    ),
)

PARENT_TABLES = (COUNTIES, STATE_WAGES)
CHILD_TABLES = (AIR, WATER, COUNTY_WAGES)
BASE_TABLES = PARENT_TABLES + CHILD_TABLES

FACT_TABLES = {AIR_FEED: AIR, WATER_FEED: WATER}

# Per feed, maps warehouse column names to their names in the cleaned records where they differ.
CLEANED_COLUMN_NAMES = {
    AIR_FEED: {"address": "addressinfo", "zip_code": "zip"},
    WATER_FEED: {"enforcement_number": "enforcement_action_no", "zip_code": "zip"},
}
