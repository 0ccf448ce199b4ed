"""A table with one row per action. The star schema keeps only one row per facility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year
from pyspark.sql.types import StructType

from countywatch.functions.counties import county_key
from countywatch.functions.dates import leading_date
from countywatch.operators.checks import missing, screen
from countywatch.operators.dedup import first_per_key
from countywatch.runtime import new_scratch_path, new_part_name, overwrite_table
from countywatch.sources.tables import read_or_empty, read_combined_feeds
from countywatch.warehouse.store import get_load_partition_dir

ACTION_SCHEMA = (
    "source string, record_id bigint, facility_id string, action string, case_no string, "
    "action_date date, county string, year int"
)
ACTION_KEY = ("facility_id", "action_date", "source", "action", "case_no")


def publish_actions(records_df: DataFrame, output_dir: str, load_id: str) -> DataFrame:
    """Append new, deduplicated actions from the combined feed records and return the full table.

    The table is stored in ``actions``, partitioned by year. Records missing a facility, action or
    date are written to ``quarantine``, overwriting any earlier output for the same ``load_id``.
    """
    spark = records_df.sparkSession
    path = f"{output_dir}/actions"
    schema = StructType.fromDDL(ACTION_SCHEMA)
    parsed_df = records_df.withColumn("action_date", leading_date("action_date_text"))
    valid_df, rejected_df = screen(
        parsed_df, [*map(missing, ("facility_id", "action", "action_date"))]
    )
    overwrite_table(
        rejected_df, f"{output_dir}/quarantine/{get_load_partition_dir(load_id)}"
    )

    incoming_df = first_per_key(
        valid_df.select(*ACTION_KEY, "record_id", "county"), ACTION_KEY, "record_id"
    )
    existing_df = read_or_empty(spark, path, schema)
    join_conditions = [
        incoming_df[name].eqNullSafe(existing_df[name]) for name in ACTION_KEY
    ]
    new_df = incoming_df.join(existing_df, join_conditions, "left_anti").withColumns(
        {"county": county_key("county"), "year": year("action_date")}
    )
    # Rebalance so that small year partitions get one file and large ones are split across tasks.
    rebalanced_df = new_df.select(
        *schema.names, lit(new_part_name()).alias("part")
    ).hint("rebalance", "year")
    # The part name is unique, so dynamic partition overwrite only adds partitions.
    writer = rebalanced_df.write.partitionBy("year", "part").options(
        partitionOverwriteMode="dynamic"
    )
    writer.mode("overwrite").parquet(path)
    return read_or_empty(spark, path, schema).drop("part")


def publish_action_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct actions of both feeds, partitioned by year, and return the table."""
    records_df = read_combined_feeds(spark, data_dir)
    return publish_actions(
        records_df, new_scratch_path(spark, "actions"), load_id="initial"
    )
