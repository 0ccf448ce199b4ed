"""Test query plan properties that matter on a cluster but do not show up in small results."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from countywatch.analytics.cases import audit_sample
from countywatch.analytics.county_actions import top_facilities_per_county
from countywatch.analytics.cross_media import air_actions_during_water_cases
from countywatch.analytics.sequences import fine_payment_lag
from countywatch.analytics.totals import county_enforcement_trend
from countywatch.ingest.landing import unpivot_wage_files
from countywatch.operators.merge import anti_join_stored_skewed
from countywatch.plans.report_steps import enforcements_in_year
from countywatch.reports.listings import enforcement_summary, overview_report
from countywatch.reports.request_log import first_wage_per_request
from countywatch.runtime import materialize, get_shared_dir
from tests.support import (
    disable_broadcast_and_coalesce,
    get_data_dir,
    get_physical_plan,
)


def get_query_plan(spark, query):
    with disable_broadcast_and_coalesce(spark):
        return get_physical_plan(query(spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        overview_report,
        first_wage_per_request,
        county_enforcement_trend,
        air_actions_during_water_cases,
        fine_payment_lag,
        unpivot_wage_files,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_forced_broadcast_nested_loop_join_or_python_udf(spark, query):
    assert not re.findall(
        "Broadcast|Cartesian|Python|InPandas|InArrow", get_query_plan(spark, query)
    )


def test_overview_prunes_fact_table_columns_and_uses_top_k_sort(spark):
    plan = get_query_plan(spark, overview_report)
    assert "ReadSchema: struct<achieved_date:string,county_id:bigint>" in plan
    assert "ReadSchema: struct<county_id:bigint,case_closed:string>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query", [top_facilities_per_county, audit_sample])
def test_rankings_apply_window_group_limit_before_shuffle(spark, query):
    assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(spark, query))


@pytest.mark.parametrize(
    "query", [enforcements_in_year, enforcement_summary, overview_report]
)
def test_year_filter_is_pushed_down_to_scans(spark, query):
    pushed_filters = "".join(
        re.findall(
            "PushedFilters: .*", get_query_plan(spark, partial(query, year=2016))
        )
    )
    assert "StringStartsWith(achieved_date,2016)" in pushed_filters
    assert "StringStartsWith(case_closed,2016)" in pushed_filters


def test_skewed_anti_join_spreads_new_hot_key_across_partitions(spark):
    incoming_df = spark.range(3000).withColumn("key", least("id", lit(10)))
    with disable_broadcast_and_coalesce(spark):
        new_df = anti_join_stored_skewed(
            incoming_df, spark.range(10).toDF("key"), ["key"], "id"
        )
        partition_sizes = [
            row[1] for row in new_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2990 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
