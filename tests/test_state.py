"""Test streaming state tables and versioned outputs."""

from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error

from countywatch.streaming import state
from countywatch.streaming.state import StateTable
from tests.support import (
    disable_broadcast_and_coalesce,
    assert_same_rows,
    create_df,
    get_downstream_operators,
)

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return partial(
        StateTable, spark, str(tmp_path / "the state"), SCHEMA, ["key"], buckets=3
    )


def create_key_value_df(spark, keys, value):
    return create_df(spark, [(str(key), value) for key in keys], SCHEMA)


def test_lookups_prune_buckets_and_avoid_shuffling_or_sorting_state(spark, table):
    table(0).append(create_key_value_df(spark, range(30), 0))
    with disable_broadcast_and_coalesce(spark):
        batch_df = create_key_value_df(spark, (7, 7, 99), 1)
        assert_same_rows(table(1).unknown(batch_df).collect(), [("99", 1)])
        assert "Exchange" not in get_downstream_operators(
            table(1).unknown(batch_df), "countywatch_state"
        )
        matched_df = table(1).matching(create_key_value_df(spark, [7], 1))
        assert_same_rows(matched_df.collect(), [("7", 0)])
        assert not {"Exchange", "Sort"} & get_downstream_operators(
            matched_df, "countywatch_state"
        )
    assert len(table(1)._buckets_of(create_key_value_df(spark, [7], 1))) == 1


def test_replace_rewrites_only_affected_buckets_and_is_idempotent_on_replay(
    spark, table
):
    table(0).replace(create_key_value_df(spark, range(30), 0))
    for _ in range(2):
        snapshot = table(1)
        stored_df = snapshot.matching(create_key_value_df(spark, [7], 0))
        snapshot.replace(stored_df.withColumn("value", col("value") + 1))
    assert_same_rows(
        table().read().collect(), [(str(key), int(key == 7)) for key in range(30)]
    )
    assert sum(old != new for old, new in zip(table(1).parts, table().parts)) == 1


def test_appended_parts_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(state, "MAX_PARTS", 2)
    for batch_id in range(4):
        table(batch_id).append(create_key_value_df(spark, range(20), batch_id))
    assert max(map(len, table().parts)) == 2
    assert table().read().distinct().count() == table().read().count() == 80
    assert table().matching(create_key_value_df(spark, range(20), 0)).count() == 80


def test_failed_batch_is_not_committed(spark, table):
    table(0).append(create_key_value_df(spark, [1], 0))
    failing_df = (
        create_key_value_df(spark, [2], 1)
        .repartition(2)
        .withColumn("value", raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        table(1).append(failing_df)
    assert_same_rows(table().read().collect(), [("1", 0)])
