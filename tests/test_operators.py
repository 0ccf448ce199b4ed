"""Test the generic DataFrame operators against brute-force reference results."""

import itertools
import random

import pytest
from pyspark.sql.functions import (
    collect_list,
    levenshtein,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from countywatch.functions.search import matches_search
from countywatch.operators import similarity
from countywatch.operators.checks import missing, count_nulls, screen, too_long
from countywatch.operators.components import connected_components
from countywatch.operators.dedup import first_per_key, last_per_key
from countywatch.operators.joins import salted_join, substring_join
from countywatch.operators.merge import upsert
from countywatch.operators.ordered import collapse_runs, add_global_row_number
from countywatch.operators.reshape import (
    conform_to_schema,
    name_split_columns,
    split_column,
)
from countywatch.operators.similarity import find_similar_pairs
from tests.support import disable_broadcast_and_coalesce, assert_same_rows, create_df


def test_split_column_infers_column_count_and_uses_literal_delimiter(spark):
    df = create_df(spark, [("a| b|",), ("",), (None,)], "left_right string")
    split_df = name_split_columns(split_column(df, "left_right", "|"), "left_right")
    assert split_df.columns == ["left", "right", "left_right_3"]
    assert_same_rows(
        split_df.collect(), [("a", " b", ""), ("", None, None), (None, None, None)]
    )


def test_conform_to_schema_null_fills_optional_columns_and_raises_on_missing_required(
    spark,
):
    df = create_df(spark, [("7",)], "`a.b` string")
    schema = StructType.fromDDL("number int, note string")
    assert_same_rows(
        conform_to_schema(df, schema, {"number": "a.b"}).collect(), [(7, None)]
    )
    with pytest.raises(ValueError, match="note"):
        conform_to_schema(df, schema, required=["note"])


def test_first_and_last_per_key_keep_whole_rows_including_nulls(spark):
    rows = [("k", 2, "x"), ("k", 1, None), (None, 3, "y")]
    df = create_df(spark, rows, "key string, n int, v string")
    assert_same_rows(
        first_per_key(df, ["key"], "n").collect(), [("k", 1, None), (None, 3, "y")]
    )
    assert_same_rows(
        last_per_key(df, ["key"], "n").collect(), [("k", 2, "x"), (None, 3, "y")]
    )


def test_upsert_uses_null_safe_comparison(spark):
    target_df = create_df(
        spark, [(1, "a"), (2, None), (3, "c"), (4, "d")], "key int, value string"
    )
    updates_df = create_df(
        spark, [(1, None), (2, None), (3, "c"), (5, None)], "key int, value string"
    )
    assert_same_rows(
        upsert(target_df, updates_df, ["key"]).drop("previous").collect(),
        [
            (1, None, "updated"),
            (2, None, "unchanged"),
            (3, "c", "unchanged"),
            (4, "d", "unchanged"),
            (5, None, "inserted"),
        ],
    )


def test_screen_counts_code_points_and_reports_all_rejection_reasons(spark):
    df = create_df(
        spark, [(1, "😀😀"), (None, "abc"), (2, None)], "id int, text string"
    )
    valid_df, rejected_df = screen(df, [missing("id"), too_long("text", 2)])
    assert_same_rows(valid_df.collect(), [(1, "😀😀"), (2, None)])
    assert_same_rows(
        rejected_df.collect(), [(None, "abc", "id: missing; text: too_long")]
    )


def test_count_nulls_handles_nan_and_empty_input(spark):
    df = create_df(
        spark,
        [(float("nan"), ""), (None, None), (1.0, "nan")],
        "x double, `y.z` string",
    )
    assert_same_rows(count_nulls(df).collect(), [("x", 3, 2), ("y.z", 3, 1)])
    assert_same_rows(count_nulls(df.limit(0)).collect(), [("x", 0, 0), ("y.z", 0, 0)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, how):
    keys = [0] * 600 + [None] * 50 + list(range(1, 100))
    skewed_df = create_df(spark, enumerate(keys), "id int, key int")
    lookup_rows = [(0, "hot"), (5, "a"), (5, "b"), (None, "never")]
    lookup_df = create_df(spark, lookup_rows, "key int, value string")
    with disable_broadcast_and_coalesce(spark):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
        assert_same_rows(
            joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
        )
        assert (
            joined_df.filter("key = 0").select(spark_partition_id()).distinct().count()
            > 1
        )


def test_substring_join_matches_filtered_cross_join(spark):
    rng = random.Random(2)

    def create_random_text_df(alphabet, column):
        texts = {"".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(150)}
        return create_df(spark, [(text,) for text in texts], f"{column} string")

    searches_df = create_random_text_df("aAbé%_\\", "text")
    names_df = create_random_text_df("aabBÉ%_\\", "name")
    expected = searches_df.join(names_df, matches_search("name", "text")).collect()
    assert len(expected) > 1000
    assert_same_rows(
        substring_join(searches_df, "text", names_df, "name").collect(), expected
    )


def test_global_row_number_follows_code_point_order_across_partitions(spark):
    names = [f"{prefix}{i}" for prefix in "aZé\uffee😀" for i in range(40)]
    with disable_broadcast_and_coalesce(spark):
        df = create_df(spark, [(name,) for name in names], "name string")
        numbered_rows = add_global_row_number(df, ["name"], "number").collect()
    assert_same_rows(numbered_rows, zip(sorted(names), itertools.count(1)))


@pytest.mark.parametrize("min_hot_rows", [1, 10_000], ids=["sliced", "whole"])
def test_collapse_runs_matches_sequential_scan_per_key(spark, min_hot_rows):
    rng = random.Random(3)
    rows = []
    for step in range(900):
        key = rng.choice(["steady", "restless", f"rare-{rng.randrange(40)}"])
        value = step // 400 if key == "steady" else rng.choice([0, 0, 1, None])
        rows.append((key, step**3, value))

    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])]
        for run_number, (run, next_run) in enumerate(
            itertools.zip_longest(runs, runs[1:]), start=1
        ):
            boundaries = (run[0][1],), (run[-1][1],), next_run and (next_run[0][1],)
            expected.append((key, run_number, run[0][2], len(run), *boundaries))

    rng.shuffle(rows)
    unordered_df = create_df(spark, rows, "key string, step bigint, v int")
    runs_df = collapse_runs(unordered_df, ["key"], "step", ["v"], min_hot_rows)
    assert_same_rows(runs_df.collect(), expected)


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    chain = [f"chain-{i}" for i in range(120)]
    random.Random(4).shuffle(chain)
    star = ["hub", *(f"spoke-{i}" for i in range(80))]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in star),
        ("a", "b"),
        ("b", "a"),
    ]
    with disable_broadcast_and_coalesce(spark):
        components_df = connected_components(
            create_df(spark, edges, "one string, other string")
        )
        actual = (
            components_df.groupBy("component")
            .agg(sort_array(collect_list("node")))
            .collect()
        )
    assert sorted(row[1] for row in actual) == [["a", "b"], sorted(chain), sorted(star)]


@pytest.mark.parametrize("bucket_size", [2, 10_000], ids=["crowded", "roomy"])
@pytest.mark.parametrize("min_hot_rows", [1, 10_000], ids=["hot", "ordinary"])
def test_find_similar_pairs_matches_brute_force_levenshtein(
    spark, bucket_size, min_hot_rows
):
    rng = random.Random(5)

    def apply_random_edits(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_names = [
        "".join(rng.choices("abé", k=length)) for length in (1, 2, 3, 5, 8, 13, 30, 300)
    ]
    rows = {
        (rng.choice("xy"), apply_random_edits(name))
        for name in base_names
        for _ in range(25)
    }
    for length in range(1, 7):
        rows |= {
            ("all", "".join(chars)) for chars in itertools.product("ab", repeat=length)
        }
    df = create_df(spark, rows, "zip string, name string")
    expected = (
        df.toDF("zip", "a")
        .join(df.toDF("zip", "b"), "zip")
        .withColumn("distance", levenshtein("a", "b"))
        .filter("a < b AND distance <= 2")
        .collect()
    )
    assert len(expected) > 200
    pairs_df = find_similar_pairs(df, "zip", "name", bucket_size, min_hot_rows)
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize(
    "options, hot", [({}, set()), ({"min_hot_rows": 3}, {"large"})]
)
def test_find_similar_pairs_shuffles_signatures_only_for_hot_blocks(
    spark, monkeypatch, options, hot
):
    original_bucket_pairs = similarity._bucket_pairs
    shuffled_blocks = set()

    def spy_bucket_pairs(signatures_df):
        shuffled_blocks.update(row.block for row in signatures_df.collect())
        return original_bucket_pairs(signatures_df)

    monkeypatch.setattr(similarity, "_bucket_pairs", spy_bucket_pairs)
    rows = [("large", "alpha"), ("large", "alpah"), ("large", "omega"), (None, "alpha")]
    rows += [("small", "alpha"), ("small", "alphas"), ("small", None), (None, "alphas")]
    df = create_df(spark, rows * 2, "zip string, name string")
    assert_same_rows(
        find_similar_pairs(df, "zip", "name", **options).collect(),
        [("large", "alpah", "alpha", 2), ("small", "alpha", "alphas", 1)],
    )
    assert shuffled_blocks == hot
