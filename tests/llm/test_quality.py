import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col, when

from countywatch.definitions import load_sql_definition
from countywatch.llm.quality import assess_quality, document_quality, drop_low_quality
from countywatch.sources.tables import read_table
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NAV_MENU_TEXT = "Home | News | Sport | Weather | Contact."


def compute_expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "#", " ", " ", " ", "\n", "\t"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(400)
    ]
    metrics_df = assess_quality(create_corpus_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows],
    )


def test_query_matches_sql_definition(spark):
    data_dir = get_data_dir("sf0.001")
    metrics_df = document_quality(spark, data_dir).select("doc_id", *METRIC_COLUMNS)
    assert_matches_sql(metrics_df, load_sql_definition("text_measures"), data_dir)


def test_each_rule_removes_matching_lines(spark):
    body = generate_text(1, 240)
    noise_lines = [
        NAV_MENU_TEXT,
        "Read more »",
        "All Rights Reserved.",
        "no sentence here",
        "BUY!! NOW!! CHEAP!!",
    ]
    text = "\n".join([*noise_lines[:2], body, "", *noise_lines[2:]])
    row = assess_quality(create_corpus_df(spark, [(1, text)])).first()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.lost_share == sum(map(len, noise_lines)) / len(text)
    assert (row.kept, row.clean_text) == (True, body + "\n")


def test_rejects_document_when_too_much_text_is_removed(spark):
    menus = "\n".join(
        generate_text(seed, 10).replace(" ", " | ") for seed in range(10, 20)
    )
    row = assess_quality(
        create_corpus_df(spark, [(1, f"{generate_text(1)}\n{menus}")])
    ).first()
    assert (row.base_failed, row.kept) == (False, False)


def test_drop_low_quality_preserves_columns_and_cleans_text(spark):
    documents_df = create_corpus_df(
        spark,
        [(1, f"{NAV_MENU_TEXT}\n{generate_text(1)}"), (2, "Too short."), (3, None)],
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert [
        (row.doc_id, row.text, row.n_chars, row.kept) for row in filtered_df.collect()
    ] == [(1, generate_text(1), len(generate_text(1)), "extra")]


def test_filter_decisions_agree_with_labels(spark):
    data_dir = get_data_dir("sf0.01")
    labelled_df = document_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    matches_label = when(~col("base_failed"), col("kept") == (col("quality") == 1))
    assert labelled_df.agg(avg(matches_label.cast("int"))).first()[0] > 0.98


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(document_quality(spark, get_data_dir("sf0.001")))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_empty_table(spark):
    assert drop_low_quality(create_corpus_df(spark, [])).collect() == []
