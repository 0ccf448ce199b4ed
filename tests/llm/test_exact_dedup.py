import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from countywatch.definitions import load_sql_definition
from countywatch.llm import exact_dedup
from countywatch.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    exact_copies,
    group_exact_duplicates,
    merge_sorted_runs,
)
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir

ROWS = make_edge_case_rows() + [
    (n, "hot" if n % 3 == 0 else f"text {n % 200}") for n in range(900)
]


def groups(rows, pick):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, member_ids in ids_by_text.items():
        canonical_id = pick(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        for i, member_id in enumerate(member_ids):
            is_kept = i == member_ids.index(canonical_id)
            yield member_id, canonical_id, len(member_ids), is_kept, hashlib.sha256(
                text.encode()
            ).digest()


@pytest.mark.parametrize(
    ("pick", "fan_in", "run_rows"), [(min, 2, 100), (max, 5, 10**6)]
)
def test_groups_match_reference_implementation(spark, pick, fan_in, run_rows):
    result_df = group_exact_duplicates(
        create_corpus_df(spark, ROWS), pick is max, fan_in, run_rows
    )
    assert_same_rows([row[:5] for row in result_df.collect()], groups(ROWS, pick))


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    result_df = group_exact_duplicates(
        create_corpus_df(spark, ROWS), digest=lambda text: lit(bytes(32))
    )
    assert_same_rows(
        [row[:4] for row in result_df.collect()], [row[:4] for row in groups(ROWS, min)]
    )


def test_fingerprint_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_fingerprint", lambda text, digest: lit(bytes(48))
    )
    with pytest.raises(ValueError, match="different texts"):
        group_exact_duplicates(create_corpus_df(spark, [(1, "a"), (2, "b")]))


def test_merged_runs_are_sorted_and_keep_smallest_id():
    runs = [
        [(b"a", 0, 5, 0, 1), (b"c", 0, 2, 1, 4)],
        [(b"b", 0, 9, 2, 1), (b"c", 1, 0, 3, 1)],
        [(b"a", 0, 3, 4, 2)],
    ]
    assert merge_sorted_runs([np.array(run, ENTRY_DTYPE) for run in runs]).tolist() == [
        (b"a", 0, 3, 4, 3),
        (b"b", 0, 9, 2, 1),
        (b"c", 0, 2, 1, 5),
    ]


def test_dedup_keeps_one_row_per_text_with_all_columns(spark):
    documents_df = create_corpus_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = [(doc_id,) for doc_id, _, _, is_kept, _ in groups(ROWS, min) if is_kept]
    assert_same_rows(deduped_df.select("doc_id").collect(), expected)


def test_query_matches_sql_definition(spark):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(
        exact_copies(spark, data_dir), load_sql_definition("exact_copies"), data_dir
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(create_corpus_df(spark, [])).collect() == []
