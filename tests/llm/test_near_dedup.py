import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from countywatch.llm import near_dedup
from countywatch.llm.lsh_forest import LSHForestConfig
from countywatch.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from countywatch.llm.shingles import Shingles
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import disable_broadcast_and_coalesce, assert_same_rows


def shingle_set(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        canonical_index = min(
            clusters[i], key=lambda j: (rows[j][0] is None, rows[j][0] or 0, j)
        )
        yield doc_id, rows[canonical_index][0], len(clusters[i]), link_counts[
            i
        ], i == canonical_index


def make_near_duplicate_rows():
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 150]) for start in range(0, 240, 10)]
    cluster = [
        replace_random_words(generate_text(2, 200), 1 + seed % 4, seed)
        for seed in range(150)
    ]
    pairs = [
        replace_random_words(generate_text(10 + n // 2), n % 2 * (n % 5), n)
        for n in range(80)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(100 + n, 30)}" for n in range(40)
    ]
    # The first two have a Jaccard similarity of exactly 4/5.
    short_texts = ["a b c d e f g h", "a b c d e f g h i", "a b", "a\nb ", "a b c"]
    return make_edge_case_rows() + list(
        enumerate(
            chain + cluster + cluster[:20] + pairs + shared_prefix_texts + short_texts
        )
    )


@pytest.mark.parametrize("tile_rows", [16, 256])
def test_clusters_and_link_counts_match_brute_force(spark, tile_rows):
    rows = make_near_duplicate_rows()
    with disable_broadcast_and_coalesce(spark):
        actual = cluster_near_duplicates(
            create_corpus_df(spark, rows), tile_rows=tile_rows
        ).collect()
    assert_same_rows([row[:5] for row in actual], brute_force_clusters(rows))


def test_clusters_are_unchanged_without_link_counting(spark):
    rows = make_near_duplicate_rows()
    actual = cluster_near_duplicates(
        create_corpus_df(spark, rows), tile_rows=16, count_links=False
    ).collect()
    expected = [(*row[:3], row[4]) for row in brute_force_clusters(rows)]
    assert_same_rows([row[:4] for row in actual], expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts that each join replicates into tiles for verification."""
    original_verify, counts = near_dedup._verify, []

    def spy_verify(tiles, forest):
        counts.append(tiles.count())
        return original_verify(tiles, forest)

    monkeypatch.setattr(near_dedup, "_verify", spy_verify)
    return counts


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, compared):
    rows = [(n, f"{generate_text(1, 300)} Visitor {n}") for n in range(1000)]
    actual = cluster_near_duplicates(
        create_corpus_df(spark, rows), tile_rows=50
    ).collect()
    assert {row[1:4] for row in actual} == {(0, 1000, 999)}
    assert compared[0] < 2 * len(rows)


def test_cross_bucket_links_are_counted_without_pairwise_comparison(spark, compared):
    rows = [(n, replace_random_words(generate_text(1, 300), 1, n)) for n in range(1000)]
    actual = cluster_near_duplicates(
        create_corpus_df(spark, rows), tile_rows=20
    ).collect()
    assert {row[1:4] for row in actual} == {(0, 1000, 999)}
    assert compared[0] < len(rows) / 5


def test_partially_overlapping_texts_are_not_compared_with_dense_cluster(
    spark, compared
):
    excerpt = " ".join(generate_text(1, 300).split()[:200])
    cluster_texts = [f"{generate_text(1, 300)} Visitor {n}" for n in range(600)]
    overlapping_texts = [
        replace_random_words(f"{excerpt} {generate_text(10 + n // 2, 60)}", 1, n)
        for n in range(60)
    ]
    rows = list(enumerate(cluster_texts + overlapping_texts))
    actual = cluster_near_duplicates(
        create_corpus_df(spark, rows), tile_rows=20
    ).collect()
    assert_same_rows([row[:5] for row in actual], brute_force_clusters(rows))
    assert compared[0] < 3 * len(cluster_texts)


def test_dedup_skips_comparing_texts_linked_to_pivot(spark, compared):
    rows = [(n, replace_random_words(generate_text(1, 400), 3, n)) for n in range(1000)]
    deduped_rows = drop_near_duplicates(
        create_corpus_df(spark, rows), tile_rows=20
    ).collect()
    assert [row.doc_id for row in deduped_rows] == [0]
    assert compared[0] < len(rows)


def test_pivot_distance_bounds_hold_for_all_pairs():
    words = generate_text(1, 400).split()
    texts = [
        " ".join(words[start : start + size])
        for start in range(80)
        for size in (204, 150)
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    forest = LSHForestConfig()
    is_linked = forest.similar(shingles.overlaps())
    differences = shingles.differences()
    is_close = forest.surely_similar(*differences)
    is_far = forest.out_of_reach(*differences)
    assert is_close.sum() > 1 and is_far.any()
    assert (forest.like_pivot(*differences) == is_linked[0]).all()
    assert is_linked[is_close][:, is_close].all()
    assert not is_linked[is_far][:, is_linked[0]].any()


def test_dedup_keeps_first_row_of_each_cluster(spark):
    rows = make_edge_case_rows() + [
        (n, replace_random_words(generate_text(n % 3, 300), 1, n)) for n in range(9)
    ]
    documents_df = create_corpus_df(spark, rows)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = [row[:1] for row in brute_force_clusters(rows) if row[-1]]
    assert_same_rows(deduped_df.select("doc_id").collect(), expected)


def test_overlaps_are_exact():
    texts = [text or "" for _, text in make_near_duplicate_rows()[::6]]
    shingle_sets = list(map(shingle_set, texts))
    expected = [[len(left & right) for right in shingle_sets] for left in shingle_sets]
    assert Shingles.of(pa.array(texts), 5).overlaps().tolist() == expected


def test_label_digit_match_rate_estimates_jaccard_similarity():
    texts = [
        text
        for n in range(200)
        for text in (generate_text(n), replace_random_words(generate_text(n), 3, n))
    ]
    digits = Shingles.of(pa.array(texts), 5).labels(32, 0).view(np.uint8)
    shingle_sets = list(map(shingle_set, texts))
    jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    errors = (digits[::2] == digits[1::2]).mean(axis=1) - jaccard
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.03


def test_prefixes_are_shorter_for_text_with_many_neighbours():
    labels = np.zeros((50, 32), np.uint64)
    labels[-1] = 1 << 16
    assert LSHForestConfig().lone_depth == 6
    assert not LSHForestConfig().candidates(labels[-2:])[0, -1]
    assert LSHForestConfig().candidates(labels)[0, -1]


@pytest.mark.parametrize("tile_rows", [16, 256])
def test_recall_holds_for_all_links_of_high_degree_text(spark, tile_rows):
    # With so few trees, the depth tuned for a single link misses 1 in 12 links at the threshold.
    forest = LSHForestConfig(trees=8, recall=0.9)
    hub_text = generate_text(1, 200)
    rows = list(
        enumerate(
            [
                hub_text,
                *(replace_random_words(hub_text, 4, seed) for seed in range(200)),
            ]
        )
    )
    actual = cluster_near_duplicates(
        create_corpus_df(spark, rows), forest, tile_rows
    ).collect()
    assert [row.n_links for row in actual if row.doc_id == 0] == [200]
    assert_same_rows([row[:5] for row in actual], brute_force_clusters(rows))


def test_neighbours_outside_tile_also_shorten_prefixes():
    labels = np.zeros((2, 32), np.uint64)
    labels[-1] = 1 << 16
    assert LSHForestConfig().candidates(labels, neighbours=np.array([50, 0]))[0, -1]


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="more trees"):
        LSHForestConfig(threshold=0.3, trees=4)


def test_empty_table(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).collect() == []
