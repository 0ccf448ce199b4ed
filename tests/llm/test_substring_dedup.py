import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countywatch.llm.substring_dedup import remove_duplicate_substrings
from countywatch.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import disable_broadcast_and_coalesce, assert_same_rows


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols, np.uint64)).tolist() == expected


@pytest.mark.parametrize("max_segments", [3, 256])
def test_substring_dedup_matches_brute_force(spark, max_segments):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=400))
    texts = [
        *(
            f"{generate_text(n, 20)}{passage[: 190 + 3 * n]}{generate_text(50 + n, 20)}"
            for n in range(30)
        ),
        *(replace_random_words(generate_text(1, 300), 4, seed) for seed in range(5)),
        *(f"<{passage[::-1][:199]}>", f"({passage[::-1][:199]})"),
        *(f"<{passage.upper()[:200]}>", f"({passage.upper()[:200]})"),
        *(passage[200:300], passage[300:], passage[200:]),
        f"{generate_text(2, 50)} and again {generate_text(2, 50)}",
        *("z" * 200, "y" * 201, "na " * 300),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    with disable_broadcast_and_coalesce(spark):
        actual = remove_duplicate_substrings(
            create_corpus_df(spark, rows), max_segments=max_segments
        ).collect()
    assert_same_rows(actual, brute_force_substring_dedup(rows, 200))


@pytest.mark.parametrize("length", [8, 21])
def test_short_windows_over_a_small_alphabet(spark, length):
    rng = random.Random(length)
    alphabet = "\0abcd" if length == 8 else "\0a"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(300)))) for n in range(150)
    ]
    actual = remove_duplicate_substrings(
        create_corpus_df(spark, rows), length, max_segments=100
    ).collect()
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_corpus_df(spark, [])).collect() == []
