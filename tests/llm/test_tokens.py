"""Tests for chunked byte-level BPE encoding and incremental token counting."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countywatch.llm import token_tree
from countywatch.llm.byte_pairs import PRE_TOKEN_PATTERN
from countywatch.llm.chunk_encoding import decode_documents, encode_documents
from countywatch.llm.token_counts import (
    apply_edits,
    count_tokens,
    masked_token_counts,
    attach_edits,
)
from countywatch.llm.token_tree import Edit, TokenTree
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

# Fragments whose pre-tokenization depends most on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    "'",
    "'",
    "l",
    "ll",
    "s",
    "r",
    "e",
    " ",
    " ",
    "  ",
    "\n",
    "1",
    "!",
    "é",
    "😀",
    "a" * 30,
]


def generate_edge_case_text(rng, fragment_limit):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit)))


@settings(max_examples=300, deadline=None, database=None)
@given(
    text=st.text(st.characters(max_codepoint=0x5FF), max_size=60)
    | st.text("ab ", max_size=300)
)
def test_pre_token_encoding_matches_whole_text_encoding(vocabulary, encode_whole, text):
    assert vocabulary.encode(PRE_TOKEN_PATTERN.findall(text)).tolist() == encode_whole(
        text
    )


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(7, 3), (24, 8), (32_768, 256)])
def test_chunked_encoding_matches_whole_text_encoding(
    spark, ranks_path, encode_whole, chunk_chars, overlap
):
    rng = random.Random(overlap)
    rows = [(n, generate_edge_case_text(rng, 120)) for n in range(300)]
    rows += [
        row for row in make_edge_case_rows() if len(row[1] or "") < 1000 * chunk_chars
    ]
    encoded_df = encode_documents(
        create_corpus_df(spark, rows), ranks_path, chunk_chars, overlap
    )
    expected = [(doc_id, encode_whole(text or "")) for doc_id, text in rows]
    assert_same_rows(encoded_df.collect(), expected)


def test_encode_decode_round_trip(spark, ranks_path):
    decoded_df = decode_documents(
        encode_documents(create_corpus_df(spark, make_edge_case_rows()), ranks_path),
        ranks_path,
    )
    expected = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(decoded_df.collect(), expected)


def test_decodes_edge_case_token_ids(spark, ranks_path, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xf0"]
    rows = [
        (1, None),
        (2, []),
        (3, [lead_byte_id]),
        (4, [0, 10**6]),
        (5, [None]),
        (6, [-1]),
    ]
    decoded_df = decode_documents(
        create_df(spark, rows, "doc_id long, ids array<int>"), ranks_path
    )
    assert dict(decoded_df.collect()) == {
        1: None,
        2: b"",
        3: b"\xf0",
        4: None,
        5: None,
        6: None,
    }


@pytest.mark.parametrize("leaf_pieces", [1, 3, 16])
def test_tree_counts_stay_exact_after_repeated_edits(
    vocabulary, encode_whole, monkeypatch, leaf_pieces
):
    monkeypatch.setattr(token_tree, "LEAF_PIECES", leaf_pieces)
    rng = random.Random(leaf_pieces)
    for _ in range(400):
        text = generate_edge_case_text(rng, rng.choice((2, 10, 150)))
        tree = TokenTree.of(text, vocabulary)
        for _ in range(6):
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(5)))
            edits = [
                Edit(
                    start,
                    min(end, start + rng.choice((0, 1, 3, 999))),
                    generate_edge_case_text(rng, 9),
                )
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            text, _ = tree.edit(text, edits, vocabulary)
            assert tree.n_tokens == len(encode_whole(text))
            assert tree.leaves.sum(axis=0).tolist() == [len(text), tree.n_tokens]


def test_edit_reencodes_only_nearby_text(vocabulary):
    text = generate_text(1, 20_000)
    _, n_chars_encoded = TokenTree.of(text, vocabulary).edit(
        text, [Edit(5000, 5004, "new")], vocabulary
    )
    assert n_chars_encoded < 300


def test_applies_edits_to_persisted_trees(spark, ranks_path, encode_whole, tmp_path):
    rows = [*make_edge_case_rows(), (1, "It's a fine day")]
    count_tokens(create_corpus_df(spark, rows), ranks_path).write.parquet(
        str(tmp_path / "trees")
    )
    edits = [
        *[(1, 7, 11, "rainy")] * 2,
        *[(1, 9, 12, "overlaps"), (1, 3, 1, "reversed"), (1, None, 1, "nowhere")],
        *[
            (1, 2, 4, None),
            (1, 99, 100, "!"),
            (-1, 0, 0, "from nothing"),
            (None, 0, 1, "no id"),
        ],
    ]
    edits = create_df(
        spark, edits, "doc_id long, start long, end long, replacement string"
    )
    trees_with_edits_df = attach_edits(
        spark.read.parquet(str(tmp_path / "trees")), edits
    )
    actual = (
        apply_edits(trees_with_edits_df, ranks_path)
        .drop("tree", "n_chars_encoded")
        .collect()
    )

    expected_changes = {1: ("It a rainy day!", 3, 3), -1: ("from nothing", 1, 0)}
    expected = []
    for doc_id, old_text in rows:
        new_text, *edit_counts = expected_changes.get(doc_id, (old_text or "", 0, 0))
        n_tokens = (len(encode_whole(text or "")) for text in (new_text, old_text))
        expected.append((doc_id, new_text, *n_tokens, *edit_counts))
    assert_same_rows(actual, expected)


def test_token_counts_before_and_after_masking(spark, encode_whole, tmp_path):
    # The email address is synthetic.
    text = f"{generate_text(1)} mara@example.org {generate_text(2)}"
    create_corpus_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    masked_text = text.replace("mara@example.org", "[EMAIL]")
    assert_same_rows(
        masked_token_counts(spark, str(tmp_path)).drop("n_chars_encoded").collect(),
        [(1, len(encode_whole(text)), 1, len(encode_whole(masked_text))), (2, 0, 0, 0)],
    )


def test_empty_table(spark, ranks_path):
    documents_df = create_corpus_df(spark, [])
    assert (
        decode_documents(
            encode_documents(documents_df, ranks_path), ranks_path
        ).collect()
        == []
    )
    assert count_tokens(documents_df, ranks_path).collect() == []
