import itertools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from countywatch.llm.bin_evolution import UNASSIGNED, Island
from countywatch.llm.corpus import resolve_tokenizer_path
from countywatch.llm.packing import (
    VOCABULARY_FILE,
    SearchConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df


def generate_triplet_sizes(num_bins):
    """Generate triplets that exactly fill ``num_bins`` bins of 1000, an optimum best fit misses."""
    rng, sizes = random.Random(0), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        sizes += (first, second, 1000 - first - second)
    return sizes


def count_gapless_sequences(pieces, capacity):
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group)
        for _, group in itertools.groupby(
            sorted_pieces, lambda piece: piece.sequence_id
        )
    ]
    for sequence in sequences:
        *offsets, total = itertools.accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return len(sequences)


def test_packing_preserves_token_ids_and_is_near_optimal(spark):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 1 + n % 90)) for n in range(300)
    ]
    rows += [
        (-9, "a " * 255),
        (-10, "a " * 256),
        (-11, "IT'S <|endoftext|>x \u0301 3.14"),
    ]
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE)
    packed_df = pack_pieces(
        tokenize_pieces(create_corpus_df(spark, rows), tokenizer_path, 256), 256
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 256)):
            piece_tokens = token_ids[start : start + 256]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        count_gapless_sequences(pieces, 256)
        <= 1.01 * sum(row[3] for row in expected) / 256
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_genetic_search_beats_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(60)
    (greedy_assignment,) = Island(
        np.array(sizes), 1000, np.random.default_rng(0)
    ).found(1)
    rows = [(size, "old", None) for size in sizes]
    pieces_df = create_df(spark, rows, "length int, offset string, row int")
    packed_rows = pack_pieces(pieces_df, 1000, SearchConfig(births=150)).collect()
    assert sorted(piece.length for piece in packed_rows) == sorted(sizes)
    assert (
        count_gapless_sequences(packed_rows, 1000) <= 64 < greedy_assignment.max() + 1
    )


def test_sequence_ids_do_not_collide_across_shards(spark):
    pieces_df = create_df(
        spark, [(size,) for size in generate_triplet_sizes(100)], "length long"
    )
    packed_rows = pack_pieces(
        pieces_df, 1000, SearchConfig(shard_pieces=40, epochs=2, births=5)
    ).collect()
    assert len(packed_rows) == 300 and count_gapless_sequences(packed_rows, 1000) >= 100


def test_crossover_injects_whole_bins_and_unassigns_displaced_items():
    island = Island(np.array([6, 4] * 4 + [3, 3, 2]), 10, np.random.default_rng(0))
    donor = np.array([0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6])
    receiver = np.array([0, 1, 2, 1, 3, 4, 5, 4, 0, 6, 6])
    child = island.cross(receiver, donor)
    assert child.tolist() == [7, 7, 8, 8, 9, 9, 10, 10, UNASSIGNED, 6, 6]
    assert sorted(island.loads(island.best_fit(child))) == [8, 10, 10, 10, 10]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(create_df(spark, [(5,), (length,)], "length long"), 10)


def test_rejects_tokenizer_that_encodes_spaces(spark):
    with pytest.raises(ValueError, match="space"):
        tokenize_pieces(
            create_corpus_df(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )


def test_empty_table(spark):
    pieces_df = tokenize_pieces(
        create_corpus_df(spark, []), resolve_tokenizer_path(VOCABULARY_FILE)
    )
    assert pack_pieces(pieces_df).collect() == []
