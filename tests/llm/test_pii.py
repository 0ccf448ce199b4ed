"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest

from countywatch.llm.lstm_crf import BiLstmCrf
from countywatch.llm.pii import SPANS_DDL, detect_pii, mask_pii, train_tagger
from countywatch.llm.pii_examples import synthesize_examples
from countywatch.llm.pii_patterns import Span, mask_spans, find_pattern_spans
from countywatch.llm.pii_tagger import SpanCandidate, Tagger, resolve_overlaps
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

OBFUSCATED_EMAIL = "mara [at] example [dot] org"


@pytest.fixture(scope="module")
def tagger():
    return Tagger.train(
        synthesize_examples([generate_text(seed) for seed in range(50)], 16_000)
    )


def predict_spans(tagger, texts):
    candidates = tagger.propose(texts)
    return [
        sorted(resolve_overlaps(text, candidates.get(i, []), [], tagger.shortest))
        for i, text in enumerate(texts)
    ]


def make_small_network():
    random_weights = np.random.default_rng(1).normal
    return BiLstmCrf(
        *(
            random_weights(size=param.shape)
            for param in BiLstmCrf.initial(5, 2, 3, 4, 0)
        )
    )


def test_linear_time_patterns_match_reference_regexes():
    reference_patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
    }
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(
            rng.choices(["a", "_", "@", ".", ".1", ".1", "25", "0", "-", " "], k=25)
        )
        expected = {
            Span(*match.span(), kind)
            for kind, pattern in reference_patterns.items()
            for match in re.finditer(pattern, text)
            if kind == "email" or max(map(int, match[0].split("."))) <= 255
        }
        assert {
            span for span in find_pattern_spans(text) if span.kind in reference_patterns
        } == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 4111-1111 1111 1111.", [(2, 21, "card")]),
        ("4111 1111 1111 1112", []),
        ("4111 1111 1111 1111 0000", []),
        ("+1 (555) 555-0100", [(0, 17, "phone")]),
        ("+1 555-0100", []),
        ("999.1.2.3.4", []),
        ("10.0.0.1@example.org", [(0, 20, "email"), (0, 8, "ip")]),
        pytest.param("9" * 100_000 + ".1.1.1 @", [], id="long"),
    ],
)
def test_pattern_matches_are_validated(text, expected):
    assert find_pattern_spans(text) == expected


def test_gradients_match_finite_differences():
    network = make_small_network()
    symbols = np.random.default_rng(2).integers(5, size=(5, 2))
    tags = np.array([[0, 1, 2, 0, 3], [3, 4, 4, 1, 0]]).T
    loss, gradients = network.gradients(symbols, tags)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            assert (network.gradients(symbols, tags)[0] - loss) * 1e7 == pytest.approx(
                gradient[index], abs=1e-3
            )
            weights[index] -= 1e-7


def test_viterbi_matches_exhaustive_search():
    network = make_small_network()
    scores = np.random.default_rng(3).normal(size=(4, 5, 60))
    scores[:, 0] += np.linspace(0, 8, 60)
    paths = np.array(list(itertools.product(range(5), repeat=4)))
    padded_paths = np.pad(paths, ((0, 0), (1, 1)))
    path_scores = scores[np.arange(4), paths].sum(axis=1)
    path_scores += network.moves[padded_paths[:, :-1], padded_paths[:, 1:]].sum(
        axis=1, keepdims=True
    )
    assert (
        network.decode(scores).T.tolist() == paths[path_scores.argmax(axis=0)].tolist()
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, labels = zip(
        *synthesize_examples(
            [generate_text(seed) for seed in range(50, 99)], 1500, seed=7
        )
    )
    predictions = predict_spans(tagger, texts)
    true_positives = sum(
        len(set(spans) & set(true_spans))
        for spans, true_spans in zip(predictions, labels)
    )
    assert (
        true_positives / sum(map(len, predictions)) > 0.95
        and true_positives / sum(map(len, labels)) > 0.95
    )


def test_detects_spans_across_window_boundaries(tagger):
    starts = range(tagger.window - 2 * tagger.overlap, tagger.window + 10)
    texts = [
        f"{generate_text(1)[-start:]} {OBFUSCATED_EMAIL} {generate_text(2)}"
        for start in starts
    ]
    expected = [
        [(start + 1, start + 1 + len(OBFUSCATED_EMAIL), "email")] for start in starts
    ]
    assert predict_spans(tagger, texts) == expected


def test_resolve_overlaps_maximizes_score_and_respects_fixed_spans():
    candidates = [
        SpanCandidate(Span(0, 20, "card"), 5, False),
        SpanCandidate(Span(0, 10, "phone"), 3, False),
        SpanCandidate(Span(10, 20, "ip"), 3, False),
        SpanCandidate(Span(30, 40, "ip"), 9, False),
        SpanCandidate(Span(50, 70, "email"), 1, True),
        SpanCandidate(Span(60, 80, "email"), 1, True),
        SpanCandidate(Span(90, 99, "card"), 9, True),
    ]
    selected = resolve_overlaps("-" * 100, candidates, [Span(39, 45, "card")])
    assert sorted(selected) == [(0, 10, "phone"), (10, 20, "ip"), (50, 80, "email")]


def test_tagger_extends_pattern_matches_without_false_positives(spark, tagger):
    text = f"bade {OBFUSCATED_EMAIL} figo 10.1.2.3 luma (555) 555-0100 nepi."
    result_df = detect_pii(
        create_corpus_df(spark, [*make_edge_case_rows(), (1, text)]), tagger
    )
    ip_span = (38, 46, "ip")
    expected = (1, [ip_span], [(5, 32, "email"), ip_span, (52, 66, "phone")])
    assert_same_rows(
        result_df.collect(),
        [expected, *((doc_id, [], []) for doc_id, _ in make_edge_case_rows())],
    )


def test_masking_preserves_all_rows_and_columns(spark, tagger):
    documents_df = create_corpus_df(
        spark, [(1, f"bade {OBFUSCATED_EMAIL} figo 10.1.2.3."), (None, None)]
    )
    masked_df = mask_pii(documents_df, tagger)
    assert masked_df.columns == documents_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text", "n_chars", "spans").collect(),
        [(1, "bade [EMAIL] figo [IP].", 23, "extra"), (None, "", 0, "extra")],
    )
    assert mask_pii(create_corpus_df(spark, []), tagger).collect() == []


def test_overlapping_spans_share_a_placeholder():
    assert mask_spans("abcdef", [Span(1, 3, "ip"), Span(2, 5, "card")]) == "a[IP]f"


def test_trains_tagger_from_labelled_spans(spark):
    def make_labelled_row(seed):
        prefix = generate_text(seed, 5 + seed % 30) + " "
        code = f"ext~{10_000 + 37 * seed}"
        return f"{prefix}{code} {generate_text(-seed, 12)}", [
            (len(prefix), len(prefix + code), "badge")
        ]

    rows = [
        *map(make_labelled_row, range(300)),
        (None, None),
        ("", []),
        ("bade", [(0, 99, None), None]),
    ]
    schema = f"text string, spans {SPANS_DDL}"
    custom_tagger = train_tagger(
        create_df(spark, rows, schema), max_examples=600, steps=120
    )
    texts, spans = zip(*map(make_labelled_row, range(300, 320)))
    assert predict_spans(custom_tagger, texts) == list(spans)
    with pytest.raises(ValueError, match="no labelled text"):
        train_tagger(create_df(spark, [], schema))
