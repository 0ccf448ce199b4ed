"""Incremental token counts that are updated after edits without re-encoding whole documents.

``count_tokens`` builds a ``TokenTree`` for each document, serialized as a binary column that can be
stored with the corpus. ``apply_edits`` then re-encodes only the regions affected by edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct

from countywatch.llm.batches import Batches, split_batches_by_size
from countywatch.llm.byte_pairs import VOCABULARY_FILE, load_vocabulary, broadcast_ranks
from countywatch.llm.corpus import read_documents, texts, resolve_tokenizer_path
from countywatch.llm.pii_patterns import find_pattern_spans, placeholder
from countywatch.llm.token_tree import Edit, TokenTree

TOKENIZE_BATCH_BYTES = 1 << 21
TOKEN_COUNT_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``tree`` and ``n_tokens`` for every row, including duplicates.

    Null text is replaced with an empty string, which has zero tokens.
    """
    ranks = broadcast_ranks(documents.sparkSession, ranks_path)

    def tokenize_batches(batches: Batches) -> Batches:
        vocabulary = load_vocabulary(ranks.value)
        for batch in split_batches_by_size(batches, "text", TOKENIZE_BATCH_BYTES):
            trees = [
                TokenTree.of(text, vocabulary) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | _serialize_trees(trees)
            )

    return texts(documents).mapInArrow(tokenize_batches, TOKEN_COUNT_SCHEMA)


def attach_edits(token_counts: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect the edits for each ``doc_id`` and join them as an ``edits`` array column.

    The ``edits`` table has one row per edit, with ``doc_id``, ``start``, ``end`` and
    ``replacement``. Edits are deduplicated, and those with a null or unmatched id are ignored.
    """
    distinct_edits = (
        collect_set(struct("start", "end", "replacement"))
        .cast(EDITS_TYPE)
        .alias("edits")
    )
    return token_counts.drop("edits").join(
        edits.groupBy("doc_id").agg(distinct_edits), "doc_id", "left"
    )


def apply_edits(
    token_counts: DataFrame,
    ranks_path: str,
    edit_fn: Callable[[str], list[Edit]] | None = None,
) -> DataFrame:
    """Apply each row's ``edits`` and return updated ``count_tokens`` columns, so calls can chain.

    Edit positions are code point offsets into the original text and are clamped to its bounds. A
    null replacement deletes the span. Edits that have a null position, have ``start > end`` or
    overlap an earlier edit are counted in ``n_skipped``, and the rest in ``n_edits``.
    ``n_tokens_before`` is the previous count, and ``n_chars_encoded`` is the number of characters
    that were re-encoded.

    If given, ``edit_fn`` derives the edits from each text within the task, and the ``edits``
    column is not used.
    """
    ranks = broadcast_ranks(token_counts.sparkSession, ranks_path)

    def edit_batches(batches: Batches) -> Batches:
        vocabulary = load_vocabulary(ranks.value)
        for batch in split_batches_by_size(batches, "text", TOKENIZE_BATCH_BYTES):
            trees, results = [], []
            for row in batch.to_pylist():
                raw_edits = (
                    edit_fn(row["text"]) if edit_fn else _parse_edits(row["edits"])
                )
                edits = _normalize_edits(raw_edits, len(row["text"]))
                trees.append(TokenTree.from_bytes(row["tree"]))
                text, n_chars_encoded = trees[-1].edit(row["text"], edits, vocabulary)
                results.append(
                    (text, len(edits), len(raw_edits) - len(edits), n_chars_encoded)
                )
            edited_texts, *metrics = map(list, zip(*results))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": edited_texts}
                | _serialize_trees(trees)
                | {"n_tokens_before": batch["n_tokens"]}
                | dict(zip(("n_edits", "n_skipped", "n_chars_encoded"), metrics))
            )

    metrics_schema = (
        ", n_tokens_before long, n_edits long, n_skipped long, n_chars_encoded long"
    )
    input_cols = ["doc_id", "text", "tree", "n_tokens", *([] if edit_fn else ["edits"])]
    return token_counts.select(*input_cols).mapInArrow(
        edit_batches, TOKEN_COUNT_SCHEMA + metrics_schema
    )


def _parse_edits(edits: list[dict | None] | None) -> list[Edit]:
    return [Edit(*map((edit or {}).get, Edit._fields)) for edit in edits or []]


def _normalize_edits(raw_edits: Iterable[Edit], text_length: int) -> list[Edit]:
    def clamp(position: int) -> int:
        return min(max(position, 0), text_length)

    valid_edits = (
        Edit(clamp(start), clamp(end), replacement or "")
        for start, end, replacement in raw_edits
        if None not in (start, end) and start <= end
    )
    edits: list[Edit] = []
    for edit in sorted(valid_edits):
        if not edits or edits[-1].end <= edit.start:
            edits.append(edit)
    return edits


def _serialize_trees(trees: list[TokenTree]) -> dict[str, list]:
    return {
        "tree": [tree.to_bytes() for tree in trees],
        "n_tokens": [tree.n_tokens for tree in trees],
    }


def _build_masking_edits(text: str) -> list[Edit]:
    return [
        Edit(start, end, placeholder(kind))
        for start, end, kind in find_pattern_spans(text)
    ]


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after PII masking."""
    ranks_path = resolve_tokenizer_path(VOCABULARY_FILE)
    token_counts = count_tokens(read_documents(spark, data_dir), ranks_path)
    return apply_edits(token_counts, ranks_path, _build_masking_edits).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        col("n_tokens").alias("n_tokens_masked"),
        "n_chars_encoded",
    )
