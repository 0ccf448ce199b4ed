"""Detect and mask PII in full texts using regex patterns and a character-level tagger.

The tagger is trained on a bounded number of short examples and is about 15 kB in size. Inference
covers every character of every document and runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    xxhash64,
)

from countywatch.llm.batches import Batches, split_batches_by_size
from countywatch.llm.corpus import (
    draw,
    read_documents,
    text_or_empty,
    texts,
    unpack_with_text,
)
from countywatch.llm.pii_examples import EXAMPLE_CHARS, synthesize_examples
from countywatch.llm.pii_patterns import PII_KINDS, Span, mask_spans
from countywatch.llm.pii_tagger import Tagger

TAGGING_BATCH_BYTES = 1 << 21
PASSAGE_CHARS = 400
SPANS_DDL = "array<struct<start: long, end: long, kind: string>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)


def train_tagger(labelled: DataFrame, max_examples: int = 16_000, **options) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, using the span schema of ``detect_pii``.

    Texts are split into windows with 50% overlap. At most ``max_examples`` are sampled by hash, half
    of them containing a span. Spans may be of any kind, such as names; spans with a null field are
    ignored. Raises ``ValueError`` if there is no text.
    """
    offset, size = col("at"), col("size")
    starts = sequence(lit(0), size - 1, lit(EXAMPLE_CHARS // 2))

    def clip_to_window(span: Column) -> Column:
        return struct(
            greatest(span["start"] - offset, lit(0)).alias("start"),
            least(span["end"] - offset, size - offset, lit(EXAMPLE_CHARS)).alias("end"),
            span["kind"].alias("kind"),
        )

    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    window_spans = F.filter(
        transform(valid_spans, clip_to_window), lambda span: span["start"] < span["end"]
    )
    windows = (
        labelled.select("text", "spans", length("text").alias("size"))
        .filter(size > 0)
        .withColumn("at", explode(starts))
        .select(
            substr("text", offset + 1, lit(EXAMPLE_CHARS)).alias("text"),
            coalesce(window_spans, array()).alias("spans"),
        )
    )
    examples = [
        (text, [Span(*span) for span in spans])
        for condition in (F.size("spans") > 0, F.size("spans") == 0)
        for text, spans in draw(windows.filter(condition), max_examples // 2).collect()
    ]
    if not examples:
        raise ValueError("there is no labelled text to learn from")
    return Tagger.train(examples, **options)


def bootstrap_tagger(
    documents: DataFrame, max_passages: int = 1000, n_examples: int = 16_000, **options
) -> Tagger:
    """Train a tagger without labels, on synthetic examples built from document passages.

    Samples at most ``max_passages`` documents by hash, taking ``PASSAGE_CHARS`` characters of each.
    """
    start = pmod(xxhash64("text"), greatest(length("text") - PASSAGE_CHARS, lit(1))) + 1
    passage = substr("text", start.cast("int"), lit(PASSAGE_CHARS))
    passages = texts(documents).select(passage.alias("text"))
    sampled_passages = [row["text"] for row in draw(passages, max_passages).collect()]
    return Tagger.train(synthesize_examples(sampled_passages, n_examples), **options)


def detect_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, the regex matches (``base_spans``) and all ``spans`` for every row.

    Spans use code point offsets and are ordered by start and kind. Spans added by the tagger never
    overlap any other span. Null and empty texts have no spans. Null ids and duplicate rows are
    preserved.
    """

    def detect_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", TAGGING_BATCH_BYTES):
            span_columns = zip(*tagger.find(batch["text"].to_pylist()))
            columns = [
                batch["doc_id"],
                *(pa.array(spans, SPANS_ARROW_TYPE) for spans in span_columns),
            ]
            yield pa.record_batch(columns, names=["doc_id", "base_spans", "spans"])

    return texts(documents).mapInArrow(
        detect_batches, f"doc_id long, base_spans {SPANS_DDL}, spans {SPANS_DDL}"
    )


def mask_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in the text with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. A null text becomes an empty string.
    """

    def mask_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", TAGGING_BATCH_BYTES):
            raw_texts = batch["text"].to_pylist()
            results = zip(raw_texts, tagger.find(raw_texts))
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "text": [mask_spans(text, spans) for text, (_, spans) in results],
                }
            )

    row = struct("*").withField("text", lit(""))
    rows = documents.select(row.alias("row"), text_or_empty().alias("text"))
    return unpack_with_text(rows.mapInArrow(mask_batches, rows.schema))


def _format_spans(col_name: str) -> Column:
    parts = transform(
        col_name, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and hash of each document's regex matches, and all its spans as a string."""

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    documents = read_documents(spark, data_dir)
    return detect_pii(documents, bootstrap_tagger(documents)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )
