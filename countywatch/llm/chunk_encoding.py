"""Byte-level BPE over overlapping chunks, so that long texts are encoded in parallel.

Each chunk is pre-tokenised independently, so its first boundaries may be wrong. The pattern has no
lookbehind, so once two adjacent chunks agree on a boundary, they agree on all later ones. That
boundary is the split point, stored in ``seam``. Chunks without one, e.g. inside a pre-token longer
than the overlap, are merged and pre-tokenised together. The segments between split points are
encoded, and their token ids are concatenated in order.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
)

from countywatch.llm.batches import (
    Batches,
    lengths_to_offsets,
    runs,
    split_batches_by_size,
)
from countywatch.llm.byte_pairs import (
    LOOKAHEAD,
    PRE_TOKEN_PATTERN,
    VOCABULARY_FILE,
    get_lengths,
    load_vocabulary,
    broadcast_ranks,
)
from countywatch.llm.corpus import (
    ROW_KEY,
    read_documents,
    row_key_columns,
    texts,
    resolve_tokenizer_path,
)
from countywatch.runtime import get_parallelism

ENCODE_BATCH_BYTES = 1 << 21
DECODE_BATCH_TOKENS = 1 << 20
DOCUMENT_KEY = ["doc_id", *ROW_KEY]


def encode_documents(
    documents: DataFrame, ranks_path: str, chunk_chars: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, identical to encoding its text unchunked.

    A null or empty text yields no tokens. Null document ids and duplicate rows are preserved. Texts
    that fit in a single chunk are encoded without a shuffle.
    """
    if not LOOKAHEAD < overlap <= chunk_chars // 2:
        raise ValueError(
            f"the overlap must exceed {LOOKAHEAD} and be half a chunk at most"
        )
    ranks = broadcast_ranks(documents.sparkSession, ranks_path)

    def encode_short_texts(batches: Batches) -> Batches:
        encode = load_vocabulary(ranks.value).encode
        for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            ids = [
                encode(PRE_TOKEN_PATTERN.findall(text))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": _to_arrow_int_lists(ids)}
            )

    text_df = texts(documents)
    is_long = length("text") > chunk_chars
    chunks = _pre_tokenize(
        _split_into_chunks(text_df.filter(is_long), chunk_chars, overlap)
    )
    encoded_long = _encode_segments(_merge_into_segments(chunks), ranks)
    encoded_short = text_df.filter(~is_long).mapInArrow(
        encode_short_texts, "doc_id long, ids array<int>"
    )
    return encoded_short.union(encoded_long)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``ids`` with ``decoded``, the concatenated raw bytes of each row's tokens.

    The bytes may not be valid UTF-8. ``decoded`` is null if ``ids`` is null or has an unknown id.
    """
    ranks = broadcast_ranks(encoded.sparkSession, ranks_path)

    def decode_batches(batches: Batches) -> Batches:
        tokens = load_vocabulary(ranks.value).tokens
        for batch in batches:
            for start, end in runs(
                batch["ids"].offsets.to_numpy()[:-1] // DECODE_BATCH_TOKENS
            ):
                id_lists = batch["ids"][start:end]
                ids = id_lists.flatten().fill_null(-1).to_numpy()
                token_bytes = pa.ListArray.from_arrays(
                    lengths_to_offsets(
                        id_lists.value_lengths().fill_null(0).to_numpy()
                    ),
                    tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))),
                    mask=id_lists.is_null(),
                )
                passthrough = batch[start:end].drop_columns("ids")
                yield passthrough.append_column(
                    "decoded", pc.binary_join(token_bytes, b"")
                )

    encoded = encoded.drop("decoded")
    output_template = encoded.drop("ids").withColumn(
        "decoded", lit(None).cast("binary")
    )
    return encoded.mapInArrow(decode_batches, output_template.schema)


def _split_into_chunks(text_df: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks with ``start`` and ``next_start`` offsets.

    Duplicate rows are deduplicated, and their count is stored in ``copies``.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            row_indices, starts, chunk_texts = zip(
                *(
                    (row_index, start, text[start : start + chunk_chars + overlap])
                    for row_index, text in enumerate(batch["text"].to_pylist())
                    for start in range(0, len(text), chunk_chars)
                )
            )
            key_columns = {
                name: batch[name].take(list(row_indices)) for name in DOCUMENT_KEY
            }
            yield pa.record_batch(key_columns | {"start": starts, "text": chunk_texts})

    keyed_df = text_df.select("doc_id", *row_key_columns(), "text")
    return (
        keyed_df.mapInArrow(
            chunk_batches,
            "doc_id long, row_id long, row_hash long, start long, text string",
        )
        .groupBy(*DOCUMENT_KEY, "start", "text")
        .agg(count("*").alias("copies"))
        .withColumns(
            {"next_start": col("start") + chunk_chars, "overlap": lit(overlap)}
        )
    )


def _pre_tokenize(chunks: DataFrame) -> DataFrame:
    """Add the pre-token ``widths`` and the boundaries in the ``head`` and ``tail`` overlaps."""

    def pre_tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            widths, heads, tails = [], [], []
            for chunk in batch.to_pylist():
                widths.append(get_lengths(PRE_TOKEN_PATTERN.findall(chunk["text"])))
                offsets = lengths_to_offsets(widths[-1])
                stable_offsets = (
                    offsets[offsets + LOOKAHEAD <= len(chunk["text"])] + chunk["start"]
                )
                heads.append(
                    stable_offsets[stable_offsets < chunk["start"] + chunk["overlap"]]
                )
                tails.append(stable_offsets[stable_offsets >= chunk["next_start"]])
            for name, arrays in (("widths", widths), ("head", heads), ("tail", tails)):
                batch = batch.append_column(name, _to_arrow_int_lists(arrays))
            yield batch

    added_fields_ddl = ", widths array<int>, head array<int>, tail array<int>"
    return chunks.mapInArrow(
        pre_tokenize_batches, chunks.schema.toDDL() + added_fields_ddl
    )


def _merge_into_segments(chunks: DataFrame) -> DataFrame:
    """Group chunks into segments between split points. Almost every segment has a single chunk."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    with_split_points = chunks.withColumns(
        {
            "seam": array_min(array_intersect(lag("tail").over(doc_window), "head")),
            "next_seam": array_min(
                array_intersect("tail", lead("head").over(doc_window))
            ),
        }
    ).withColumn("seam", coalesce(F.max("seam").over(doc_window), lit(0)))
    return (
        with_split_points.repartition(
            get_parallelism(chunks.sparkSession), *DOCUMENT_KEY, "seam"
        )
        .groupBy(*DOCUMENT_KEY, "copies", "seam")
        .agg(
            F.max("next_seam").alias("next_seam"),
            sort_array(collect_list(struct("start", "text", "widths"))).alias("chunks"),
        )
    )


def _encode_segments(segments: DataFrame, ranks: Broadcast) -> DataFrame:
    passthrough_df = segments.drop("next_seam", "chunks")
    passthrough_columns = passthrough_df.columns

    def encode_batches(batches: Batches) -> Batches:
        vocabulary = load_vocabulary(ranks.value)
        for batch in batches:
            for i in range(len(batch)):
                ids = vocabulary.encode(
                    _get_pre_tokens(batch.slice(i, 1).to_pylist()[0])
                )
                yield batch.select(passthrough_columns).slice(i, 1).append_column(
                    "ids", _to_arrow_int_lists([ids])
                )

    sorted_segments = sort_array(collect_list(struct("seam", "ids")))
    return (
        segments.mapInArrow(
            encode_batches, passthrough_df.schema.toDDL() + ", ids array<int>"
        )
        .groupBy(*DOCUMENT_KEY, "copies")
        .agg(flatten(sorted_segments["ids"]).alias("ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "ids")
    )


def _get_pre_tokens(segment: dict) -> list[str]:
    """Return the pre-tokens between a segment's two split points."""
    first_chunk, *extra_chunks = chunks = segment["chunks"]
    prefixes = [
        prev["text"][: curr["start"] - prev["start"]]
        for prev, curr in itertools.pairwise(chunks)
    ]
    text = "".join(prefixes) + chunks[-1]["text"]
    start = segment["seam"] - first_chunk["start"]
    end = (
        len(text)
        if segment["next_seam"] is None
        else segment["next_seam"] - first_chunk["start"]
    )
    if extra_chunks:
        offsets = (
            lengths_to_offsets(get_lengths(PRE_TOKEN_PATTERN.findall(text, start)))
            + start
        )
    else:
        offsets = lengths_to_offsets(first_chunk["widths"])
    offsets = offsets[(start <= offsets) & (offsets <= end)].tolist()
    return [text[left:right] for left, right in itertools.pairwise(offsets)]


def _to_arrow_int_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(arrays).astype(np.int32, copy=False)
    return pa.ListArray.from_arrays(lengths_to_offsets(get_lengths(arrays)), values)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(VOCABULARY_FILE)
    encoded = encode_documents(read_documents(spark, data_dir), ranks_path).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    decoded = decode_documents(encoded, ranks_path)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")
