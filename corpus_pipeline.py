"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from countywatch.llm.corpus import checkpoint, read_documents, resolve_tokenizer_path
from countywatch.llm.exact_dedup import drop_exact_duplicates
from countywatch.llm.near_dedup import drop_near_duplicates
from countywatch.llm.packing import (
    VOCABULARY_FILE,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from countywatch.llm.pii import bootstrap_tagger, mask_pii
from countywatch.llm.quality import drop_low_quality
from countywatch.session import build_session


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or mostly non-prose."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate texts and repeated rows, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return mask_pii(docs, bootstrap_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, sequence id and offset."""
    pieces = tokenize_pieces(docs, resolve_tokenizer_path(VOCABULARY_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", clean),
    ("exact_dedup", deduplicate),
    ("jaccard_join", deduplicate_near),
    ("pii", mask),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run all stages, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
