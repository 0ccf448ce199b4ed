"""Pack documents into training sequences without splitting those that fit in one sequence.

Full-length pieces need no packing. The rest are hash-partitioned into shards of bounded size, each
a representative sample of the length distribution. Each shard is bin-packed with the island-model
genetic algorithm in ``bin_evolution``, using one Spark group per island. Between epochs, a shuffle
migrates each island's best packing to the next island in a ring topology.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from countywatch.llm.batches import (
    Batches,
    lengths_to_offsets,
    ranges,
    split_batches_by_size,
)
from countywatch.llm.bin_evolution import Island
from countywatch.llm.corpus import (
    checkpoint,
    read_documents,
    texts,
    resolve_tokenizer_path,
)
from countywatch.llm.word_tokens import read_tokenizer_json, word_encoder
from countywatch.runtime import get_parallelism

SEQUENCE_TOKENS = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
ENCODE_BATCH_BYTES = 1 << 23
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = "serial long, sequence_id long, offset long"
PACKING_SCHEMA = "shard long, island long, cost double, serials array<long>, sizes array<long>, bins array<long>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. ``births`` is the number of offspring per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births: int = 40
    seed: int = 0


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of at most ``max_tokens``.

    Each piece has its ``doc_id``, its index, the ``start`` and ``length`` of its tokens in the
    document, and the ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields
    one piece containing only ``eos_id``. Null document ids are passed through, and duplicate rows
    yield duplicate pieces. The tokenizer must discard whitespace.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def tokenize(batches: Batches) -> Batches:
        encoder = word_encoder(tokenizer_json.value)
        for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_tokens)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
            length = np.minimum(n_tokens[row_idx] - piece_idx * max_tokens, max_tokens)
            buffers = [
                pa.py_buffer(lengths_to_offsets(4 * length).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_idx), [None, *buffers]
                    ),
                }
            )

    return texts(documents).mapInArrow(tokenize, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, overwriting existing values.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``max_tokens``. The search uses
    only the lengths; all other columns are passed through.
    """
    indexed = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("serial")
    )
    indexed = checkpoint(indexed, "pieces")
    length = col("row.length").cast("long")
    n_short, n_invalid = indexed.agg(
        count_if(length < max_tokens),
        count("*") - count_if(length.between(1, max_tokens)),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {max_tokens}"
        )

    shard = pmod(xxhash64("serial"), lit(math.ceil(n_short / config.shard_pieces) or 1))
    short_pieces = indexed.filter(length < max_tokens).select(
        shard.alias("shard"), "serial", length.alias("size")
    )
    placed = indexed.join(
        _compute_placements(short_pieces, max_tokens, config), "serial", "left"
    )
    row = (
        col("row")
        .withField("sequence_id", coalesce("sequence_id", "serial"))
        .withField("offset", coalesce("offset", lit(0)))
    )
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _compute_placements(
    items: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return ``serial``, ``sequence_id`` and ``offset`` from the best packing of each shard."""

    def make_epoch_udf(epoch: int) -> Callable:
        def evolve(key, table):
            shard, island_id = (part.as_py() for part in key)
            if epoch == 0:
                table = table.sort_by("serial")
                serials = table["serial"].to_numpy()
                sizes = table["size"].to_numpy()
            else:
                serials, sizes = (
                    _list_scalar_to_numpy(table[name][0])
                    for name in ("serials", "sizes")
                )
            # Seed from the group key and epoch so that a retried task produces the same packing.
            rng = np.random.default_rng([config.seed, shard, island_id, epoch])
            island = Island(sizes, capacity, rng)
            packings = (
                _get_sorted_packings(table)
                if epoch
                else island.found(config.population)
            )
            survivors = island.evolve(packings, config.population, config.births)
            output_packings = [*survivors, survivors[0]]
            return pa.table(
                {
                    "shard": [shard] * len(output_packings),
                    "island": [island_id] * len(survivors)
                    + [(island_id + 1) % config.islands],
                    "cost": [island.cost(packing) for packing in output_packings],
                    "serials": [serials] * len(output_packings),
                    "sizes": [sizes] * len(output_packings),
                    "bins": output_packings,
                }
            )

        return evolve

    def assign_offsets(table):
        serials, sizes = (
            _list_scalar_to_numpy(table[name][0]) for name in ("serials", "sizes")
        )
        bins = _get_sorted_packings(table)[0]
        order = np.argsort(bins, kind="stable")
        first_in_bin = np.searchsorted(bins[order], bins[order])
        starts = lengths_to_offsets(sizes[order])
        return pa.table(
            {
                "serial": serials[order],
                "sequence_id": serials[order][first_in_bin],
                "offset": starts[:-1] - starts[first_in_bin],
            }
        )

    state = items.withColumn(
        "island", explode(sequence(lit(0), lit(config.islands - 1)))
    )
    for epoch in range(config.epochs):
        # The data is small but compute-heavy, so fix the partition count or Spark would coalesce it.
        partitioned = state.repartition(
            get_parallelism(items.sparkSession), "shard", "island"
        )
        state = partitioned.groupBy("shard", "island").applyInArrow(
            make_epoch_udf(epoch), PACKING_SCHEMA
        )
    return state.groupBy("shard").applyInArrow(assign_offsets, PLACEMENT_SCHEMA)


def _get_sorted_packings(table: pa.Table) -> list[np.ndarray]:
    """Return the packings by ascending cost, breaking ties independently of input row order."""
    entries = zip(table["cost"].to_pylist(), map(_list_scalar_to_numpy, table["bins"]))
    return [
        bins
        for _, bins in sorted(entries, key=lambda entry: (entry[0], entry[1].tobytes()))
    ]


def _list_scalar_to_numpy(cell: pa.ListScalar) -> np.ndarray:
    return cell.values.to_numpy()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece, with a checksum in place of its token ids."""
    pieces = tokenize_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(VOCABULARY_FILE)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
