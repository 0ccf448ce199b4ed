"""Near-duplicate detection: a Jaccard self-join on word shingles using a MinHash LSH forest.

1. Deduplicate identical texts, keeping a count of their copies.
2. Split the tries into subtrees at the depth required to find a single link. A text with more
   neighbours at that depth has more links to miss, so it also searches the whole corpus using a
   shorter prefix. A text that shares no subtree is never shuffled for comparison.
3. Assign each remaining text to its largest subtree as a *resident* of that *home* bucket, and
   replicate it to the larger home buckets of texts it shares a subtree with. Each candidate pair
   is therefore compared in exactly one bucket.
4. In a large bucket, use the most central text as a pivot. The closest texts form the *core*: their
   exact distances to the pivot prove they are all linked, so they are counted instead of compared.
   The same distances prove that *far* texts have no link to the core. Only the *rim*, which lies
   between the two, is compared with the core.
5. Partition the remaining pairs into tiles of bounded size. Within a tile,
   ``LSHForestConfig.candidates`` searches the tries, and candidates are verified on their words.
6. Tiles and cores emit link counts and spanning trees, never pairs, which are merged into clusters.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from countywatch.llm.batches import (
    Batches,
    runs,
    split_batches_by_size,
    align_batches_to_groups,
)
from countywatch.llm.corpus import (
    ROW_KEY,
    checkpoint,
    select_rows_by_key,
    read_documents,
    row_key_columns,
    texts,
)
from countywatch.llm.exact_dedup import sha256
from countywatch.llm.lsh_forest import LSHForestConfig
from countywatch.llm.shingles import DIGIT_BITS, LABEL_DIGITS, Shingles
from countywatch.operators.components import connected_components
from countywatch.operators.joins import salted_join
from countywatch.runtime import get_parallelism

SHINGLE_BATCH_BYTES = 1 << 21
ZONES = RIM, FAR, CORE = range(3)


def cluster_near_duplicates(
    documents: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    tile_rows: int = 256,
    tile_bytes: int = 1 << 21,
    count_links: bool = True,
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``class_id``, ``class_size``, ``n_links``, ``kept`` and the ``ROW_KEY``.
    Two rows are linked if the Jaccard similarity of their shingles reaches the forest's threshold.
    ``n_links`` counts a row's links, including those to exact copies and duplicate rows. A cluster
    is a connected component identified by its smallest id, and only that row is marked ``kept``.
    Null and empty texts are treated as duplicates of each other. Null ids sort last.

    Each side of a tile is limited to roughly ``tile_rows`` texts and ``tile_bytes`` bytes. Disabling
    ``count_links`` omits ``n_links`` and computes the same clusters more cheaply, because any text
    linked to the pivot can then be placed in the core.
    """
    rows = texts(documents).select("doc_id", *row_key_columns(), "text")
    signatures = checkpoint(_compute_signatures(rows, forest), "labels")
    distinct_texts = signatures.groupBy("digest").agg(
        F.min("serial").alias("text_id"),
        count("*").alias("copies"),
        *(
            min_by(name, "serial").alias(name)
            for name in [*ROW_KEY, "n_bytes", "labels"]
        ),
    )
    distinct_texts = checkpoint(distinct_texts, "texts")
    members = _assign_buckets(_find_shared_subtrees(distinct_texts, forest), forest)
    members = members.join(distinct_texts.drop("digest"), "text_id").join(
        rows.select(*ROW_KEY, "text").dropDuplicates(ROW_KEY), ROW_KEY
    )
    members = checkpoint(members, "members")
    members = checkpoint(
        _assign_zones(members, forest, tile_rows, count_links), "zones"
    )
    verified_links = _verify(_assign_tiles(members, tile_rows, tile_bytes), forest)
    links = checkpoint(verified_links.union(_infer_core_links(members)), "links")
    clusters = _assign_clusters(signatures, distinct_texts, links)
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one full row from each cluster found by ``cluster_near_duplicates``."""
    clusters = cluster_near_duplicates(documents, count_links=False, **options)
    return select_rows_by_key(documents, clusters.filter("kept"))


def _compute_signatures(rows: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Replace each row's text with its MinHash labels, digest, size and a unique ``serial`` id."""

    def add_labels(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", SHINGLE_BATCH_BYTES):
            shingles = Shingles.of(batch["text"], forest.shingle_words)
            labels = shingles.labels(forest.trees, forest.seed).view(np.int64).ravel()
            label_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * forest.trees, labels
            )
            yield batch.drop_columns("text").append_column("labels", label_lists)

    hashed = rows.withColumns(
        {"digest": sha256(col("text")), "n_bytes": octet_length("text")}
    )
    schema = hashed.drop("text").schema.toDDL() + ", labels array<long>"
    return hashed.mapInArrow(add_labels, schema).withColumn(
        "serial", monotonically_increasing_id()
    )


def _find_shared_subtrees(
    distinct_texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return ``text_id``, ``subtree``, ``depth`` and ``size`` for leaves that share a subtree."""
    depth = col("depth")
    base_leaves = _filter_shared_leaves(
        _get_leaves_at_depth(distinct_texts, lit(forest.lone_depth))
    )
    base_leaves = checkpoint(base_leaves, "leaves")
    required_depth = _required_depth(_count_neighbours(forest), forest).alias("depth")
    queries = (
        base_leaves.groupBy("text_id")
        .agg(required_depth)
        .filter(depth < forest.lone_depth)
    )
    probes = (
        _get_leaves_at_depth(distinct_texts.join(queries, "text_id"), depth)
        .drop("text_id")
        .distinct()
    )
    probes = checkpoint(probes, "opened")
    min_depth = probes.agg(F.min(depth)).first()[0]
    if min_depth is None:
        return base_leaves
    depths = explode(lit(list(range(min_depth, forest.lone_depth))))
    matched_leaves = _get_leaves_at_depth(distinct_texts, depths).join(
        probes, "subtree", "left_semi"
    )
    return base_leaves.unionByName(
        _filter_shared_leaves(checkpoint(matched_leaves, "reached"))
    )


def _get_leaves_at_depth(distinct_texts: DataFrame, depth: Column) -> DataFrame:
    """Return ``text_id``, ``depth`` and the text's ``subtree`` at that depth in each tree."""
    labels = distinct_texts.withColumn("depth", depth).select(
        "text_id", "depth", posexplode("labels").alias("tree", "label")
    )
    unused_bits = DIGIT_BITS * (LABEL_DIGITS - col("depth"))
    prefix = call_function("shiftrightunsigned", col("label"), unused_bits)
    return labels.select(
        "text_id", "depth", xxhash64("tree", "depth", prefix).alias("subtree")
    )


def _filter_shared_leaves(leaves: DataFrame) -> DataFrame:
    """Keep leaves whose subtree has more than one leaf, and add the subtree's ``size``."""
    sizes = leaves.groupBy("subtree").agg(count("*").alias("size"))
    shared_subtrees = checkpoint(sizes.filter(col("size") > 1), "sizes")
    return salted_join(leaves, shared_subtrees, ["subtree"], "text_id")


def _count_neighbours(forest: LSHForestConfig) -> Column:
    """Count the other texts in a text's subtrees at ``lone_depth``, summed over all trees."""
    return F.sum(when(col("depth") == forest.lone_depth, col("size") - 1).otherwise(0))


def _required_depth(n_links: Column, forest: LSHForestConfig) -> Column:
    """Return the longest prefix length that meets the target recall for ``n_links`` links."""
    valid_depths = (
        when(n_links * forest.miss_chance(depth) <= 1 - forest.recall, depth)
        for depth in range(forest.lone_depth, 1, -1)
    )
    return coalesce(*valid_depths, lit(1))


def _assign_buckets(leaves: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return a row per ``text_id`` and bucket (``home``); ``resident`` marks the text's own."""
    home_buckets = leaves.groupBy("text_id").agg(
        F.max(struct("size", "subtree")).alias("home"),
        F.sum("size").alias("centrality"),
        _count_neighbours(forest).alias("neighbours"),
        collect_list("subtree").alias("subtrees"),  # At most one per tree and depth
    )
    text_subtrees = checkpoint(home_buckets, "homes").withColumn(
        "subtree", explode("subtrees")
    )
    subtree_buckets = text_subtrees.select(
        "subtree", col("home").alias("nearby")
    ).distinct()
    assignments = (
        salted_join(text_subtrees, subtree_buckets, ["subtree"], "text_id")
        .filter(col("nearby") >= col("home"))
        .select(
            "text_id",
            "centrality",
            "neighbours",
            col("nearby.subtree").alias("home"),
            (col("nearby") == col("home")).alias("resident"),
        )
    )
    return assignments.distinct()


def _assign_zones(
    members: DataFrame, forest: LSHForestConfig, size_threshold: int, count_links: bool
) -> DataFrame:
    """Add each member's ``zone``. Buckets with at most ``size_threshold`` residents are all rim."""
    in_core = forest.surely_similar if count_links else forest.like_pivot

    def add_zone(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", SHINGLE_BATCH_BYTES):
            zone = np.full(len(batch), RIM, np.int32)
            for start, end in runs(batch["home"].to_numpy()):
                if batch["pivot"][start].is_valid:
                    pivot_and_texts = [
                        batch["pivot"][start : start + 1],
                        batch["text"][start:end],
                    ]
                    diffs = Shingles.of(
                        pa.concat_arrays(pivot_and_texts), forest.shingle_words
                    ).differences()
                    conditions = [in_core(*diffs), forest.out_of_reach(*diffs)]
                    zone[start:end] = np.select(conditions, [CORE, FAR], RIM)[1:]
            yield batch.drop_columns("pivot").append_column("zone", pa.array(zone))

    pivot = max_by("text", struct("centrality", "row_hash")).alias("pivot")
    buckets = (
        members.filter("resident")
        .groupBy("home")
        .agg(pivot, count("*").alias("residents"))
    )
    pivots = buckets.filter(col("residents") > size_threshold).drop("residents")
    with_pivot = salted_join(members, pivots, ["home"], "text_id", "left")
    return with_pivot.mapInArrow(
        add_zone, with_pivot.drop("pivot").schema.toDDL() + ", zone int"
    )


def _infer_core_links(members: DataFrame) -> DataFrame:
    """Infer what ``_verify`` would return for each core, also excluding pairs of non-residents."""
    resident = col("resident")
    copies = col("copies")
    cores = members.filter(col("zone") == CORE).select(
        "home", "text_id", resident, copies
    )
    totals = cores.groupBy("home").agg(
        F.min("text_id").alias("root"),
        F.sum(copies).alias("all"),
        F.sum(when(resident, copies)).alias("residents"),
    )
    n_links = when(resident, col("all") - copies).otherwise(col("residents"))
    return salted_join(cores, totals, ["home"], "text_id").select(
        "text_id", "root", n_links.alias("n_links")
    )


def _assign_tiles(members: DataFrame, tile_rows: int, tile_bytes: int) -> DataFrame:
    """Hash-partition each bucket into ``strips`` and replicate them to one ``tile`` per strip pair.

    Rim strips come first and are paired with all strips. Far strips follow, up to ``outer``, and
    are paired only with rim and far strips. Core strips come last and are paired only with the rim.
    """
    zone, rim_end, far_end, n_strips = map(col, ("zone", "rim", "outer", "strips"))

    def count_strips(condition: Column) -> Column:
        n_rows = count_if(condition)
        n_bytes = F.sum(when(condition, col("n_bytes")))
        return least(n_rows, ceil(greatest(n_rows / tile_rows, n_bytes / tile_bytes)))

    def count_tiles_before(strip: Column) -> Column:
        n_skipped = greatest(strip - rim_end, lit(0)) * (n_strips - far_end)
        return strip * n_strips - shiftright(strip * (strip - 1), 1) - n_skipped

    zone_ends = accumulate(count_strips(zone == zone_id) for zone_id in ZONES)
    counts = (
        members.groupBy("home").agg(*zone_ends).toDF("home", "rim", "outer", "strips")
    )
    counts = _with_first_task(counts.filter(far_end > 0), count_tiles_before(far_end))
    start, end = (
        get(array(lit(0), rim_end, far_end, n_strips), i) for i in (zone, zone + 1)
    )
    n_pairs = get(array(n_strips, far_end, rim_end), zone)
    low, high = (func("strip", "other_strip") for func in (least, greatest))
    return (
        salted_join(members, counts, ["home"], "text_id")
        .withColumn("strip", start + pmod(xxhash64(*ROW_KEY), end - start))
        .withColumn(
            "other_strip", explode(when(n_pairs > 0, sequence(lit(0), n_pairs - 1)))
        )
        .withColumns(
            {"tile": count_tiles_before(low) + high - low, "diagonal": low == high}
        )
        .drop(*ROW_KEY, "centrality", "n_bytes", "zone", "rim", "outer", "other_strip")
    )


def _with_first_task(buckets: DataFrame, n_tiles: Column) -> DataFrame:
    """Add ``first_task``, the task where round-robin assignment of each bucket's tiles starts.

    The largest buckets, at most one per task, get consecutive ranges so that their full tiles do
    not cause skew. The others start at a pseudo-random task.
    """
    n_tasks = get_parallelism(buckets.sparkSession)
    by_size = [n_tiles.desc(), col("home")]
    start = F.sum(n_tiles).over(Window.orderBy(*by_size)) - n_tiles
    largest = (
        buckets.orderBy(*by_size)
        .limit(n_tasks)
        .select("home", start.alias("first_task"))
    )
    return buckets.join(broadcast(largest), "home", "left").withColumn(
        "first_task", coalesce("first_task", pmod("home", lit(n_tasks)))
    )


def _verify(tiles: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return ``n_links`` and the component ``root`` within each tile for every linked text."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, ["home", "tile"]):
            bounds = runs(batch["home"].to_numpy(), batch["tile"].to_numpy())
            links = np.hstack(
                [_compute_tile_links(batch[start:end], forest) for start, end in bounds]
            )
            yield pa.record_batch(list(links), names=["text_id", "root", "n_links"])

    n_tasks = get_parallelism(tiles.sparkSession)
    partition_id = (col("first_task") + col("tile")) % n_tasks
    return (
        tiles.repartitionById(n_tasks, partition_id.cast("int"))
        .sortWithinPartitions("home", "tile")
        .mapInArrow(verify_batches, "text_id long, root long, n_links long")
    )


def _compute_tile_links(tile: pa.RecordBatch, forest: LSHForestConfig) -> np.ndarray:
    text_id, copies, strip, resident, neighbours = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("text_id", "copies", "strip", "resident", "neighbours")
    )
    n_strips, is_diagonal = (tile[name][0].as_py() for name in ("strips", "diagonal"))
    shingles = Shingles.of(tile["text"], forest.shingle_words)

    # Skip pairs compared elsewhere: two non-residents, or same-strip texts in an off-diagonal tile.
    adjacency = (resident[:, None] | resident) & (
        (strip[:, None] != strip) | is_diagonal
    )
    np.fill_diagonal(adjacency, False)
    labels = (
        tile["labels"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), forest.trees)
    )
    adjacency &= forest.candidates(
        labels, (1 if is_diagonal else 2) / n_strips, neighbours
    )
    adjacency &= forest.similar(shingles.overlaps())

    root = text_id
    while (
        (new_root := np.where(adjacency, root, root[:, None]).min(axis=1)) < root
    ).any():
        root = new_root
    return np.stack([text_id, root, adjacency @ copies])[:, adjacency.any(axis=1)]


def _assign_clusters(
    signatures: DataFrame, distinct_texts: DataFrame, links: DataFrame
) -> DataFrame:
    edges = links.filter(col("text_id") != col("root")).select("text_id", "root")
    components = connected_components(edges).withColumnRenamed("node", "text_id")
    totals = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    per_text = distinct_texts.join(
        totals.join(components, "text_id"), "text_id", "left"
    ).select(
        "digest",
        coalesce("component", "text_id").alias("component"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    per_row = signatures.select("doc_id", *ROW_KEY, "serial", "digest")
    per_row = salted_join(per_row, per_text, ["digest"], "serial")
    per_row = checkpoint(per_row.drop("digest"), "rows")
    clusters = per_row.groupBy("component").agg(
        F.min(struct(col("doc_id").isNull(), "doc_id", "row_hash", "serial")).alias(
            "first"
        ),
        count("*").alias("class_size"),
    )
    return salted_join(per_row, clusters, ["component"], "serial").select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (col("serial") == col("first.serial")).alias("kept"),
        *ROW_KEY,
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).drop(*ROW_KEY)
