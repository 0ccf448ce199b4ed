"""Connected components by iterative graph contraction.

Each iteration finds the components within every partition of the edges, relabels each node with
one of its local components, and drops the resulting self-loops. The graph shrinks by a constant
factor per iteration, so even a long chain converges in a logarithmic number of iterations, and the
total cost is a small multiple of the first. See Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from countywatch.operators.joins import salted_join
from countywatch.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node of a two-column, undirected edge list.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges_df = materialize(edges_df.toDF("node", "neighbor"), "edges")
    label_dfs = []
    for seed in itertools.count():
        label_dfs.append(materialize(_local_components(edges_df, seed), "renaming"))
        edges_df = materialize(_contract_edges(edges_df, label_dfs[-1]), "edges")
        if edges_df.isEmpty():
            break

    components_df = label_dfs.pop()
    for labels_df in reversed(label_dfs):
        final_labels_df = components_df.toDF("component", "final")
        components_df = salted_join(
            labels_df, final_labels_df, ["component"], "node", "left"
        ).select("node", coalesce("final", "component").alias("component"))
        components_df = materialize(components_df, "components")
    return components_df


def _local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign a ``component`` to every ``node`` using only the edges in the same partition."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        if not pdfs:
            return
        edges_pdf = pd.concat(pdfs)
        # All tasks rank nodes by the same hash, so neighbors across partitions tend to share a root.
        nodes = pd.unique(edges_pdf.to_numpy().ravel())
        nodes = pd.Index(
            nodes[np.argsort(pd.util.hash_array(nodes, hash_key=f"{seed:016d}"))]
        )
        src = nodes.get_indexer(edges_pdf["node"])
        dst = nodes.get_indexer(edges_pdf["neighbor"])
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            low, high = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        unique_src = np.unique(src)
        yield pd.DataFrame(
            {"node": nodes[unique_src], "neighbor": nodes[root[unique_src]]}
        )

    # Rebalancing co-locates a node's edges but splits high-degree nodes to bound partition size.
    symmetric_df = edges_df.union(edges_df.select("neighbor", "node")).hint(
        "rebalance", "node"
    )
    labeled_df = symmetric_df.mapInPandas(label_partition, edges_df.schema)
    return labeled_df.groupBy("node").agg(F.min("neighbor").alias("component"))


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the distinct edges between different components.

    The joins are salted to spread the edges of high-degree nodes across all tasks.
    """
    src_labeled_df = salted_join(
        edges_df, labels_df.toDF("node", "one"), ["node"], "neighbor"
    )
    labeled_df = salted_join(
        src_labeled_df, labels_df.toDF("neighbor", "other"), ["neighbor"], "node"
    )
    return (
        labeled_df.where(col("one") != col("other"))
        .select(
            least("one", "other").alias("node"),
            greatest("one", "other").alias("neighbor"),
        )
        .distinct()
    )
