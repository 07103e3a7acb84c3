"""Connected components of a graph that is too large for one machine."""

import math
from collections.abc import Callable
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import materialize

# Number of Arrow batches a task processes at a time, which bounds its memory regardless of partition size.
BATCHES_PER_CHUNK = 100

# Target edges per task once the first iteration has shrunk the graph, so that each task can merge many nodes.
LINKS_PER_TASK = 500_000


def _assign_representatives(
    edges: DataFrame, seed: int, coalesce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Set each node's ``label`` to the node of lowest pseudo-random rank connected to it within a chunk."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_chunks(batches):
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            chunk_edges = pd.concat(chunk)
            codes, nodes = pd.factorize(
                np.concatenate([chunk_edges["node"], chunk_edges["other"]])
            )
            ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}").astype(np.int64)
            by_rank = np.argsort(ranks)
            src, dst = np.split(np.argsort(by_rank)[codes], 2)

            parent = np.arange(len(nodes))
            while (parent[src] != parent[dst]).any():
                endpoint_roots = np.stack([parent[src], parent[dst]])
                np.minimum.at(
                    parent, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]

            unique_src = np.unique(src)
            roots = by_rank[parent[unique_src]]
            yield pd.DataFrame(
                {
                    "node": nodes[by_rank[unique_src]],
                    "label": nodes[roots],
                    "rank": ranks[roots],
                }
            )

    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    sorted_edges = coalesce_fn(symmetric_edges.orderBy("node", "other"))
    labelled = sorted_edges.mapInPandas(
        label_chunks, "node string, label string, rank long"
    )
    return coalesce_fn(
        labelled.groupBy("node").agg(F.min_by("label", "rank").alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def label_components(df: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with one representative ID per connected component.

    ``edges`` has the string columns ``a`` and ``b``. Each iteration contracts the nodes connected within a
    chunk of the sorted edges, so nodes whose IDs sort close together merge immediately. The remaining graph
    shrinks by a constant factor per iteration in expectation (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The edges of a high-degree node are split across chunks like any others.
    """
    contractions = []

    def coalesce_partitions(shuffled: DataFrame) -> DataFrame:
        return (
            shuffled.coalesce(math.ceil(edge_count / LINKS_PER_TASK))
            if contractions
            else shuffled
        )

    edges = materialize(edges.select("a", "b").where(F.col("a") != F.col("b")))
    while edge_count := edges.count():
        labels = materialize(
            _assign_representatives(edges, len(contractions), coalesce_partitions)
        )
        contracted_edges = _relabel(_relabel(edges, "a", labels), "b", labels).where(
            F.col("a") != F.col("b")
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialize(
            coalesce_partitions(contracted_edges.select(*endpoints).distinct())
        )
        contractions.append(labels)

    if not contractions:
        return df
    # Compose the contractions in reverse, smallest first, so that the large input is joined only once.
    final_labels = contractions.pop()
    for labels in reversed(contractions):
        final_labels = _relabel(labels, "label", final_labels)
    return _relabel(df, column, final_labels)
