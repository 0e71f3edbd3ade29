"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which converge in few iterations even for very long chains. Between steps, the edges are
repartitioned evenly and merged locally within each partition.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.operators.joins import lookup_join
from chairside.operators.reuse import materialize

# Pickle by value so executors can run `_merge_locally` without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map a two-column edge list to (`node`, `root`) rows, where `root` is the component's smallest node.

    Root nodes do not appear in the `node` column.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = materialize(oriented_edges.distinct())
    num_partitions = links.count() // links_per_task + 1

    def repartition_and_merge(df: DataFrame) -> DataFrame:
        return materialize(
            df.repartition(num_partitions, "node", "root").mapInArrow(
                _merge_locally, df.schema
            )
        )

    # No step increases the link count, so the initial partition count suffices for every iteration.
    links = repartition_and_merge(links)
    while not _has_converged(links):
        links = repartition_and_merge(
            _small_star(repartition_and_merge(_large_star(links).distinct())).distinct()
        )
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to its root's smallest neighbour, if that is smaller than the root."""
    min_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(links, min_roots, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all of its roots to the smallest of those roots."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(links, min_roots, ["node"]).select(
        source_node.alias("node"), F.col("smallest").alias("root")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return True if every non-root node appears in exactly one link, counting both endpoints."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.min("end").alias("first_end")
    )
    return degrees.filter((F.col("first_end") == 0) & (F.col("links") > 1)).isEmpty()


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links with star graphs that preserve their connectivity."""
    if not (partition_batches := list(batches)):
        return
    links = pa.Table.from_batches(partition_batches)
    ids = pa.chunked_array(links["node"].chunks + links["root"].chunks).unique().sort()
    node_indices, root_indices = (
        pc.index_in(column, ids).to_numpy() for column in links.columns
    )
    labels = local_connected_components(node_indices, root_indices, len(ids))
    non_roots = np.flatnonzero(labels != np.arange(len(ids)))
    yield pa.record_batch(
        [ids.take(non_roots), ids.take(labels[non_roots])], schema=links.schema
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in 0..`num_nodes`-1 with the smallest node in its component. Runs within a single task."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
