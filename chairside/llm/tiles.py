"""Exact comparison of candidate neighbours without materialising candidate pairs.

Distinct items (`node`s, each with a count of `copies`) are partitioned into blocks of bounded size. A *tile* is a
pair of blocks, compared as one matrix in a single task. It outputs each node's link count and a few edges that preserve
connectivity, so a group of a million near-duplicates is distributed over many tasks without emitting a row per pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.frames import checkpoint_to_scratch
from chairside.operators.components import local_connected_components
from chairside.operators.joins import lookup_join
from chairside.session import shuffle_partitions

# Takes a tile's payloads and the row indices of its two blocks; returns a left-by-right match matrix.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def with_blocks(
    nodes: DataFrame, group_col: str, weight: Column, block_weight: int
) -> DataFrame:
    """Add a `block` column, splitting each group by `node` hash into blocks of about `block_weight` total `weight`."""
    block_counts = (
        nodes.groupBy(group_col)
        .agg(F.ceil(F.sum(weight) / block_weight).alias("_parts"))
        .filter(F.col("_parts") > 1)
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("_parts", F.lit(1)))
    return (
        lookup_join(nodes, checkpoint_to_scratch(block_counts), [group_col])
        .withColumn("block", F.xxhash64(group_col, salt))
        .drop("_parts")
    )


def build_group_tiles(memberships: DataFrame, group_col: str) -> DataFrame:
    """Return the tiles (`left`, `right`) that cover every pair of members within each group."""
    blocks = memberships.select(group_col, "block").distinct()
    pairs = blocks.toDF(group_col, "left").join(
        blocks.toDF(group_col, "right"), group_col
    )
    return (
        pairs.filter(F.col("left") <= F.col("right")).select("left", "right").distinct()
    )


def compare_tiles(
    members: DataFrame, tiles: DataFrame, compare_fn: Comparison
) -> DataFrame:
    """Compare the `members` (`node`, `block`, `copies`, `payload`) in every tile.

    Returns one row per linked node per tile: its `links` count, weighted by copies, and the `root` of its connected
    component within the tile. Each pair of nodes is compared in at most one tile, so link counts can be summed.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        block = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
        )
        src, dst = np.nonzero(compare_fn(tile["payload"].combine_chunks(), left, right))
        src, dst = left[src], right[dst]
        is_canonical = (block[src] != block[dst]) | (src < dst)
        src, dst = src[is_canonical], dst[is_canonical]

        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = tile["node"].take(local_connected_components(src, dst, len(tile)))
        return pa.table(
            {"node": tile["node"], "root": roots, "links": link_counts}
        ).filter(link_counts > 0)

    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return checkpoint_to_scratch(
        members.select("node", "block", "copies", "payload")
        .join(tile_blocks, "block")
        .repartition(shuffle_partitions(members.sparkSession), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(compare_tile, "node binary, root binary, links long")
    )
