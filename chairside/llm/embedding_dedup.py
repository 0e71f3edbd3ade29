"""Near-duplicate embedding detection using sorted random projections.

Each pass sorts all vectors by a concatenation of random hyperplane hashes, which puts similar ones close together
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002), and compares each with a window of
its successors. Vectors that share a hash prefix form a bucket; buckets larger than the window get a tiled all-pairs
comparison. Verified pairs from all passes are merged into connected components. Windows miss some of the links in a
dense component, so a final tiled comparison counts the links within each component exactly.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.arrays import matrix_to_list_array, run_offsets
from chairside.llm.frames import apply_arrow_udf, checkpoint_to_scratch
from chairside.llm.tiles import compare_tiles, build_group_tiles, with_blocks
from chairside.operators.aggregates import union_all
from chairside.operators.components import (
    connected_components,
    local_connected_components,
)
from chairside.operators.joins import lookup_join
from chairside.operators.reuse import select_without_pushdown
from chairside.session import shuffle_partitions

HASH_BITS = 63
BLOCK_VECTORS = 1024

# Each pass shuffles every vector once. Run this many at a time and free their shuffle files before starting more.
_PASSES_PER_SCAN = 2

_SCAN_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "root": pa.binary(),
        "part": pa.int32(),
        "position": pa.int64(),
    }
)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    passes: int = 16,
    window: int = 256,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
    recall: float = 0.9999,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) that match on the `within` columns and have cosine similarity >= `threshold`.

    Returns for every input row its `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the
    smallest id in its connected component) and `kept` (whether it has that id). Similarities are verified in double
    precision, so there are no false positives. Each link is found with probability at least `recall`, regardless of
    the number or density of the vectors; at 1, all pairs are compared. Fewer `passes` or a smaller `window` shift work
    to the all-pairs comparison of large buckets, whose cost is quadratic in bucket size.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are rows with
    a null in `within` or vectors of different lengths. Duplicate rows link like any copies and get the same result.
    Null ids are ignored when choosing the smallest id. Other columns are ignored. Empty input returns an empty result.
    """
    identified = _assign_node_ids(embeddings, within)
    rows = checkpoint_to_scratch(identified.select("vec_id", "node"))
    valid_rows = rows.filter(F.isnotnull("node"))
    by_node = identified.filter(F.isnotnull("node")).groupBy("node", "scope", "payload")
    nodes = by_node.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = checkpoint_to_scratch(nodes.withColumn("keys", lsh_sort_keys(passes, seed)))

    bucket_edges = _link_large_buckets(
        nodes,
        threshold,
        choose_prefix_bits(threshold, passes, recall),
        window,
        block_vectors,
    )
    roots = connected_components(
        union_all([link_neighbours(nodes, threshold, passes, window), *bucket_edges])
    )
    linked = roots.unionByName(
        roots.select(F.col("root").alias("node"), "root").distinct()
    )
    members = checkpoint_to_scratch(
        with_blocks(linked, "root", F.lit(1), block_vectors).join(
            nodes.drop("keys"), "node"
        )
    )
    link_counts = compare_tiles(
        members,
        build_group_tiles(members, "root"),
        partial(_cosine_match_mask, threshold=threshold),
    )

    component_ids = checkpoint_to_scratch(
        members.groupBy("root").agg(F.min("first").alias("head"))
    )
    results = checkpoint_to_scratch(
        nodes.join(
            members.select("node", "root").join(component_ids, "root"), "node", "left"
        )
        .join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .select(
            "node",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("head", "first").alias("component_id"),
        )
    )
    unlinked_defaults = {
        "n_links": F.lit(0).cast("long"),
        "component_id": F.col("vec_id"),
    }
    return (
        valid_rows.join(results, "node")
        .unionByName(rows.filter(F.isnull("node")).withColumns(unlinked_defaults))
        .select(
            "vec_id",
            "n_links",
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def link_neighbours(
    nodes: DataFrame, threshold: float, passes: int, window: int
) -> DataFrame:
    """Return edges connecting similar `nodes` (`node`, `scope`, `payload`, `keys`) within `window` rows in a pass.

    Each task scans one range partition of the sorted nodes. Windows that cross partitions are compared afterwards
    using only the boundary rows, so connectivity does not depend on the partitioning.
    """
    scanned = union_all(
        _scan_partitions(
            nodes, range(passes)[start : start + _PASSES_PER_SCAN], threshold, window
        )
        for start in range(0, passes, _PASSES_PER_SCAN)
    )
    boundary_edges = _link_partition_boundaries(
        scanned.filter(F.isnull("root")), nodes, threshold, window
    )
    return (
        scanned.filter(F.isnotnull("root"))
        .select("node", "root")
        .unionByName(boundary_edges)
    )


def choose_prefix_bits(threshold: float, passes: int, recall: float) -> int:
    """Return the most key prefix bits that a pair at `threshold` shares in some pass with probability >= `recall`."""
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must be above 0 and at most 1, not {recall}")
    bit_match_prob = 1 - math.acos(np.clip(threshold, -1, 1)) / math.pi
    return max(
        bits
        for bits in range(HASH_BITS + 1)
        if (1 - bit_match_prob**bits) ** passes <= 1 - recall
    )


def _link_large_buckets(
    nodes: DataFrame, threshold: float, bits: int, window: int, block_vectors: int
) -> list[DataFrame]:
    """Return edge DataFrames for similar nodes in buckets (same leading `bits`) that exceed the window."""
    bucket_id = F.xxhash64("scope", "pass", F.shiftright("key", HASH_BITS - bits))
    keyed = nodes.select("node", "scope", F.posexplode("keys").alias("pass", "key"))
    bucketed = keyed.select(
        "node",
        "scope",
        bucket_id.alias("crowd"),
        F.floor(F.col("pass") / _PASSES_PER_SCAN).alias("turn"),
    )
    sizes = checkpoint_to_scratch(
        bucketed.groupBy("crowd")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > window + 1)
    )
    if sizes.isEmpty():
        return []
    large_buckets = _merge_overlapping_buckets(
        checkpoint_to_scratch(
            lookup_join(bucketed, sizes, ["crowd"]).filter(F.isnotnull("size"))
        )
    )
    blocks = checkpoint_to_scratch(
        with_blocks(large_buckets, "crowd", F.lit(1), block_vectors)
    )

    def compare_batch(batch_id: int) -> DataFrame:
        batch_blocks = blocks.filter(F.col("turn") == batch_id)
        members = batch_blocks.join(nodes.drop("keys"), "node")
        return compare_tiles(
            members,
            build_group_tiles(batch_blocks, "crowd"),
            partial(_cosine_match_mask, threshold=threshold),
        )

    return [
        compare_batch(row.turn).drop("links")
        for row in blocks.select("turn").distinct().collect()
    ]


def _merge_overlapping_buckets(buckets: DataFrame) -> DataFrame:
    """Merge a scope's buckets into one if that yields fewer pairs, e.g. when the same nodes collide in every pass."""
    candidate_counts = buckets.groupBy("scope", "node").agg(
        F.sum("size").alias("partners")
    )
    scopes = checkpoint_to_scratch(
        candidate_counts.groupBy("scope").agg(
            (F.count("*") <= F.avg("partners")).alias("pooled")
        )
    )
    bucket_id = (
        F.when(F.col("pooled"), F.xxhash64("scope"))
        .otherwise(F.col("crowd"))
        .alias("crowd")
    )
    batch_id = F.when(F.col("pooled"), 0).otherwise(F.col("turn")).alias("turn")
    return checkpoint_to_scratch(
        lookup_join(buckets, scopes, ["scope"])
        .select("node", bucket_id, batch_id)
        .distinct()
    )


def _assign_node_ids(embeddings: DataFrame, within: Sequence[str]) -> DataFrame:
    """Assign each vector a `scope` (its blocking key) and a `node` id shared by identical vectors in that scope."""
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )
    for name in within:
        is_valid &= F.isnotnull(name)
    scope = F.to_json(F.struct(F.size(vector), *within))
    node = F.unhex(
        F.concat(
            *[
                F.lpad(F.hex(F.xxhash64(F.lit(salt), scope, vector)), 16, "0")
                for salt in (0, 1)
            ]
        )
    )
    columns = {
        "vec_id": F.col("vec_id").cast("long"),
        "node": F.when(is_valid, node),
        "scope": scope,
        "payload": vector,
    }
    return select_without_pushdown(
        embeddings, *[column.alias(name) for name, column in columns.items()]
    )


def lsh_sort_keys(passes: int, seed: int) -> Column:
    """Compute one sort key per pass by packing the signs of random projections of `payload` into an integer."""

    def hyperplane_hashes(vectors: pa.ListArray) -> pa.ListArray:
        keys = np.zeros((len(vectors), passes), np.int64)
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            matrix = _to_scaled_matrix(vectors.take(rows))
            rng = np.random.default_rng([seed, length])
            for pass_index, planes in enumerate(
                rng.standard_normal((passes, length, HASH_BITS))
            ):
                keys[rows, pass_index] = (matrix @ planes > 0) @ (
                    1 << np.arange(HASH_BITS)
                )
        return matrix_to_list_array(keys)

    return apply_arrow_udf(hyperplane_hashes, "array<long>", "payload")


def _scan_partitions(
    nodes: DataFrame, passes: range, threshold: float, window: int
) -> DataFrame:
    """Return each partition's edges for the given passes, plus its boundary rows with a `position` and null `root`."""

    def to_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
        return pa.concat_tables(
            [_SCAN_SCHEMA.empty_table(), table], promote_options="default"
        ).to_batches()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback = []
        rows_seen = 0
        boundary_columns = ["node", "part", "position"]
        for chunk in (
            batch.slice(start, window)
            for batch in batches
            for start in range(0, len(batch), window)
        ):
            chunk = pa.table(
                chunk.append_column(
                    "position", pa.array(np.arange(rows_seen, rows_seen + len(chunk)))
                )
            )
            buffer = pa.concat_tables([*lookback, chunk])
            yield from to_output_batches(_link_within_window(buffer, threshold, window))
            if rows_seen < window:
                yield from to_output_batches(
                    chunk.select(boundary_columns)[: window - rows_seen]
                )
            lookback = [buffer[-window:]]
            rows_seen = rows_seen + len(chunk)
        if rows_seen > window:
            yield from to_output_batches(
                lookback[0].select(boundary_columns)[max(2 * window - rows_seen, 0) :]
            )

    sort_columns = ["pass", "scope", "key", "node"]
    keys = F.slice("keys", passes.start + 1, len(passes))
    keyed = nodes.select(
        "node", "scope", "payload", F.posexplode(keys).alias("pass", "key")
    )
    partitioned = (
        keyed.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("part", F.spark_partition_id())
    )
    scanned = checkpoint_to_scratch(
        partitioned.mapInArrow(
            scan, "node binary, root binary, part int, position long"
        )
    )
    return scanned.withColumn("first_pass", F.lit(passes.start))


def _link_partition_boundaries(
    boundary_rows: DataFrame, nodes: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Link partition boundary rows by global position, in segments of four windows plus one window of overlap."""

    def compare_segment(segment: pa.Table) -> pa.Table:
        return _link_within_window(segment.sort_by("position"), threshold, window)

    partition_key = ["first_pass", "part"]
    position = F.col("position")
    stride = 4 * window
    sizes = boundary_rows.groupBy(*partition_key).agg(
        (F.max(position) + 1).alias("size")
    )
    # This unpartitioned window has only one row per scan task.
    offsets = sizes.select(
        *partition_key,
        (F.sum("size").over(Window.orderBy(*partition_key)) - F.col("size")).alias(
            "offset"
        ),
    )
    segments = F.array_distinct(
        F.array(F.floor(position / stride), F.floor((position - window) / stride))
    )
    return checkpoint_to_scratch(
        boundary_rows.join(offsets, partition_key)
        .select("node", (F.col("offset") + position).alias("position"))
        .join(nodes.select("node", "scope", "payload"), "node")
        .withColumn("segment", F.explode(segments))
        .repartition(shuffle_partitions(nodes.sparkSession), "segment")
        .groupBy("segment")
        .applyInArrow(compare_segment, "node binary, root binary")
    )


def _link_within_window(
    sorted_nodes: pa.Table, threshold: float, window: int
) -> pa.Table:
    """Return edges connecting similar same-scope nodes at most `window` apart. Input must be sorted by `position`."""
    position = sorted_nodes["position"].to_numpy()
    scope_offsets = run_offsets(sorted_nodes["scope"].to_numpy())
    roots = np.arange(len(sorted_nodes))
    for begin, end in zip(scope_offsets, scope_offsets[1:]):
        rows = np.arange(end - begin)
        left, right = np.nonzero(
            _cosine_match_mask(
                sorted_nodes["payload"][begin:end].combine_chunks(),
                rows,
                rows,
                threshold,
            )
        )
        in_window = (left < right) & (
            position[begin + right] - position[begin + left] <= window
        )
        roots[begin:end] = begin + local_connected_components(
            left[in_window], right[in_window], len(rows)
        )
    edges = pa.table(
        {"node": sorted_nodes["node"], "root": sorted_nodes["node"].take(roots)}
    )
    return edges.filter(roots != np.arange(len(sorted_nodes)))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaling each by a power of two to avoid overflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_match_mask(
    vectors: pa.ListArray, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1)
    return (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
