"""Corpus self-join on the Jaccard similarity of word n-grams, using MinHash banding.

Documents with the same n-gram set become one node. Nodes are shuffled on their band hashes, and those that share a
bucket are compared on their full n-gram sets. Buckets are never capped or exploded into pairs: see `tiles`.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.arrays import matrix_to_list_array, mix64
from chairside.llm.compression import compress_text, expand
from chairside.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    pack_documents,
    apply_arrow_udf,
    checkpoint_to_scratch,
    unpack_documents,
)
from chairside.llm.minhash import Banding, choose_banding, compute_signatures
from chairside.llm.tiles import compare_tiles, build_group_tiles, with_blocks
from chairside.llm.units import hash_shingles
from chairside.operators.components import connected_components

RECALL = 0.9999
MAX_HASHES = 128

# Approximate n-grams per block. Each text counts as at least `_MIN_LOAD`, which also bounds the texts per block.
BLOCK_NGRAMS = 2**19
_MIN_LOAD = 512

_COLUMNS_PER_CHUNK = 2048


def jaccard_join(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
    seed: int = 0,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Link documents whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    Returns for every input row its `doc_id`, `n_links` (the number of other rows linked directly) and `class_id` (the
    smallest id in its connected component). There are no false positives. A pair exactly at the threshold is found
    with probability `recall`, and more similar pairs with higher probability.

    Words are split on ASCII whitespace and compared exactly; texts are never truncated. A text of fewer than `n`
    words is one n-gram. Null and blank texts are never linked. Duplicate rows link like any copies, and null ids are
    ignored when choosing the smallest id. Other columns are ignored. Empty input returns an empty result.
    """
    sketch = _sketch_column(n, choose_banding(threshold, recall, max_hashes), seed)
    return link_by_bands(documents, sketch, n, threshold, block_ngrams).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each `jaccard_join` component. The schema is unchanged.

    Rows with null or blank texts are kept unless they duplicate both the id and the text of another row.
    """
    sketch = _sketch_column(n, choose_banding(threshold, recall, max_hashes), seed=0)
    linked = link_by_bands(documents, sketch, n, threshold)
    duplicate_keys = checkpoint_to_scratch(
        linked.filter(~F.col("is_first")).select(*DOCUMENT_KEY).distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("tie_break")
    )
    rows = pack_documents(documents).withColumn(
        "tie_break", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    deduplicated = rows.withColumn("repeat", row_number).filter(F.col("repeat") == 1)
    return unpack_documents(
        deduplicated.join(duplicate_keys, DOCUMENT_KEY, "left_anti")
    )


def link_by_bands(
    documents: DataFrame,
    sketch: Column,
    n: int,
    threshold: float,
    block_ngrams: int = BLOCK_NGRAMS,
    compress: bool = False,
) -> DataFrame:
    """Verify candidate documents that share a band and group the matches into connected components.

    `sketch` is a struct of a binary `node` (equal only for equal n-gram sets, null for blank text), the set's `size`
    and the `bands`. Returns `doc_id`, the document key, `class_id`, `n_links` and `is_first` (within its component).
    With `compress`, texts are compressed before the shuffle, which trades CPU time for disk space.
    """

    def match_mask(
        payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return _jaccard_match_mask(
            expand(payloads) if compress else payloads, left, right, n, threshold
        )

    sketches = documents.select(
        F.col("doc_id").cast("long"), *document_key(), sketch.alias("sketch")
    )
    sketches = checkpoint_to_scratch(
        sketches.select("doc_id", *DOCUMENT_KEY, "sketch.*")
    )
    row_key = F.struct(*DOCUMENT_KEY, "doc_id")
    nonblank_docs = sketches.filter(F.isnotnull("node"))
    nodes = checkpoint_to_scratch(
        nonblank_docs.groupBy("node", "size").agg(
            F.count("*").alias("copies"), F.min(row_key).alias("first")
        )
    )

    blocks, tiles = _plan_tiles(nodes, nonblank_docs, block_ngrams)
    candidates = blocks.select("node", "block", "copies", "first.*")
    payload = compress_text("text") if compress else F.col("text")
    texts = checkpoint_to_scratch(
        documents.select(*document_key(), payload.alias("payload")).join(
            candidates, DOCUMENT_KEY
        )
    )
    # Only nodes with multiple copies can match several rows, so the rest can skip the deduplication shuffle.
    is_unique = F.col("copies") == 1
    members = texts.filter(is_unique).unionByName(
        texts.filter(~is_unique).dropDuplicates(["node"])
    )
    verified = compare_tiles(members, tiles, match_mask)

    components = checkpoint_to_scratch(
        nodes.join(
            connected_components(verified.select("node", "root")), "node", "left"
        )
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("root", F.coalesce("root", "node"))
    )
    representatives = checkpoint_to_scratch(
        components.groupBy("root").agg(F.min("first").alias("head"))
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    node_results = components.join(representatives, "root").select(
        "node", "head", n_links.alias("n_links")
    )
    blank_docs = sketches.filter(F.isnull("node")).withColumns(
        {"head": row_key, "n_links": F.lit(0).cast("long")}
    )
    return (
        nonblank_docs.join(node_results, "node")
        .unionByName(blank_docs)
        .withColumns(
            {
                "class_id": F.col("head.doc_id"),
                "is_first": F.col("head").eqNullSafe(row_key),
            }
        )
        .select("doc_id", *DOCUMENT_KEY, "class_id", "n_links", "is_first")
    )


def _plan_tiles(
    nodes: DataFrame, sketches: DataFrame, block_ngrams: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a block to each node that shares a bucket, and list the tiles covering all pairs within each bucket.

    A node is grouped with the first node of the largest bucket containing it or a node it shares a bucket with. Most
    near-duplicate groups thus form a single tile, and a large group's peripheral nodes join its blocks instead of
    forming many small ones that those blocks would have to be replicated to. Aggregates are checkpointed before they
    are joined, because Spark splits a skewed key only in a join of two plain tables.

    Buckets identify a node by a `tag` half its length. Nodes with colliding tags share a block, so no pair is lost.
    """
    tag = F.xxhash64("node").alias("tag")
    entries = checkpoint_to_scratch(sketches.select(tag, "bands").distinct()).select(
        "tag", F.explode("bands").alias("band")
    )
    buckets = entries.groupBy("band").agg(
        F.count("*").alias("members"), F.min("tag").alias("leader")
    )
    candidates = checkpoint_to_scratch(
        entries.join(
            checkpoint_to_scratch(buckets.filter(F.col("members") > 1)), "band"
        )
    )
    largest_by_tag = candidates.groupBy("tag").agg(
        F.max(F.struct("members", "leader")).alias("largest")
    )
    largest_by_band = checkpoint_to_scratch(
        candidates.join(largest_by_tag, "tag")
        .groupBy("band")
        .agg(F.max("largest").alias("largest"))
    )
    assignments = (
        candidates.join(largest_by_band, "band")
        .groupBy("tag")
        .agg(F.max("largest")["leader"].alias("home"))
    )
    assigned_nodes = checkpoint_to_scratch(
        nodes.select("*", tag).join(assignments, "tag")
    )
    blocks = with_blocks(
        assigned_nodes, "home", F.greatest("size", F.lit(_MIN_LOAD)), block_ngrams
    )
    return blocks, build_group_tiles(candidates.join(blocks, "tag"), "band")


def _sketch_column(n: int, banding: Banding, seed: int) -> Column:
    def sketch(texts: pa.Array) -> pa.StructArray:
        hashes, offsets = hash_shingles(texts, n)
        signatures = compute_signatures(
            hashes, offsets, banding.bands * banding.rows, seed
        )
        bands = np.arange(banding.bands, dtype=np.uint64)
        for row in range(banding.rows):
            bands = mix64(mix64(bands) + signatures[:, row :: banding.rows])
        ngram_sets = _to_ngram_sets(hashes, offsets)
        nodes = pa.array(
            [
                hashlib.sha256(ngrams).digest()[:16] if len(ngrams) else None
                for ngrams in ngram_sets
            ],
            pa.binary(),
        )
        columns = [
            nodes,
            pa.array(map(len, ngram_sets), pa.int64()),
            matrix_to_list_array(bands.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["node", "size", "bands"])

    return apply_arrow_udf(
        sketch, "struct<node:binary, size:long, bands:array<long>>", "text"
    )


def _to_ngram_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_hashes = (
        np.sort(hashes[begin:end]) for begin, end in zip(offsets, offsets[1:])
    )
    return [
        np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
        for ngrams in sorted_hashes
    ]


def _jaccard_match_mask(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, n: int, threshold: float
) -> np.ndarray:
    """Flag left/right pairs with exact Jaccard >= `threshold` by multiplying incidence matrices of shared n-grams."""
    ngram_sets = _to_ngram_sets(*hash_shingles(texts, n))
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    text_ids = np.repeat(np.arange(len(ngram_sets)), sizes)
    _, ngram_ids, doc_freq = np.unique(
        np.concatenate(ngram_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    for side in (left, right):
        on_side = np.bincount(side, minlength=len(ngram_sets)) > 0
        is_shared &= (
            np.bincount(ngram_ids[on_side[text_ids]], minlength=len(doc_freq)) > 0
        )
    text_ids = text_ids[is_shared[ngram_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]

    intersection = np.zeros((len(left), len(right)))
    num_columns = is_shared.sum()
    for start in range(0, num_columns, _COLUMNS_PER_CHUNK):
        incidence = np.zeros(
            (len(ngram_sets), min(_COLUMNS_PER_CHUNK, num_columns - start)), np.float32
        )
        in_chunk = (column_ids >= start) & (column_ids < start + _COLUMNS_PER_CHUNK)
        incidence[text_ids[in_chunk], column_ids[in_chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection) >= threshold
