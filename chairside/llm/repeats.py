"""Shard the search for repeated text windows, so that each task needs only a small part of the corpus.

A window's *anchor* is its n-gram with the smallest hash (its minimizer). Identical windows have the same anchor, so
partitioning by anchor misses no matches. Adjacent windows usually share an anchor and are shuffled together as one
text *segment*. Three lossless steps keep the shards small:

1. Segments whose anchor occurs only once in the corpus are pruned, since they cannot contain a repeat.
2. Segments with a hot anchor are deduplicated and counted before matching, and their matches are joined back to the
   documents. Segments with a rare anchor are shuffled directly to their shard along with their document key.
3. Segments with a skewed anchor (one with too many distinct segments, such as a line found in a third of all
   documents) are split again using longer anchors. The longest is the window itself, which has only one segment.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.arrays import (
    to_list_array,
    list_offsets,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from chairside.llm.compression import (
    compress_text,
    decompress_in_chunks,
    decompress_text,
)
from chairside.llm.frames import (
    DOCUMENT_KEY,
    digest,
    document_key,
    pack_documents,
    apply_arrow_udf,
    checkpoint_to_scratch,
    use_small_batches,
)
from chairside.llm.units import Bytes, Words
from chairside.operators.aggregates import union_all
from chairside.operators.joins import lookup_join
from chairside.session import shuffle_partitions

# Maximum number of segments per anchor in a shard. An anchor with more occurrences than this is treated as hot.
HOT_ANCHOR_THRESHOLD = 4096

# Takes a shard with each segment's `text`, its `copies`, and the `first_doc` and `last_doc` containing it. Returns
# the windows to remove, in order, as three arrays: the segment index, the start offset within the segment, and the
# document that retains the window (None to remove it from all documents).
Matcher = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray | None]]

_WINDOWS_PER_CHUNK = 2**15
_SEGMENTS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)

_REMOVAL_SCHEMA = "struct<units:long, removed:long, spans:array<struct<begin:long, end:long>>, kept:binary>"


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for finding repeats of `window` units (bytes or words), sharded by anchors of at least `anchor` units."""

    units: type[Bytes] | type[Words]
    window: int
    anchor: int
    shard_bytes: int
    crowd_limit: int = HOT_ANCHOR_THRESHOLD

    def __post_init__(self) -> None:
        if not self.units.SHORTEST_GRAM <= self.anchor <= self.window:
            raise ValueError(
                f"A window must have a length of at least {self.units.SHORTEST_GRAM}"
            )

    def longer_anchors(self) -> list[int]:
        """Return the increasing anchor lengths used to split skewed anchors, up to the full window length."""
        slack = self.window - self.anchor
        return sorted(
            {self.window - slack // 3, self.window - slack // 12, self.window}
            - {self.anchor}
        )


def remove_repeats(
    documents: DataFrame, search: RepeatSearch, matcher: Matcher
) -> DataFrame:
    """Remove the windows found by `matcher` from each document.

    Returns the document as `row`, its total and removed unit counts (`units`, `removed`), the merged `spans` that
    were removed, and the remaining text as binary (`kept`).
    """

    def remove_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_matched_spans(search.units(chunk), matches[rows])
                for rows, chunk in decompress_in_chunks(texts)
            ]
        )

    use_small_batches(documents.sparkSession)
    rare_segments, hot_segments = _find_shared_segments(documents, search)
    removals = (
        _match_rare_anchors(rare_segments, search, matcher)
        .unionByName(
            _match_hot_anchors(_without_crowds(hot_segments, search), search, matcher)
        )
        .filter(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("starts", "begin", "end")).alias("matches"))
    )
    # Text is compressed for the shuffle. It is decompressed a second time only if the caller reads `row.text`.
    text_field = next(
        field for field in documents.schema if field.name.lower() == "text"
    )
    text = F.when(F.col("has_text"), decompress_text("text")).cast(text_field.dataType)
    return (
        pack_documents(documents)
        .withColumns(
            {"text": compress_text("row.text"), "has_text": F.isnotnull("row.text")}
        )
        .withColumn("row", F.col("row").withField("text", F.lit("")))
        .join(checkpoint_to_scratch(removals), DOCUMENT_KEY, "left")
        .select(
            "row",
            text.alias("text"),
            apply_arrow_udf(remove_spans, _REMOVAL_SCHEMA, "text", "matches").alias(
                "removal"
            ),
        )
        .select(
            F.col("row").withField(text_field.name, F.col("text")).alias("row"),
            "removal.*",
        )
    )


def _find_shared_segments(
    documents: DataFrame, search: RepeatSearch
) -> tuple[DataFrame, DataFrame]:
    """Return the segments whose anchor occurs more than once, split into (rare anchors, hot anchors).

    Tracking the segments to prune, rather than those to keep, avoids a skewed join on hot anchors.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, _, _, anchor = _find_segments(
                search.units(batch["text"]), search.window, search.anchor
            )
            key = {name: batch[name].take(row_ids) for name in DOCUMENT_KEY}
            segment_ids = (
                np.arange(len(row_ids))
                - np.searchsorted(row_ids, np.arange(len(batch)))[row_ids]
            )
            yield pa.record_batch(
                key | {"anchor": anchor, "number": segment_ids.astype(np.int32)}
            )

    texts = documents.select(*document_key(), F.col("text").cast("binary"))
    is_hot = F.col("uses") > search.crowd_limit
    # A single pass yields a row per hot anchor, plus a null-anchor row listing each document's singleton segments.
    anchor_summary = checkpoint_to_scratch(
        texts.mapInArrow(
            extract_anchors, "doc long, text_hash long, anchor long, number int"
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            *[F.min(name).alias(name) for name in (*DOCUMENT_KEY, "number")],
        )
        .filter((F.col("uses") == 1) | is_hot)
        .groupBy(F.when(is_hot, F.col("anchor")).alias("anchor"), *DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("number")).alias("skipped"))
    )
    singletons = anchor_summary.filter(F.isnull("anchor")).drop("anchor")
    compressed = (
        texts.withColumn("text", compress_text("text"))
        .join(singletons, DOCUMENT_KEY, "left")
        .withColumn("start", F.lit(0))
    )
    hot_anchors = anchor_summary.filter(F.isnotnull("anchor")).select(
        "anchor", F.lit(True).alias("common")
    )
    flagged = checkpoint_to_scratch(
        lookup_join(
            _split_into_segments(compressed, search, search.anchor, expand=True),
            hot_anchors,
            ["anchor"],
        )
    )
    rare_segments, hot_segments = (
        flagged.filter(predicate("common")).drop("common")
        for predicate in (F.isnull, F.isnotnull)
    )
    return rare_segments, checkpoint_to_scratch(
        hot_segments.withColumn("digest", digest("text"))
    )


def _without_crowds(stretches: DataFrame, search: RepeatSearch) -> DataFrame:
    unskewed_parts = []
    for anchor_length in search.longer_anchors():
        distinct_counts = stretches.groupBy("anchor").agg(
            F.count_distinct("digest").alias("variants")
        )
        skewed_anchors = checkpoint_to_scratch(
            distinct_counts.filter(F.col("variants") > search.crowd_limit)
        )
        if skewed_anchors.isEmpty():
            break
        flagged = lookup_join(stretches, skewed_anchors, ["anchor"])
        unskewed_parts.append(flagged.filter(F.isnull("variants")).drop("variants"))
        skewed_segments = flagged.filter(F.isnotnull("variants")).select(
            *DOCUMENT_KEY,
            "text",
            F.explode("starts").alias("start"),
            F.array().cast("array<int>").alias("skipped"),
        )
        stretches = checkpoint_to_scratch(
            _split_into_segments(skewed_segments, search, anchor_length).withColumn(
                "digest", digest("text")
            )
        )
    return union_all([*unskewed_parts, stretches])


def _split_into_segments(
    texts: DataFrame, search: RepeatSearch, anchor_length: int, expand: bool = False
) -> DataFrame:
    """Split texts, each at offset `start` in its document, into segments. Set `expand` to decompress them first.

    Segments whose index within their text is listed in `skipped` are dropped.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in (
                decompress_in_chunks(batch["text"])
                if expand
                else [(slice(None), batch["text"])]
            ):
                yield from _segment_batch(
                    batch[rows], search.units(chunk), search.window, anchor_length
                )

    return texts.mapInArrow(
        split_batches,
        "doc long, text_hash long, anchor long, text binary, starts array<int>",
    )


def _match_rare_anchors(
    stretches: DataFrame, search: RepeatSearch, matcher: Matcher
) -> DataFrame:
    """Find the matches in each segment using a single shuffle."""
    partitioned = _repartition_by_anchor(stretches).withColumns(
        {
            "copies": F.size("starts").cast("long"),
            "first_doc": F.col("doc"),
            "last_doc": F.col("doc"),
        }
    )
    return _match_shards(partitioned, [*DOCUMENT_KEY, "starts"], search, matcher)


def _match_hot_anchors(
    stretches: DataFrame, search: RepeatSearch, matcher: Matcher
) -> DataFrame:
    """Find the matches in each segment, deduplicating first to avoid sending all its copies to one task."""
    doc_bounds = [F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")]
    distinct_segments = stretches.groupBy("anchor", "digest", "text").agg(
        F.sum(F.size("starts")).alias("copies"), *doc_bounds
    )
    matches = checkpoint_to_scratch(
        _match_shards(
            _repartition_by_anchor(distinct_segments), ["digest"], search, matcher
        )
    )
    return (
        stretches.select(*DOCUMENT_KEY, "digest", "starts")
        .join(matches, "digest")
        .drop("digest")
    )


def _repartition_by_anchor(stretches: DataFrame) -> DataFrame:
    n_partitions = shuffle_partitions(stretches.sparkSession)
    return stretches.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor", "text"
    )


def _match_shards(
    partitioned: DataFrame, key: list[str], search: RepeatSearch, matcher: Matcher
) -> DataFrame:
    """Run `matcher` on every shard and merge consecutive windows into ranges, each with its segment's `key`."""

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, search.shard_bytes):
            distinct_segments, offsets = _deduplicate_segments(shard)
            segment_ids, starts, owner_doc = matcher(distinct_segments)
            runs = run_offsets(
                segment_ids,
                starts - np.arange(len(starts)),
                segment_ids if owner_doc is None else owner_doc,
            )
            matched_ids = segment_ids[runs[:-1]]
            row_counts = np.diff(offsets)[matched_ids]
            row_ids = concat_ranges(offsets[matched_ids], row_counts)
            first_window = np.repeat(runs[:-1], row_counts)
            last_window = np.repeat(runs[1:] - 1, row_counts)
            yield pa.record_batch(
                {
                    **{name: shard[name].take(row_ids) for name in key},
                    "begin": starts[first_window],
                    "end": starts[last_window] + search.window,
                    "keeper": (
                        pa.nulls(len(first_window), pa.int64())
                        if owner_doc is None
                        else owner_doc[first_window]
                    ),
                }
            )

    key_ddl = partitioned.select(*key).schema.toDDL()
    return partitioned.mapInArrow(
        match_shards, f"{key_ddl}, begin long, end long, keeper long"
    )


def _deduplicate_segments(shard: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Aggregate each run of identical segments into one row, and return those rows with the run offsets."""
    offsets = run_offsets(shard["text"].dictionary_encode().indices.to_numpy())
    reducers = {"copies": np.add, "first_doc": np.minimum, "last_doc": np.maximum}
    columns = {
        name: reducer.reduceat(shard[name].to_numpy(), offsets[:-1])
        for name, reducer in reducers.items()
    }
    return (
        pa.record_batch({"text": shard["text"].take(offsets[:-1]), **columns}),
        offsets,
    )


def _find_segments(
    units: Bytes | Words, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return a batch's segments, in order, as arrays of row index, begin offset, end offset and anchor hash."""
    ngrams_per_window = window - anchor + 1
    n_windows = units.offsets[-1] - window + 1
    change_points = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    previous_position = -1
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        ngram_hashes = units.grams(
            anchor,
            chunk_start,
            min(chunk_start + _WINDOWS_PER_CHUNK, n_windows) + ngrams_per_window - 1,
        )
        anchor_positions = _sliding_argmin(ngram_hashes, ngrams_per_window)
        run_starts = run_offsets(anchor_positions)[
            int(chunk_start + anchor_positions[0] == previous_position) : -1
        ]
        change_points.append(chunk_start + run_starts)
        hashes.append(ngram_hashes[anchor_positions[run_starts]])
        previous_position = chunk_start + anchor_positions[-1]
    change_points = np.concatenate(change_points)
    hashes = np.concatenate(hashes)

    boundaries = np.sort(np.concatenate([change_points, units.offsets]))
    begin = boundaries[:-1]
    row_ids = np.searchsorted(units.offsets[:-1], begin, "right") - 1
    stop = np.minimum(boundaries[1:], units.offsets[row_ids + 1] - window + 1)
    row_ids, begin, stop = [column[begin < stop] for column in (row_ids, begin, stop)]
    return (
        row_ids,
        begin,
        stop + window - 1,
        hashes[np.searchsorted(change_points, begin, "right") - 1].view(np.int64),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` hashes. Compares only the high bits; ties go to the first."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)


def _segment_batch(
    batch: pa.RecordBatch, units: Bytes | Words, window: int, length: int
) -> Iterator[pa.RecordBatch]:
    row_ids, begin, end, anchor = _find_segments(units, window, length)
    first_segment_ids = np.searchsorted(row_ids, np.arange(len(batch)))
    skipped_ids = (
        batch["skipped"].flatten().to_numpy()
        + first_segment_ids[offsets_to_run_ids(list_offsets(batch["skipped"]))]
    )
    selected_ids = np.delete(np.arange(len(begin)), skipped_ids)
    starts = (
        begin - units.offsets[row_ids] + batch["start"].to_numpy()[row_ids]
    ).astype(np.int32)
    for chunk_start in range(0, len(selected_ids), _SEGMENTS_PER_CHUNK):
        chunk = selected_ids[chunk_start : chunk_start + _SEGMENTS_PER_CHUNK]
        key = {name: batch[name].take(row_ids[chunk]) for name in DOCUMENT_KEY}
        key |= {
            "anchor": anchor[chunk],
            "text": units.excerpts(begin[chunk], end[chunk], np.arange(len(chunk) + 1)),
        }
        grouped = pa.table(key | {"start": starts[chunk]}).group_by(
            list(key), use_threads=False
        )
        yield from grouped.aggregate([("start", "list")]).rename_columns(
            {"start_list": "starts"}
        ).to_batches()


def _iter_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into shards of about `size` bytes, never splitting an anchor across shards."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchor_starts = run_offsets(rows["anchor"].to_numpy())[:-1]
        boundaries = anchor_starts[
            run_offsets(anchor_starts * rows["text"].nbytes // (len(rows) * size))[:-1]
        ]
        yield from (rows[begin:end] for begin, end in zip(boundaries, boundaries[1:]))
        remainder = rows[boundaries[-1] :]
    if remainder is not None:
        yield remainder


def _remove_matched_spans(
    units: Bytes | Words, matches: pa.ListArray
) -> pa.StructArray:
    flat_matches = matches.flatten()
    match_ids = offsets_to_run_ids(list_offsets(flat_matches.field("starts")))
    segment_starts = (
        units.offsets[offsets_to_run_ids(list_offsets(matches))[match_ids]]
        + flat_matches.field("starts").flatten().to_numpy()
    )
    begin, end = (
        segment_starts + flat_matches.field(name).to_numpy()[match_ids]
        for name in ("begin", "end")
    )
    begin, end = _merge_ranges(begin, end, units.offsets)

    offsets = np.searchsorted(begin, units.offsets)
    text_start = units.offsets[offsets_to_run_ids(offsets)]
    spans = pa.StructArray.from_arrays(
        [begin - text_start, end - text_start], ["begin", "end"]
    )
    remaining_text = units.excerpts(
        np.sort(np.concatenate([units.offsets[:-1], end])),
        np.sort(np.concatenate([begin, units.offsets[1:]])),
        offsets + np.arange(len(offsets)),
    )
    columns = [
        np.diff(units.offsets),
        np.diff(counts_to_offsets(end - begin)[offsets]),
        to_list_array(offsets, spans),
        remaining_text,
    ]
    return pa.StructArray.from_arrays(columns, ["units", "removed", "spans", "kept"])


def _merge_ranges(
    begin: np.ndarray, end: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within the same text."""
    begin, end = np.sort(begin), np.sort(end)
    is_boundary = np.ones(len(begin) + 1, bool)
    is_boundary[1:-1] = (begin[1:] > end[:-1]) | (
        (begin[1:] == end[:-1]) & np.isin(begin[1:], text_starts)
    )
    return begin[is_boundary[:-1]], end[is_boundary[1:]]
