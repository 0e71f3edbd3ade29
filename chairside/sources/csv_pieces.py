"""Split very large CSV exports into chunks that separate tasks can parse.

Quoted fields may contain line breaks, so a task that starts in the middle of a file cannot locate record boundaries.
Each block of lines is therefore scanned for both initial states: outside and inside a quoted field. A window over the
scan results finds the blocks that start on a record boundary, and the others are merged with the preceding block.
It also counts the records before each block, so record numbers are the same whether a file is read whole or in chunks.

Exports may contain personal names. Blocks are therefore encrypted in scratch space and shuffles, using a key that is
generated for each read and never appears in a query plan or table.
"""

import hashlib
import re
import secrets
import sys
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chairside.operators.reuse import materialize
from chairside.sources.csv_exports import FIRST_RECORD_PATTERN, RECORD_PATTERNS
from chairside.sources.landing import (
    with_file_metadata,
    read_landed_files,
    read_landed_lines,
    watch_landed_files,
)

# Pickle by value so that executors can pack and concatenate blocks without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Session setting: the maximum size, in bytes, of an export parsed by a single task. Chunking costs two shuffles.
WHOLE_FILE_LIMIT = "spark.chairside.wholeFileLimit"
DEFAULT_WHOLE_FILE_LIMIT = 64 * 2**20

# For each separator, matches text that ends outside a quoted field. Quoting can only begin at the start of a field.
_BALANCED_QUOTES_PATTERNS = {
    separator: re.compile(
        rb'(?:[^"]++|(?<=[^%b\r\n])"|"(?:[^"]++|"")*+")*+' % separator.encode()
    )
    for separator in RECORD_PATTERNS
}
_SEPARATORS = {"comma": ",", "semicolon": ";"}
_NONCE_BYTES = 16

# Whether a block ends inside a quoted field, and how many records end in the block. There is one result for each
# separator and initial quote state (outside a quoted field, then inside one).
_SCAN_RESULT_TYPE = pa.struct({"ends_quoted": pa.bool_(), "records": pa.int64()})
_BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split_start": pa.int64(),
        "block_no": pa.int64(),
        "content": pa.binary(),
        "header": pa.binary(),
        **dict.fromkeys(_SEPARATORS, pa.list_(_SCAN_RESULT_TYPE)),
    }
)
_BLOCK_ORDER = ("split_start", "block_no")


def read_exports(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Read CSV exports like `read_landed_files`, splitting large files into chunks that each repeat the header."""
    limit = _whole_file_limit(spark)
    whole_files = read_landed_files(spark, folder, name_pattern, max_bytes=limit)
    lines = read_landed_lines(spark, [folder], name_pattern, above_bytes=limit)
    return (
        whole_files
        if lines.isEmpty()
        else whole_files.unionByName(_assemble_chunks(lines))
    )


def watch_exports(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Return a stream of the exports that land in `folder`. Pass each micro-batch through `with_file_chunks`."""
    return watch_landed_files(
        spark, folder, name_pattern, max_bytes=_whole_file_limit(spark)
    )


def with_file_chunks(batch: DataFrame) -> DataFrame:
    """Read the large files of a `watch_exports` micro-batch as chunks. The batch size bounds the number of files."""
    whole_files = batch.where(F.isnull("unread_path")).drop("unread_path")
    if not (paths := batch.agg(F.collect_list("unread_path")).first()[0]):
        return whole_files
    lines = read_landed_lines(batch.sparkSession, paths, "*", above_bytes=0)
    return whole_files.unionByName(materialize(_assemble_chunks(lines)))


def _whole_file_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(WHOLE_FILE_LIMIT, str(DEFAULT_WHOLE_FILE_LIMIT)))


def _assemble_chunks(lines: DataFrame) -> DataFrame:
    key = secrets.token_bytes(32)
    blocks = materialize(
        lines.mapInArrow(
            partial(_pack_blocks, key=key), from_arrow_schema(_BLOCK_SCHEMA)
        )
    )
    assigned_blocks = blocks.select("path", *_BLOCK_ORDER, "content").join(
        _assign_chunk_numbers(blocks), ["path", *_BLOCK_ORDER]
    )
    chunks = assigned_blocks.groupBy("path", "piece_no", "unclosed", "header").agg(
        F.min("records_before").alias("records_before"),
        F.sort_array(F.collect_list(F.struct(*_BLOCK_ORDER, "content")))[
            "content"
        ].alias("blocks"),
    )
    schema = "path string, piece_no long, unclosed boolean, records_before long, content binary"
    return with_file_metadata(
        chunks.mapInArrow(partial(_concat_blocks, key=key), schema)
    )


def _assign_chunk_numbers(blocks: DataFrame) -> DataFrame:
    """Return each block's chunk number and file `header`. The windows process only block metadata, not content.

    A chunk is one block plus any consecutive following blocks that start inside a quoted field. Blocks after an
    unclosed quote remain separate chunks, as they may make up most of the file.
    """
    file_window = Window.partitionBy("path").orderBy(*_BLOCK_ORDER)
    scan_results = F.when(
        F.col("header").cast("string").contains(";"), F.col("semicolon")
    ).otherwise(F.col("comma"))
    ends_quoted = scan_results["ends_quoted"]
    # A block either resets the quote state (same final state for both initial states), preserves it, or toggles it.
    reset_count = F.count_if(ends_quoted[0] == ends_quoted[1]).over(file_window)
    toggle_count = F.count_if(ends_quoted[0]).over(
        Window.partitionBy("path", "settled").orderBy(*_BLOCK_ORDER)
    )
    starts_quoted = F.col("starts_quoted")
    prior_record_count = F.col("ended")
    return (
        blocks.withColumn(
            "header", F.first("header", ignorenulls=True).over(file_window)
        )
        .withColumn("settled", reset_count)
        .withColumn("ends_quoted", toggle_count % 2 == 1)
        .withColumn(
            "starts_quoted", F.lag("ends_quoted", default=False).over(file_window)
        )
        .withColumn("records", scan_results["records"][starts_quoted.cast("int")])
        .withColumn("ended", F.sum("records").over(file_window) - F.col("records"))
        .withColumn(
            "unclosed",
            starts_quoted
            & (prior_record_count == F.sum("records").over(Window.partitionBy("path"))),
        )
        .withColumn(
            "piece_no",
            F.count_if(~starts_quoted | F.col("unclosed")).over(file_window) - 1,
        )
        .withColumn("records_before", F.greatest(prior_record_count - 1, F.lit(0)))
        .select(
            "path", *_BLOCK_ORDER, "header", "piece_no", "unclosed", "records_before"
        )
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], key: bytes
) -> Iterator[pa.RecordBatch]:
    """Pack the lines of each Arrow batch into one encrypted block per file split."""
    block_numbers = count()
    for batch in batches:
        for split in (
            pa.table(batch).group_by(["path", "split_start"]).aggregate([]).to_pylist()
        ):
            split_lines = batch.filter(
                (pc.field("path") == split["path"])
                & (pc.field("split_start") == split["split_start"])
            )
            content, nonce = b"\n".join(
                split_lines["line"].to_pylist()
            ) + b"\n", secrets.token_bytes(_NONCE_BYTES)
            header = (
                FIRST_RECORD_PATTERN.match(content)[1]
                if split["split_start"] == 0
                else None
            )
            block = {
                "block_no": next(block_numbers),
                "content": nonce + _apply_stream_cipher(key + nonce, content),
                "header": header,
            }
            for name, separator in _SEPARATORS.items():
                block[name] = [
                    _scan_block(prefix + content, separator) for prefix in (b"", b'"')
                ]
            yield pa.RecordBatch.from_pylist([split | block], _BLOCK_SCHEMA)


def _scan_block(text: bytes, separator: str) -> dict:
    ends_quoted = not _BALANCED_QUOTES_PATTERNS[separator].fullmatch(text)
    return {
        "ends_quoted": ends_quoted,
        "records": RECORD_PATTERNS[separator].subn(b"", text)[1] - ends_quoted,
    }


def _concat_blocks(
    batches: Iterator[pa.RecordBatch], key: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, (header, blocks) in enumerate(
            zip(batch["header"].to_pylist(), batch["blocks"])
        ):
            plaintexts = [
                _apply_stream_cipher(key + block[:_NONCE_BYTES], block[_NONCE_BYTES:])
                for block in blocks.as_py()
            ]
            content = b"".join(
                [header, b"\n", *plaintexts]
                if batch["piece_no"][index].as_py()
                else plaintexts
            )
            chunk_metadata = batch.slice(index, 1).drop_columns(["header", "blocks"])
            yield chunk_metadata.append_column("content", pa.array([content]))


def _apply_stream_cipher(seed: bytes, data: bytes) -> bytes:
    """Encrypt or decrypt `data` with a SHAKE-256 keystream. Never reuse the secret seed for another plaintext."""
    keystream = hashlib.shake_256(seed).digest(len(data))
    return (
        np.frombuffer(data, np.uint8) ^ np.frombuffer(keystream, np.uint8)
    ).tobytes()
