"""Compress text columns to reduce shuffle size, since the default shuffle codec compresses prose poorly."""

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column

from chairside.functions.text import ColumnOrName, as_column
from chairside.llm.arrays import counts_to_offsets, run_offsets
from chairside.llm.frames import apply_arrow_udf

# Batches are sized by compressed bytes, so highly compressible text is padded to cap the decompressed batch size.
MAX_EXPANSION = 8

_CHUNK_BYTES = 2**20


def compress_text(text: ColumnOrName) -> Column:
    """Compress a text column to binary with Zstandard. Null is treated as empty, and invalid UTF-8 is preserved."""

    def compress(texts: pa.Array) -> pa.Array:
        compress_fn = zstandard.ZstdCompressor(level=1).compress
        raw_texts = texts.fill_null(b"").to_pylist()
        return pa.array(
            [
                compress_fn(raw).ljust(len(raw) // MAX_EXPANSION, b"\0")
                for raw in raw_texts
            ],
            pa.binary(),
        )

    return apply_arrow_udf(compress, "binary", as_column(text).cast("binary"))


def decompress_text(value: ColumnOrName) -> Column:
    """Decompress a column produced by `compress_text` back to a string."""
    return apply_arrow_udf(expand, "binary", value).cast("string")


def expand(values: pa.Array) -> pa.Array:
    """Decompress an Arrow batch of compressed texts to bytes on an executor."""
    decompress_fn = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [decompress_fn(frame, allow_extra_data=True) for frame in values.to_pylist()],
        pa.binary(),
    )


def decompress_in_chunks(values: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, decompressed texts) in chunks of about 1 MiB, the size of an uncompressed batch."""
    sizes = [zstandard.frame_content_size(frame) for frame in values.to_pylist()]
    chunk_offsets = run_offsets(counts_to_offsets(sizes)[:-1] // _CHUNK_BYTES).tolist()
    for row_slice in map(slice, chunk_offsets, chunk_offsets[1:]):
        yield row_slice, expand(values[row_slice])
