from pyspark.sql import functions as F

from chairside.llm.compression import (
    MAX_EXPANSION,
    compress_text,
    decompress_in_chunks,
    decompress_text,
)
from tests.llm.corpora import generate_text
from tests.support import create_df


def test_round_trip_is_lossless_with_bounded_expansion_ratio(spark):
    # The last value is deliberately invalid UTF-8.
    values = [
        None,
        b"",
        b"\0",
        generate_text(1, 50_000).encode(),
        b"ab " * 500_000,
        b"cut \xc3",
    ]
    df = create_df(spark, "raw binary", [(value,) for value in values])
    compressed_df = df.select(compress_text(F.col("raw").cast("string")).alias("small"))
    rows = compressed_df.select(
        F.length("small"), decompress_text("small").cast("binary")
    ).collect()
    assert [bytes(text) for _, text in rows] == [value or b"" for value in values]
    assert all(size >= len(text) // MAX_EXPANSION for size, text in rows)


def test_decompresses_batch_in_chunks_of_about_one_megabyte(spark):
    values = [b"", *[bytes([letter]) * 600_000 for letter in b"abcde"], b""]
    compressed = (
        create_df(spark, "raw binary", [(value,) for value in values])
        .select(compress_text("raw"))
        .toArrow()[0]
    )
    chunks = list(decompress_in_chunks(compressed.combine_chunks()))
    assert [row_slice for row_slice, _ in chunks] == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 7),
    ]
    assert all(texts.to_pylist() == values[row_slice] for row_slice, texts in chunks)
