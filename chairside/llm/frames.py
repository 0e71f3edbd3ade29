"""Shared Spark helpers for the corpus operators: document keys, Arrow batches and checkpoints."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName
from chairside.operators.reuse import materialize
from chairside.session import session_settings

# Identifies documents even when ids are null or duplicated. Rows with the same id and text share a key.
DOCUMENT_KEY = ["doc", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1m"

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB unless already configured, since task memory is a multiple of the batch size."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def apply_arrow_udf(
    function: Callable[..., pa.Array], result_type: str, *columns: ColumnOrName
) -> Column:
    """Apply `function` to `columns` as an Arrow UDF, marked nondeterministic so filters do not re-evaluate it."""
    use_small_batches(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type).asNondeterministic()(*columns)


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def digest(content: ColumnOrName) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary value."""
    return F.unhex(F.sha2(content, 256).substr(1, 32))


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch space and clean up its shuffle files."""
    with session_settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df)


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns. `doc` sorts like `doc_id`, with nulls last."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc.alias("doc"), F.xxhash64("text").alias("text_hash")]


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct alongside its key, avoiding name collisions with intermediate columns."""
    return documents.select(F.struct("*").alias("row"), *document_key())


def unpack_documents(df: DataFrame, result_columns: Iterable[str] = ()) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or replacing `result_columns`."""
    row = F.col("row")
    for name in result_columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]
