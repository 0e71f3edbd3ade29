"""Readers for the landing folder, where clinic files arrive as `<kind>_<number>.<extension>`."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.layouts import TableSpec
from chairside.sources.filesystem import literal

# By default, a file stream skips files over a week older than the newest file, which would drop late arrivals.
_NO_AGE_LIMIT = "36500d"

# Spark's default file open cost of 4 MB limits each task to 32 files, regardless of how small they are.
_OPEN_COST_BYTES = 64 * 2**10

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_TRAILING_NUMBER = r"[_.](-?\d+)\.\w+$"


def read_many_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a batch or streaming `read_fn` with one listing task per core and many small files per scan task.

    A file source reads these settings from its originating session on every execution, so it is created in a separate
    session. The returned DataFrame is bound to `spark`, whose explicit settings take precedence.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    session = spark.newSession()
    view_name = f"files_{uuid.uuid4().hex}"
    for key, value in (defaults | spark.conf.getAll).items():
        # Keys without the `spark.` prefix are filesystem options, such as the storage account.
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    read_fn(session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_landed_files(
    spark: SparkSession, folder: str, name_pattern: str, max_bytes: int | None = None
) -> DataFrame:
    """Read each file matching a glob pattern as one row of up to 2 GB. See `with_file_metadata` for the columns."""
    files = read_many_files(
        spark,
        lambda session: session.read.load(
            literal(folder),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            **_reader_options(name_pattern),
        ),
    )
    return with_file_metadata(
        files if max_bytes is None else files.filter(F.col("length") <= max_bytes)
    )


def read_landed_lines(
    spark: SparkSession, paths: list[str], name_pattern: str, above_bytes: int
) -> DataFrame:
    """Read matching files larger than `above_bytes` as one binary `line` per row, with its `path` and split offset."""

    def read_lines(session: SparkSession) -> DataFrame:
        lines = session.read.load(
            list(map(literal, paths)),
            "text",
            lineSep="\n",
            **_reader_options(name_pattern),
        )
        return lines.filter(F.col("_metadata.file_size") > above_bytes).select(
            unescape_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").cast("binary").alias("line"),
        )

    return read_many_files(spark, read_lines)


def watch_landed_files(
    spark: SparkSession,
    folder: str,
    name_pattern: str,
    max_bytes: int,
    bytes_per_batch: int = 2**35,
) -> DataFrame:
    """Streaming version of `read_landed_files`. Files larger than `max_bytes` populate only `unread_path`.

    Files must arrive atomically, for example by being moved into the folder.
    """
    options = {
        **_reader_options(name_pattern),
        "maxBytesPerTrigger": bytes_per_batch,
        "maxFileAge": _NO_AGE_LIMIT,
    }
    files = read_many_files(
        spark,
        lambda session: session.readStream.load(
            literal(folder), "binaryFile", _BINARY_FILE_SCHEMA, **options
        ),
    )
    oversized = files.filter(F.col("length") > max_bytes).select(
        F.col("path").alias("unread_path")
    )
    return with_file_metadata(files.filter(F.col("length") <= max_bytes)).unionByName(
        oversized, allowMissingColumns=True
    )


def watch_table(
    spark: SparkSession,
    folder: str,
    layout: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders using the declared schema."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(layout.schema).options(
            **_reader_options("*.parquet"), maxFileAge=_NO_AGE_LIMIT
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(literal(folder))

    return read_many_files(spark, read_stream)


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Derive `file_id` and `file_name` from `path` and return them with the chunk metadata and `content`.

    The chunk metadata is `piece_no`, `records_before` and `unclosed` (whether the chunk is inside an unclosed quote).
    If these columns are missing, each row is treated as a complete file.
    """
    file_name = F.substring_index("path", "/", -1)
    defaults = {
        "piece_no": F.lit(0).cast("long"),
        "records_before": F.lit(0).cast("long"),
        "unclosed": F.lit(False),
    }
    chunk_columns = [
        column if column in files.columns else value.alias(column)
        for column, value in defaults.items()
    ]
    return files.select(
        file_number(file_name).alias("file_id"),
        file_name.alias("file_name"),
        *chunk_columns,
        "content",
    )


def file_number(file_name: Column) -> Column:
    """Extract the trailing number from a file name, or null if there is none."""
    return F.regexp_extract(file_name, _TRAILING_NUMBER, 1).try_cast("long")


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded Spark path. Unlike URL decoding, this preserves plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _reader_options(name_pattern: str) -> dict[str, str]:
    return {"pathGlobFilter": name_pattern, "recursiveFileLookup": "true"}
