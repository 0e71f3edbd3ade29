"""Read and write tables as UTF-8 CSV with a header and RFC 4180 quoting, so values round-trip in standard readers."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chairside.sources import filesystem
from chairside.sources.versions import COMMIT_MARKER

# Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so files are kept small.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Write `df` to a new directory. Null and the empty string are both written as an empty field."""
    df.write.options(
        **_CSV_OPTIONS, sep=separator, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read the output of `write_csv`, failing on a header mismatch or malformed record. Empty fields are null."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, sep=separator)
        .csv(filesystem.literal(folder))
    )


def export_csv(df: DataFrame, path: str, separator: str = ",") -> str:
    """Publish `df` as CSV, replacing any previous export, and return the output directory, `<path>/current`.

    Downstream tools need a fixed path, so the export is staged under `<path>/_history` and then swapped with the
    previous one, which is archived there. A run that fails while writing leaves the previous export intact.
    """
    spark = df.sparkSession
    current_dir = f"{path}/current"
    current_exists = filesystem.exists(spark, current_dir)
    if current_exists and not filesystem.exists(
        spark, f"{current_dir}/{COMMIT_MARKER}"
    ):
        raise FileExistsError(f"{current_dir} is not an earlier export")
    staging_dir = (
        f"{path}/_history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    write_csv(df, staging_dir, separator)
    filesystem.create_file(spark, f"{staging_dir}/{COMMIT_MARKER}")
    if current_exists:
        filesystem.rename(spark, current_dir, f"{staging_dir}-replaced")
    filesystem.rename(spark, staging_dir, current_dir)
    return current_dir
