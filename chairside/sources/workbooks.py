"""Convert each sheet in a folder of workbooks to a CSV table of string columns."""

import csv
import io
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chairside.operators.reuse import materialize
from chairside.session import run_concurrently, scratch_folder, shuffle_partitions
from chairside.sources import filesystem, xlsx
from chairside.sources.landing import (
    file_number,
    read_landed_files,
    read_many_files,
    unescape_path,
)
from chairside.sources.versions import VersionStore

# Pickle by value so executors can decode workbooks and sheets without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)
_CONVERTED_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "sheet_no": pa.int32(),
        "table_name": pa.string(),
        "row_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
    }
)

# The placeholder for empty partition values, and the characters that are percent-encoded in partition paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Captures the percent-encoded table name, workbook name and sheet number from a sheet's output path.
_SHEET_PATH_PATTERN = (
    rf"/table_name=(?:{_HIVE_DEFAULT_PARTITION})?([^/]*)/sheet=([^/]*)\.(\d+)/[^/]*$"
)


def read_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Parse workbooks into one row of string `cells` per sheet row. A corrupt workbook yields one `problem` row."""
    # Repartition to avoid skew: the scan packs files by size, which would put the largest workbooks in one task.
    repartitioned = workbooks.repartition(
        shuffle_partitions(workbooks.sparkSession), "file_name"
    )
    rows = repartitioned.mapInArrow(
        _decode_workbooks, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )
    return rows.withColumn(
        "table_name", F.replace(F.trim("sheet_name"), F.lit(" "), F.lit("_"))
    )


def convert_workbooks(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    expected_files: Sequence[str] = (),
) -> str:
    """Publish each sheet of each .xlsx file in `landing_dir` as one CSV file, and return the published folder.

    Sheets go to `sheets/table_name=<name>/sheet=<workbook file>.<position>/<name>.csv` to avoid name collisions.
    The `problems` table lists corrupt or empty workbooks and any `expected_files` that are missing.
    """
    visible_files = read_landed_files(spark, landing_dir, "*.xlsx")
    # The file listing includes zero-byte files, which the scan skips.
    input_paths = [unquote(path) for path in visible_files.inputFiles()]
    folders = {landing_dir, *[path.rpartition("/")[0] for path in input_paths]}
    rows = materialize(read_sheet_rows(_with_hidden_workbooks(visible_files, folders)))
    file_names = sorted(
        {*expected_files, *[path.rpartition("/")[2] for path in input_paths]}
    )
    expected_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    missing = expected_df.join(
        rows.select("file_name").distinct(), "file_name", "left_anti"
    )
    problems = rows.where(F.isnotnull("problem")).select("file_name", "problem")
    problems = problems.unionByName(
        missing.withColumn("problem", F.lit("missing or empty"))
    )

    with VersionStore(spark, output).write() as folder:
        run_concurrently(
            spark,
            lambda: _write_sheets(rows.where(F.isnull("problem")), f"{folder}/sheets"),
            lambda: problems.write.parquet(f"{folder}/problems"),
        )
    return folder


def read_converted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows of the CSV files that `convert_workbooks` wrote to `folder`. The header is row 1."""
    table_name, workbook, sheet_no = (
        F.regexp_extract("path", _SHEET_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    sheets_dir = filesystem.literal(f"{folder}/sheets")
    raw_files = read_many_files(
        spark,
        lambda session: session.read.load(
            sheets_dir, "binaryFile", recursiveFileLookup=True
        ),
    )
    files = raw_files.select(
        file_number(workbook).alias("file_id"),
        unescape_path(workbook).alias("file_name"),
        sheet_no.cast("int").alias("sheet_no"),
        unescape_path(table_name).alias("table_name"),
        "content",
    )
    return files.mapInArrow(_decode_sheets, from_arrow_schema(_CONVERTED_ROW_SCHEMA))


def read_converted_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read all non-empty, non-header cells of the CSV files that `convert_workbooks` wrote to `folder`."""
    rows = read_converted_rows(spark, folder).where(F.col("row_no") > 1)
    cells = rows.select("*", F.posexplode("cells").alias("place", "value")).where(
        F.col("value") != ""
    )
    column_metadata = {
        "column_no": F.col("place") + 1,
        "column_name": F.nullif(F.get("header", "place"), F.lit("")),
    }
    return cells.withColumns(column_metadata).select(
        "file_id",
        "sheet_no",
        "row_no",
        "column_no",
        "table_name",
        "column_name",
        "value",
    )


def _with_hidden_workbooks(workbooks: DataFrame, folders: set[str]) -> DataFrame:
    """Add hidden workbooks by reading renamed copies, since Spark skips file names starting with `_` or `.`."""
    spark = workbooks.sparkSession
    hidden_paths = {
        path
        for folder in folders
        for path in filesystem.glob(spark, f"{filesystem.literal(folder)}/[_.]*.xlsx")
    }
    if not hidden_paths:
        return workbooks
    staging_dir = scratch_folder(spark, "workbooks")
    for index, path in enumerate(hidden_paths):
        filesystem.copy(
            spark, path, f"{staging_dir}/{index}/x{path.rpartition('/')[2]}"
        )
    staged_files = read_landed_files(spark, staging_dir, "*.xlsx")
    return workbooks.unionByName(
        staged_files.withColumn("file_name", F.substr("file_name", F.lit(2)))
    )


def _write_sheets(rows: DataFrame, folder: str) -> None:
    """Write all sheets as CSV in one job. Their schemas differ, so rows are quoted here and written as text.

    On a mounted filesystem, each task names its own files. Other stores use Spark's writer and then rename each file.
    """
    spark, quote = rows.sparkSession, F.lit('"')
    quoted = F.transform(
        "cells",
        lambda cell: F.concat(quote, F.replace(cell, quote, F.lit('""')), quote),
    )
    lines = rows.select(
        "table_name",
        F.concat_ws(".", "file_name", "sheet_no").alias("sheet"),
        "row_no",
        F.array_join(quoted, ",", '""').alias("line"),
    )
    # XLSX limits a sheet to 1,048,576 rows, so each sheet fits in a single task.
    repartitioned = lines.repartition(shuffle_partitions(spark), "sheet")
    sorted_lines = repartitioned.sortWithinPartitions(
        "table_name", "sheet", "row_no"
    ).drop("row_no")
    if mounted_dir := filesystem.mounted_path(spark, folder):
        sorted_lines.mapInArrow(
            partial(_save_sheets, folder=mounted_dir), "sheets long"
        ).agg(F.sum("sheets")).collect()
        filesystem.create_file(spark, f"{folder}/_SUCCESS")
        return
    sorted_lines.write.partitionBy("table_name", "sheet").option(
        "maxRecordsPerFile", 0
    ).text(folder)
    for path in filesystem.glob(spark, f"{filesystem.literal(folder)}/*/*/part-*"):
        filesystem.rename(spark, path, _table_csv_path(path))


def _save_sheets(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write sorted lines and yield the file count. Writing to a hidden temp file first makes task retries safe."""
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    temp_name, sheet_count = f".{uuid.uuid4().hex}", 0
    for (table_name, sheet), sheet_lines in groupby(lines, lambda line: line[:2]):
        temp_path = Path(
            folder,
            f"table_name={_escape_partition_value(table_name)}",
            f"sheet={_escape_partition_value(sheet)}",
            temp_name,
        )
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        with temp_path.open("wb") as file:
            file.writelines(f"{text}\n".encode() for _, _, text in sheet_lines)
        temp_path.replace(_table_csv_path(temp_path.as_posix()))
        sheet_count += 1
    yield pa.record_batch({"sheets": [sheet_count]})


def _escape_partition_value(value: str) -> str:
    return (
        _RESERVED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
        or _HIVE_DEFAULT_PARTITION
    )


def _table_csv_path(path: str) -> str:
    name = re.search(_SHEET_PATH_PATTERN, path)[1].lstrip("_.") or "sheet"
    return f"{path.rpartition('/')[0]}/{name}.csv"


def _decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            try:
                rows = [
                    file
                    | {
                        "sheet_no": sheet_no,
                        "sheet_name": name,
                        "row_no": row_no,
                        "cells": cells,
                    }
                    for sheet_no, (name, sheet) in enumerate(
                        xlsx.Workbook(file.pop("content")).sheets(), 1
                    )
                    for row_no, cells in enumerate(sheet, 1)
                ]
            except xlsx.CORRUPT_FILE_ERRORS as error:
                rows = [file | {"problem": f"damaged ({type(error).__name__})"}]
            yield pa.RecordBatch.from_pylist(rows, _SHEET_ROW_SCHEMA)


def _decode_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            lines = list(
                csv.reader(io.StringIO(file.pop("content").decode(), newline=""))
            )
            rows = [
                file | {"row_no": row_no, "header": lines[0], "cells": cells}
                for row_no, cells in enumerate(lines, 1)
            ]
            yield pa.RecordBatch.from_pylist(rows, _CONVERTED_ROW_SCHEMA)
