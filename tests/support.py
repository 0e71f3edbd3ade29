"""Test helpers for building small DataFrames, running SQL in DuckDB, and comparing results."""

from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chairside.operators.joins import BROADCAST_LIMIT
from chairside.sources.versions import VersionStore

# Disable broadcast joins and partition coalescing so that small inputs exercise the large-data code paths.
LARGE_DATA_CONFIG = {
    BROADCAST_LIMIT: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, or from dicts that may omit columns. `schema` is a StructType or DDL string."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic order, nulls last."""

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def rows_of(df):
    return sort_rows(df.collect())


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance and other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-8, abs=1e-13)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual) == len(expected)


def stopping_before_commit(path):
    """Return a context manager that fails a job after it writes files under `path` but before it commits them."""
    return _patch_commit_failure(path, publish=False)


def stopping_after_commit(path):
    """Return a context manager that fails a job after it commits under `path` but before it records the commit."""
    return _patch_commit_failure(path, publish=True)


def _patch_commit_failure(path, publish):
    original_commit = VersionStore.commit

    def failing_commit(version_store, folder):
        if publish or not folder.startswith(path):
            original_commit(version_store, folder)
        if folder.startswith(path):
            raise InterruptedError("stopped")

    return mock.patch.object(VersionStore, "commit", failing_commit)


def final_plan(df):
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_lines, skipped_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            final_lines.append(line)
    return "\n".join(final_lines)


def capture_shuffles(job):
    """Run `job` and return its result with the columns and plan of each shuffle, including those in Parquet writes."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        if node.nodeName() == "Exchange":
            shuffles.append((set(node.schema().fieldNames()), node.toString()))
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def visit_and_write(writer, path):
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", visit_and_write):
        result = job()
    visit(result._jdf.queryExecution().executedPlan())
    return result, shuffles
