"""Helpers that avoid recomputing DataFrames and expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName, as_column
from chairside.session import scratch_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back.

    The result survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_without_pushdown(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Like `df.select`, but block predicate pushdown so downstream filters reuse the computed values.

    Spark inlines projected expressions into pushed-down filters, which doubles the cost of parsing text.
    A generator prevents this. It also blocks column pruning, so select only the columns you need.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def evaluate_once_per_group(expression: ColumnOrName) -> Column:
    """Evaluate an expression of the grouping keys inside `agg`, so filters cannot push it down to the scan.

    Grouping by raw text and parsing each distinct value is several times faster than parsing every row.
    """
    return F.when(F.count("*") > 0, as_column(expression))
