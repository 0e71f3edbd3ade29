"""Aggregation helpers that use map-side partial aggregation to avoid skew from hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName, as_column
from chairside.operators.reuse import evaluate_once_per_group
from chairside.session import shuffle_partitions

COPIES_PER_CHUNK = 20_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with distinct column names into one row. The inputs are computed in parallel."""
    unioned_df = union_all(dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def with_labels(df: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify the rows of `df` in a union."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def collapse_by_max(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key with the maximum of each non-key column, computed independently."""
    return df.groupBy(key).agg(
        *[F.max(name).alias(name) for name in df.columns if name != key]
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `precedence`, then the other columns (ascending, nulls last)."""
    sort_cols = [
        *precedence,
        *[name for name in df.columns if name not in (*key, *precedence)],
    ]
    if not sort_cols:
        return df.distinct()
    deduplicated_df = df.groupBy(*key).agg(min_row(sort_cols).alias("_first"))
    return deduplicated_df.select(
        *[name if name in key else f"_first.{name}" for name in df.columns]
    )


def min_row(columns: Sequence[str]) -> Column:
    """Build an aggregate returning a struct of `columns` from the first row sorted by them (ascending, nulls last)."""
    return F.min(
        F.struct(
            *[
                field
                for name in columns
                for field in (F.isnull(name).alias(f"_no_{name}"), name)
            ]
        )
    )


def value_counts(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct `value`, including null, with its `frequency`."""
    return (
        df.groupBy(*by, as_column(value).alias("_value"))
        .agg(
            evaluate_once_per_group(value).alias("value"),
            F.count("*").alias("frequency"),
        )
        .drop("_value")
    )


def grand_totals(grouped_df: DataFrame, *measures: str) -> Column:
    """Return a scalar subquery with a struct of each measure's sum over all of `grouped_df`.

    Unlike an unpartitioned window, this keeps the groups distributed. Pass every measure the query uses
    so that the subquery reuses the query's shuffle and the input is scanned only once.
    """
    return grouped_df.agg(
        F.struct(*[F.sum(name).alias(name) for name in measures])
    ).scalar()


def expand_copies(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Undo a `groupBy().count()`: repeat each row `count_col` times, numbering the copies from 1 in `copy_no`.

    Rows with more than `chunk` copies are first split into chunks and repartitioned to avoid skew.
    """
    copies = F.col(count_col)
    unchunked_df = df.filter(copies.between(1, chunk)).withColumn(
        "_start", F.lit(1).cast("long")
    )
    chunked_df = (
        df.filter(copies > chunk)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), copies, F.lit(chunk))))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_start")
    )
    copy_numbers = F.sequence("_start", F.least(F.col("_start") + (chunk - 1), copies))
    return (
        unchunked_df.unionByName(chunked_df)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop("_start", count_col)
    )
