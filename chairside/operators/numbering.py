"""Row numbers, ranks and running totals over a whole table, without moving it to a single partition.

Each function splits the table into blocks (files or shuffle partitions), processes the blocks in parallel, and
adds an offset from the preceding blocks. Only the aggregates, one row per block, pass through a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.reuse import materialize

_BLOCK = "_block"
_POSITION = "_position"

# `monotonically_increasing_id` stores a row's position within its partition in the lowest 33 bits.
_POSITION_MASK = 2**33 - 1


def with_row_ids(df: DataFrame, name: str, *, stored: bool = False) -> DataFrame:
    """Number the rows 1..n in no particular order, without a shuffle.

    A row's id is its position in its Parquet file plus the row count of preceding files, so it is stable across
    file splits and task retries. Pass `stored=True` if `df` is an unfiltered read of a Parquet table, or the
    first rows of each of its files, with any projection; otherwise it is materialized first.
    """
    stored_df = df if stored else materialize(df)
    metadata = stored_df.metadataColumn("_metadata")
    indexed_df = stored_df.withColumns(
        {_BLOCK: metadata["file_path"], _POSITION: metadata["row_index"]}
    )
    return _assign_row_numbers(indexed_df, name).select(name, *df.columns)


def with_surrogate_keys(df: DataFrame, name: str, order_by: Sequence[str]) -> DataFrame:
    """Number the rows 1..n in ascending order of the columns `order_by`, nulls last."""
    sort_cols = [F.asc_nulls_last(column) for column in order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed_df = materialize(
        sorted_df.withColumns({_BLOCK: F.spark_partition_id(), _POSITION: position})
    )
    if len(indexed_df.inputFiles()) == 1:
        return indexed_df.select((F.col(_POSITION) + 1).alias(name), *df.columns)
    return _assign_row_numbers(indexed_df, name).select(name, *df.columns)


def with_rank(
    df: DataFrame, name: str, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows within each of a fixed number of non-null groups `by`. Ties share a rank and leave gaps."""
    offset_df = _with_block_offsets(
        _partition_by_range(df, by, order), {name: F.lit(1)}, by
    )
    window = Window.partitionBy(*by, _BLOCK).orderBy(*order)
    return offset_df.select(
        *df.columns, (F.col(f"_before_{name}") + F.rank().over(window)).alias(name)
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column], **weights: Column
) -> DataFrame:
    """Add a cumulative sum of each non-null weight, including the current row. `order` must have no ties."""
    offset_df = _with_block_offsets(_partition_by_range(df, (), order), weights)
    window = (
        Window.partitionBy(_BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.col(f"_before_{name}") + F.sum(weight).over(window)).alias(name)
        for name, weight in weights.items()
    ]
    return offset_df.select(*df.columns, *running_totals)


def _partition_by_range(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give every later read the same partitioning.
    return materialize(
        df.repartitionByRange(*by, *order).withColumn(_BLOCK, F.spark_partition_id())
    )


def _with_block_offsets(
    blocks: DataFrame, weights: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each weight's sum over the row's block (`_within_<name>`) and preceding blocks (`_before_<name>`)."""
    window = Window.partitionBy(*by).orderBy(_BLOCK)
    block_sums = [
        F.sum(weight).alias(f"_within_{name}") for name, weight in weights.items()
    ]
    offsets = {
        f"_before_{name}": F.sum(f"_within_{name}").over(window)
        - F.col(f"_within_{name}")
        for name in weights
    }
    # Safe to broadcast: grows with files or partitions, which Spark already tracks in memory, not with rows.
    block_summary_df = blocks.groupBy(*by, _BLOCK).agg(*block_sums).withColumns(offsets)
    return blocks.join(F.broadcast(block_summary_df), [*by, _BLOCK], "left")


def _assign_row_numbers(indexed_df: DataFrame, name: str) -> DataFrame:
    position = F.col(_POSITION)
    row_number = F.when(
        position < F.col("_within_rows"), F.col("_before_rows") + position + 1
    ).otherwise(
        F.raise_error(
            f"Cannot number {name} in place: rows were removed after the table was read"
        )
    )
    return _with_block_offsets(indexed_df, {"rows": F.lit(1)}).withColumn(
        name, row_number
    )
