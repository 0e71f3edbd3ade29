"""Exact quantiles at any cardinality. Spark's `percentile` buffers all distinct values in a single task."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.numbers import log_scale_bucket

_BAND_RESOLUTION = 4096


def exact_quantiles(
    counts: DataFrame, by: Sequence[str] = (), **fractions: float
) -> DataFrame:
    """Compute interpolated quantiles per group of a `value_counts` table. `by` must have bounded cardinality.

    Values are counted in a bounded number of narrow, ordered buckets. Cumulative counts identify the buckets
    containing the target positions, at most two per quantile, and only the values in those buckets are sorted.
    """
    bucketed_df = counts.filter(F.isnotnull("value")).withColumn(
        "band", log_scale_bucket("value", _BAND_RESOLUTION)
    )
    window = Window.partitionBy(*by)
    size, offset = F.col("size"), F.col("before")
    buckets = (
        bucketed_df.groupBy(*by, "band")
        .agg(F.sum("frequency").alias("size"))
        .withColumns(
            {
                "before": F.sum(size).over(window.orderBy("band")) - size,
                "n": F.sum(size).over(window),
            }
        )
    )

    positions = {
        name: (F.col("n") - 1) * Decimal(str(fraction))
        for name, fraction in fractions.items()
    }
    is_target = reduce(
        or_,
        [
            (offset <= F.ceil(pos)) & (F.floor(pos) < offset + size)
            for pos in positions.values()
        ],
    )
    bucket_window = Window.partitionBy(*by, "band").orderBy("value")
    candidates_df = bucketed_df.join(
        F.broadcast(buckets.filter(is_target)), [*by, "band"]
    ).withColumn(
        "first_position",
        offset + F.sum("frequency").over(bucket_window) - F.col("frequency"),
    )
    return candidates_df.groupBy(*by).agg(
        *[_interpolate(pos).alias(name) for name, pos in positions.items()]
    )


def _interpolate(position: Column) -> Column:
    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("first_position") <= index, F.col("value")))

    weight = F.max(position % 1)
    return (
        value_at(F.floor(position)) * (1 - weight) + value_at(F.ceil(position)) * weight
    )
