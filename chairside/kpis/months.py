"""Helpers for monthly time series. With one row per month, they are small enough for an unpartitioned window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_empty_months(monthly: DataFrame, measure: str) -> DataFrame:
    """Return `month_start` and `measure` for every month from the first to the last, filling gaps with 0."""
    next_month = F.lead("month_start").over(Window.orderBy("month_start"))
    gap_end = F.coalesce(F.add_months(next_month, -1), "month_start")
    months = F.sequence("month_start", "gap_end", F.expr("INTERVAL 1 MONTH"))
    observed_value = F.when(F.col("month") == F.col("month_start"), F.col(measure))
    return (
        monthly.withColumn("gap_end", gap_end)
        .withColumn("month", F.explode(months))
        .select(
            F.col("month").alias("month_start"),
            F.coalesce(observed_value, F.lit(0)).alias(measure),
        )
    )


def previous_month(measure: str) -> Column:
    """Return `measure` from the previous row, ordered by `month_start`."""
    return F.lag(measure).over(Window.orderBy("month_start"))


def year_and_month(date_col: str) -> tuple[Column, Column]:
    """Extract the year (`anio`) and month (`mes`) from a date column."""
    return F.year(date_col).alias("anio"), F.month(date_col).alias("mes")
