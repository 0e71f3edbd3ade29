"""Forecast daily appointments from weekly and yearly seasonality.

Appointments are aggregated to daily counts in one pass, so later steps are bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.numbers import count_sum
from chairside.operators.aggregates import union_all
from chairside.operators.reuse import materialize

LEVEL_DAYS = 8 * 7
SEASON_DAYS = 52 * 7

# Larger relative changes in demand indicate an opening or closure rather than seasonality.
MAX_SEASONAL_ADJUSTMENT = 0.6


def forecast_daily_appointments(
    appointments: DataFrame, start_date: date, horizon: int = 28
) -> DataFrame:
    """Return `actual` and `forecast` gold appointment counts per `visit_date` for `horizon` days from `start_date`.

    The forecast is the weekday mean over the last eight weeks, adjusted by the change in demand at the same time
    last year, weighted by how well such changes have repeated. It uses all days before `start_date` and no others.
    """
    day_offset = F.datediff("fecha_cita", F.lit(start_date))
    counts = materialize(
        appointments.groupBy(day_offset.alias("id")).agg(F.count("*").alias("demand"))
    )
    min_offset = F.least(F.min("id"), F.lit(-LEVEL_DAYS))
    day_spine = counts.agg(
        F.sequence(min_offset, F.lit(horizon - 1)).alias("ids")
    ).select(F.explode("ids").alias("id"))
    daily = materialize(
        union_all([counts, day_spine])
        .groupBy("id")
        .agg(count_sum("demand"))
        .toDF("day", "demand")
    )
    daily = daily.withColumn("weekday", F.pmod("day", F.lit(7)))

    history = daily.filter(F.col("day") < 0)
    levels = (
        history.filter(F.col("day") >= -LEVEL_DAYS)
        .groupBy("weekday")
        .agg(F.avg("demand").alias("level"))
    )
    return (
        daily.filter(F.col("day").between(0, horizon - 1))
        .join(F.broadcast(levels), "weekday")
        .select(
            F.date_add(F.lit(start_date), F.col("day").cast("int")).alias("visit_date"),
            F.col("demand").alias("actual"),
            (
                F.col("level")
                * (1 + _estimate_seasonal_adjustment(history, horizon).scalar())
            ).alias("forecast"),
        )
    )


def _estimate_seasonal_adjustment(history: DataFrame, horizon: int) -> DataFrame:
    """Return a single value: the expected relative change from the recent level over the next `horizon` days."""
    day_window = Window.orderBy("day")
    level = F.avg("demand").over(day_window.rowsBetween(1 - LEVEL_DAYS, 0))
    forward_mean = F.avg("demand").over(day_window.rowsBetween(1, horizon))
    change = F.col("swing")
    last_year = F.col("last_year")
    already_open = (
        F.sum("demand").over(
            day_window.rowsBetween(Window.unboundedPreceding, -LEVEL_DAYS)
        )
        > 0
    )
    is_valid = (
        already_open
        & (F.col("day") < -horizon)
        & (F.abs(change) <= MAX_SEASONAL_ADJUSTMENT)
    )
    changes_df = (
        history.withColumn("swing", F.try_divide(forward_mean, level) - 1)
        .withColumn("swing", F.when(is_valid, change))
        .withColumn("last_year", F.lag(change, SEASON_DAYS).over(day_window))
    )
    # Least-squares coefficient of this year's change on last year's, clamped to [0, 1].
    coefficient = F.try_divide(
        F.sum(change * last_year),
        F.sum(F.when(change.isNotNull(), last_year * last_year)),
    )
    seasonal_weight = F.least(F.greatest(coefficient, F.lit(0.0)), F.lit(1.0))
    return changes_df.agg(
        F.coalesce(
            seasonal_weight * F.max(F.when(F.col("day") == -1, last_year)), F.lit(0.0)
        )
    )
