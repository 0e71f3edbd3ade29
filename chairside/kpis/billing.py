"""KPIs for the delay between treatment and billing, based on the delay reported on each invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.dates import month_start
from chairside.functions.numbers import count_sum, percentage, rounded_ratio
from chairside.operators.aggregates import value_counts
from chairside.operators.quantiles import exact_quantiles
from chairside.operators.reuse import select_without_pushdown

DELAY = "dias_hasta_facturacion"


def billing_delay(invoices: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Return one row with the mean, exact median and range of the delay, and same-day and late invoice counts.

    Invoices with a null delay count only in the denominator of the same-day percentage.
    """
    delay_counts = value_counts(invoices, DELAY)
    days = F.col("value")
    frequency = F.col("frequency")
    total_days = F.sum(days.cast("decimal(10,0)") * frequency)
    non_null_count = F.sum(F.when(days.isNotNull(), frequency))
    same_day_count = count_sum(F.when(days == 0, frequency))
    return delay_counts.agg(
        rounded_ratio(total_days, non_null_count, places=1).alias("media_dias"),
        (total_days.cast("double") / non_null_count).alias("media_exacta"),
        exact_quantiles(delay_counts, median=0.5)
        .scalar()
        .cast("double")
        .alias("mediana_dias"),
        F.min(days).alias("min_dias"),
        F.max(days).alias("max_dias"),
        same_day_count.alias("facturados_mismo_dia"),
        percentage(same_day_count, F.sum(frequency)).alias("pct_mismo_dia"),
        count_sum(F.when(days > late_after_days, frequency)).alias(
            "facturados_con_retraso"
        ),
    )


def billing_delay_range(invoices: DataFrame) -> DataFrame:
    """Return one row with the mean delay (unrounded and to two decimal places), minimum and maximum."""
    return invoices.agg(
        F.avg(DELAY).alias("media_dias"),
        F.min(DELAY).alias("min_dias"),
        F.max(DELAY).alias("max_dias"),
        rounded_ratio(F.sum(DELAY), F.count(DELAY)).alias("media_redondeada"),
    )


def billing_delay_by_month(invoices: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Compare the reported delay of gold invoices with the days between treatment and invoice dates, by month.

    The headline KPI uses the reported delay; `disagreeing` counts rows where it differs from the computed delay.
    """
    delays = select_without_pushdown(
        invoices,
        month_start("fecha_factura").alias("month_start"),
        F.col(DELAY).alias("stated"),
        F.datediff("fecha_factura", "fecha_tratamiento").alias("measured"),
    )
    by_month = delays.filter(F.isnotnull("month_start")).groupBy("month_start")
    return by_month.agg(
        F.count("*").alias("invoice_rows"),
        *[
            rounded_ratio(F.sum(name), F.count(name)).alias(f"mean_{name}_days")
            for name in ("stated", "measured")
        ],
        F.count_if(F.col("stated") != F.col("measured")).alias("disagreeing"),
        F.count_if(F.col("measured") > late_after_days).alias("late"),
    )
