"""Revenue KPIs by time period, professional and payment method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.dates import four_month_period, month_name, month_start
from chairside.functions.numbers import percentage
from chairside.kpis.months import fill_empty_months, previous_month, year_and_month
from chairside.kpis.totals import average_ticket, roll_up
from chairside.layouts import MONEY_TOTAL


def revenue_totals(overall: DataFrame) -> DataFrame:
    """Return total revenue and the average ticket, computed per invoice row rather than per appointment."""
    return overall.select(
        F.col("revenue").alias("facturacion_total"),
        average_ticket().alias("ticket_medio"),
    )


def monthly_revenue(daily_totals: DataFrame) -> DataFrame:
    """Return revenue and revenue rank for each month with invoices, sorted by date."""
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
    return (
        _roll_up_by_month(daily_totals)
        .select(
            *year_and_month("month_start"),
            month_name("month_start").alias("nombre_mes"),
            F.col("revenue").alias("facturacion"),
            rank.alias("revenue_rank"),
        )
        .orderBy("anio", "mes")
    )


def best_months(daily_totals: DataFrame) -> DataFrame:
    """Return revenue for each month with invoices, sorted descending."""
    months = _roll_up_by_month(daily_totals).select(
        *year_and_month("month_start"), F.col("revenue").alias("facturacion")
    )
    return months.orderBy(F.desc_nulls_last("facturacion"), "anio", "mes")


def revenue_growth(daily_totals: DataFrame) -> DataFrame:
    """Return the month-over-month change in revenue.

    Missing months are filled with 0, so `change_pct` is null for the following month.
    """
    previous_revenue = previous_month("revenue")
    change = F.col("revenue") - previous_revenue
    return fill_empty_months(_roll_up_by_month(daily_totals), "revenue").select(
        "month_start",
        "revenue",
        change.cast(MONEY_TOTAL).alias("change"),
        percentage(change, previous_revenue).alias("change_pct"),
    )


def revenue_by_four_months(daily_totals: DataFrame) -> DataFrame:
    """Return revenue for each year and four-month period with invoices."""
    periods = roll_up(
        daily_totals,
        F.year("fecha").alias("anio"),
        four_month_period("fecha").alias("cuatrimestre"),
    )
    return periods.select("anio", "cuatrimestre", F.col("revenue").alias("facturacion"))


def revenue_by_professional(professional_totals: DataFrame) -> DataFrame:
    """Return invoice row count (`num_cobros`), revenue and average ticket per professional, highest revenue first."""
    return professional_totals.select(
        F.col("nombre_completo").alias("profesional"),
        F.col("sales").alias("num_cobros"),
        F.col("revenue").alias("facturacion"),
        average_ticket().alias("ticket_medio"),
    ).orderBy(F.desc_nulls_last("facturacion"))


def collections_by_professional(payment_totals: DataFrame) -> DataFrame:
    """Return the amount collected per professional, sorted descending."""
    return payment_totals.select(
        F.col("nombre_completo").alias("profesional"),
        F.col("revenue").alias("total_cobrado"),
    ).orderBy(F.desc("total_cobrado"))


def collections_by_payment_method(payment_totals: DataFrame) -> DataFrame:
    """Return the amount collected per raw payment method value, sorted descending."""
    return payment_totals.select(
        "metodo_de_pago", F.col("revenue").alias("total")
    ).orderBy(F.desc("total"))


def _roll_up_by_month(daily_totals: DataFrame) -> DataFrame:
    return roll_up(daily_totals, month_start("fecha").alias("month_start"))
