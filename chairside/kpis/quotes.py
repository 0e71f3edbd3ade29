"""Quote KPIs: acceptance rate, average prices and rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import QUOTE_STATUSES, QuoteStatuses
from chairside.functions.numbers import money_sum, percentage, rounded_ratio
from chairside.functions.text import folded
from chairside.operators.aggregates import grand_totals

# Placeholder values that the exports use for a missing rejection reason.
NO_REASON = ("", "-")


def quote_acceptance(
    quotes: DataFrame, statuses: QuoteStatuses = QUOTE_STATUSES
) -> DataFrame:
    """Return one row of acceptance metrics from gold quotes. The rate's denominator includes pending quotes."""
    is_accepted = F.col("estado") == statuses.accepted
    is_rejected = F.col("estado") == statuses.rejected
    return quotes.agg(
        F.count("*").alias("total_presupuestos"),
        F.count_if(is_accepted).alias("aceptados"),
        F.count_if(is_rejected).alias("rechazados"),
        percentage(F.count_if(is_accepted), F.count("*")).alias("tasa_aceptacion"),
        _mean_price(is_accepted).alias("precio_medio_aceptados"),
        _mean_price(is_rejected).alias("precio_medio_rechazados"),
    )


def quote_rejection_reasons(
    quotes: DataFrame, statuses: QuoteStatuses = QUOTE_STATUSES
) -> DataFrame:
    """Return the count, amount and shares of rejected gold quotes per reason (null if none was given)."""
    reason = F.when(~F.trim("motivo").isin(*NO_REASON), folded("motivo"))
    reason_totals = (
        quotes.filter(F.col("estado") == statuses.rejected)
        .groupBy(reason.alias("reason"))
        .agg(
            F.count("*").alias("quotes"),
            money_sum("importe_presupuesto").alias("quoted"),
        )
    )
    overall = grand_totals(reason_totals, "quotes", "quoted")
    return reason_totals.withColumns(
        {
            f"{name}_pct": percentage(name, overall[name])
            for name in ("quotes", "quoted")
        }
    )


def _mean_price(condition: Column) -> Column:
    price = F.when(condition, F.col("importe_presupuesto"))
    return rounded_ratio(F.sum(price), F.count(price))
