"""Predict quote acceptance probability to prioritise follow-up on pending quotes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import QUOTE_STATUSES
from chairside.functions.dates import parse_day
from chairside.functions.numbers import MoneyFormat, parse_money
from chairside.functions.text import folded, is_not_blank
from chairside.models.classifier import fit_logistic_model
from chairside.operators.reuse import select_without_pushdown

# Values that mark a quote as sent in the source exports.
SENT_VALUES = ("sí", "si")


def was_accepted() -> Column:
    """Return whether a quote's `status` is accepted, or null if it is pending."""
    return F.when(
        F.col("status") != QUOTE_STATUSES.pending,
        F.col("status") == QUOTE_STATUSES.accepted,
    )


def quote_acceptance_model(
    quotations: DataFrame, money_format: MoneyFormat, score_from: date
) -> DataFrame:
    """Score silver quotes dated on or after `score_from` with a model trained on earlier, non-pending quotes.

    The features are those known when a quote is issued: its amount, its price list and whether it was sent.
    """
    quotes = select_without_pushdown(
        quotations.filter(is_not_blank("id_presupuesto")),
        F.col("id_presupuesto").alias("quote_id"),
        parse_day("fecha_inicio").alias("quote_date"),
        F.lower("estado_presupuesto").alias("status"),
        parse_money("cobro_total", money_format).alias("amount"),
        "tarifa",
        "enviado",
    ).filter(
        F.isnotnull("quote_date") & F.col("status").isin(*vars(QUOTE_STATUSES).values())
    )

    features = {
        # Bin amounts in steps of 2% to keep the number of distinct feature rows small.
        "log_amount": F.rint(F.log1p(F.greatest("amount", F.lit(0))) * 50) / 50,
        "no_amount": F.isnull("amount"),
        "price_list": folded("tarifa"),
        "sent": folded("enviado").isin(*SENT_VALUES),
    }
    feature_rows = quotes.withColumns({**features, "accepted": was_accepted()})
    is_before_cutoff = F.col("quote_date") < score_from
    model = fit_logistic_model(
        feature_rows.filter(is_before_cutoff & F.isnotnull("accepted")),
        "accepted",
        list(features),
    )
    scored = model.score(feature_rows.filter(~is_before_cutoff), "probability")
    return scored.select("quote_id", "quote_date", "status", "amount", "probability")
