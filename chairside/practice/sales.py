"""Sales reports: quote-to-invoice conversion and treatment mix by age band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.clinic import age_band, patient_key, extract_treatment_name
from chairside.functions.dates import parse_day
from chairside.functions.numbers import money_sum_or_zero, percentage
from chairside.functions.text import is_not_blank
from chairside.kpis.totals import roll_up, totals
from chairside.layouts import MONEY_TOTAL
from chairside.operators.aggregates import union_all
from chairside.operators.joins import lookup_join
from chairside.operators.numbering import with_rank
from chairside.operators.reuse import materialize, select_without_pushdown
from chairside.warehouse.facts import with_patient_age


def quote_to_invoice_conversion(
    quotations: DataFrame, invoices: DataFrame
) -> DataFrame:
    """For each dated silver quote, total the patient's gold invoice charges within its validity period.

    To avoid a range join between quotes and invoices, running totals are computed with at most one row per
    patient and day. A quote's metrics are the difference between the closing and opening totals of its period.
    """
    quotes = select_without_pushdown(
        quotations.filter(is_not_blank("id_presupuesto")),
        F.col("id_presupuesto").alias("quote_id"),
        patient_key("id_paciente").alias("patient_id"),
        F.lower("estado_presupuesto").alias("status"),
        parse_day("fecha_inicio").alias("valid_from"),
        parse_day("vencimiento").alias("valid_to"),
    ).dropna(subset=["patient_id", "valid_from", "valid_to"])

    lookup_dates = quotes.select(
        "patient_id", F.explode(F.array("valid_from", "valid_to")).alias("day")
    )
    timeline = materialize(_billing_timeline(invoices, lookup_dates))
    day = F.col("day")
    opening_totals = timeline.select(
        "patient_id",
        day.alias("valid_from"),
        "rows_before",
        "billed_before",
        "next_billed",
    )
    closing_totals = timeline.select(
        "patient_id", day.alias("valid_to"), "rows_through", "billed_through"
    )
    quotes_with_opening = lookup_join(
        quotes, opening_totals, ["patient_id", "valid_from"]
    )
    quotes_with_totals = lookup_join(
        quotes_with_opening, closing_totals, ["patient_id", "valid_to"], base=quotes
    )

    is_converted = F.col("next_billed") <= F.col("valid_to")
    billed_amount = F.when(
        is_converted, F.col("billed_through") - F.col("billed_before")
    ).otherwise(0)
    return quotes_with_totals.select(
        *quotes.columns,
        F.when(is_converted, F.col("rows_through") - F.col("rows_before"))
        .otherwise(0)
        .alias("invoice_rows"),
        billed_amount.cast(MONEY_TOTAL).alias("billed"),
        F.when(is_converted, F.datediff("next_billed", "valid_from")).alias(
            "days_to_invoice"
        ),
    )


def _billing_timeline(invoices: DataFrame, lookup_dates: DataFrame) -> DataFrame:
    """Return running billing totals and the next billing date for each patient and lookup date.

    Totals are given both excluding and including the lookup date. The next billing date may be the lookup date itself.
    """
    charges = select_without_pushdown(
        invoices.filter(F.col("importe") > 0),
        patient_key("id_paciente").alias("patient_id"),
        F.col("fecha_factura").alias("day"),
        "importe",
    ).dropna()
    daily_totals = (
        union_all([charges, lookup_dates])
        .groupBy("patient_id", "day")
        .agg(
            F.count("importe").alias("rows"),
            money_sum_or_zero("importe").alias("billed"),
            F.bool_or(F.isnull("importe")).alias("asked"),
        )
    )
    patient_window = Window.partitionBy("patient_id")
    cumulative_rows, cumulative_billed = (
        F.sum(name).over(patient_window.orderBy("day")) for name in ("rows", "billed")
    )
    return daily_totals.withColumns(
        {
            "rows_before": cumulative_rows - F.col("rows"),
            "rows_through": cumulative_rows,
            "billed_before": cumulative_billed - F.col("billed"),
            "billed_through": cumulative_billed,
            "next_billed": F.min(F.when(F.col("rows") > 0, F.col("day"))).over(
                patient_window.orderBy(F.desc("day"))
            ),
        }
    ).filter("asked")


def treatment_mix_by_age(
    invoices: DataFrame, patients: DataFrame, band_edges: Sequence[int] = (30,)
) -> DataFrame:
    """Compute each treatment's sales, revenue, revenue share and rank per age band from gold tables."""
    invoices_with_age = with_patient_age(
        invoices.dropna(subset=["tratamiento", "importe"]), patients
    )
    totals_by_label = totals(
        invoices_with_age.withColumn("age_band", age_band("age", band_edges)),
        "importe",
        "age_band",
        "tratamiento",
    )
    treatment_mix = materialize(
        roll_up(
            totals_by_label,
            "age_band",
            extract_treatment_name("tratamiento").alias("treatment"),
        )
    )
    # One row per age band, so it is safe to broadcast.
    band_totals = treatment_mix.groupBy("age_band").agg(
        F.sum("revenue").alias("band_revenue")
    )
    ranked = with_rank(
        treatment_mix, "revenue_rank", [F.desc("revenue")], by=["age_band"]
    )
    return ranked.join(F.broadcast(band_totals), "age_band").select(
        "age_band",
        "treatment",
        "sales",
        "revenue",
        percentage("revenue", "band_revenue").alias("share_pct"),
        F.col("revenue_rank").cast("int"),
    )
