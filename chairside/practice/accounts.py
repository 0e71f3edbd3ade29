"""Financial reports across sources. Sources are unioned and aggregated, never joined at row level."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.clinic import (
    LOST_OUTCOMES,
    QUOTE_STATUSES,
    outcome,
    patient_key,
)
from chairside.functions.dates import month_start, parse_day
from chairside.functions.numbers import (
    MoneyFormat,
    count_sum,
    money_sum,
    money_sum_or_zero,
    parse_money,
)
from chairside.functions.text import is_not_blank
from chairside.kpis.appointments import attended_visits
from chairside.layouts import MONEY_TOTAL
from chairside.operators.aggregates import union_all
from chairside.operators.reuse import evaluate_once_per_group, select_without_pushdown
from chairside.warehouse.cleaning import paid_amount

# Minimum and maximum age in days, inclusive, of the receivables in each band.
AGING_BANDS = {
    "postdated": (-math.inf, -1),
    "up_to_30_days": (0, 30),
    "up_to_90_days": (31, 90),
    "over_90_days": (91, math.inf),
}


def patient_account_summary(
    patients: DataFrame,
    appointments: DataFrame,
    quotes: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Summarize visits, accepted quotes, billing, payments and balance per registered patient from gold tables."""

    def aggregate_by_patient(
        df: DataFrame, id_column: str, **measures: Column
    ) -> DataFrame:
        totals_by_id = df.groupBy(id_column).agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )
        return totals_by_id.select(
            patient_key(id_column).alias("patient_id"), *measures
        )

    is_attended = F.col("outcome") == "attended"
    payment_amount = F.col("total_cobro")
    source_totals = [
        aggregate_by_patient(patients, "id_paciente", records=F.count("*")),
        aggregate_by_patient(
            appointments.withColumn("outcome", outcome("estado")),
            "paciente",
            visits=F.count_if(is_attended),
            lost=F.count_if(F.col("outcome").isin(*LOST_OUTCOMES)),
            last_visit=F.max(F.when(is_attended, F.col("fecha_cita"))),
        ),
        aggregate_by_patient(
            quotes,
            "id_paciente",
            accepted_quotes=F.count_if(F.col("estado") == QUOTE_STATUSES.accepted),
        ),
        aggregate_by_patient(invoices, "id_paciente", billed=F.sum("importe")),
        aggregate_by_patient(
            payments,
            "id_paciente",
            collected=F.sum(F.when(payment_amount > 0, payment_amount)),
            refunded=-F.sum(F.when(payment_amount < 0, payment_amount)),
        ),
    ]
    accounts = (
        union_all(source_totals)
        .groupBy("patient_id")
        .agg(
            F.sum("records").alias("records"),
            count_sum("visits").alias("visits"),
            count_sum("lost").alias("lost"),
            F.max("last_visit").alias("last_visit"),
            count_sum("accepted_quotes").alias("accepted_quotes"),
            *[
                money_sum_or_zero(name).alias(name)
                for name in ("billed", "collected", "refunded")
            ],
        )
    )
    balance = F.col("billed") - F.col("collected") + F.col("refunded")
    return (
        accounts.filter(F.col("records") > 0)
        .drop("records")
        .withColumn("balance", balance.cast(MONEY_TOTAL))
    )


def monthly_quoted_billed_collected(
    quotations: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    quote_format: MoneyFormat,
) -> DataFrame:
    """Compute monthly quoted, billed and collected totals and the running outstanding balance from silver tables."""

    def aggregate_by_day(
        df: DataFrame, date_column: str, **amounts: Column
    ) -> DataFrame:
        month = evaluate_once_per_group(month_start(parse_day(date_column))).alias(
            "month_start"
        )
        return df.groupBy(date_column).agg(
            month, *[money_sum(value).alias(name) for name, value in amounts.items()]
        )

    priced_quotes = quotations.withColumn(
        "price", parse_money("cobro_total", quote_format)
    )
    quotes = priced_quotes.filter(is_not_blank("id_presupuesto"))
    accepted_price = F.when(
        F.lower("estado_presupuesto") == QUOTE_STATUSES.accepted, F.col("price")
    )
    daily_totals = union_all(
        [
            aggregate_by_day(
                quotes, "fecha_inicio", quoted=F.col("price"), accepted=accepted_price
            ),
            aggregate_by_day(invoices, "fecha_factura", billed=F.col("importe")),
            aggregate_by_day(payments, "fecha_cobro", net_collected=paid_amount()),
        ]
    )
    sum_exprs = [
        money_sum_or_zero(name).alias(name)
        for name in ("quoted", "accepted", "billed", "net_collected")
    ]
    monthly_totals = (
        daily_totals.filter(F.isnotnull("month_start"))
        .groupBy("month_start")
        .agg(*sum_exprs)
    )
    # The unpartitioned window is safe because there is only one row per month.
    outstanding = F.sum(F.col("billed") - F.col("net_collected")).over(
        Window.orderBy("month_start")
    )
    return monthly_totals.withColumn("outstanding", outstanding.cast(MONEY_TOTAL))


def receivables_aging(
    invoices: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Split each debtor's full balance from gold tables into aging bands at `as_of`, plus an `undated` remainder.

    Payments do not reference an invoice, so a patient's net payments and credit notes settle charges oldest first
    (FIFO), undated ones last. Charges are pre-aggregated, which limits each patient's window to one row per day.
    """
    amount = F.col("importe")
    charged = F.col("charged")
    charges = select_without_pushdown(
        invoices.filter(amount > 0),
        "id_paciente",
        "fecha_factura",
        amount.alias("charged"),
    )
    settlements = [
        invoices.filter(amount < 0).select("id_paciente", (-amount).alias("credited")),
        payments.select("id_paciente", F.col("total_cobro").alias("credited")),
    ]
    daily_totals = (
        union_all([charges, *settlements])
        .filter(F.isnotnull("id_paciente"))
        .groupBy("id_paciente", "fecha_factura")
        .agg(
            money_sum_or_zero("charged").alias("charged"),
            money_sum_or_zero("credited").alias("credited"),
        )
    )

    patient_window = Window.partitionBy("id_paciente")
    fifo_window = patient_window.orderBy(F.asc_nulls_last("fecha_factura"))
    cumulative_unpaid = F.sum(charged).over(fifo_window) - F.sum("credited").over(
        patient_window
    )
    age_days = F.datediff(F.lit(as_of), "fecha_factura")
    receivables = daily_totals.withColumns(
        {"owed": F.least(charged, cumulative_unpaid), "age": age_days}
    ).filter(F.col("owed") > 0)
    return receivables.groupBy("id_paciente").agg(
        F.min("fecha_factura").alias("oldest_unpaid"),
        money_sum("owed").alias("owed"),
        *[
            money_sum_or_zero(
                F.when(F.col("age").between(*age_bounds), F.col("owed"))
            ).alias(name)
            for name, age_bounds in AGING_BANDS.items()
        ],
        money_sum_or_zero(F.when(F.isnull("age"), F.col("owed"))).alias("undated"),
    )


def visit_billing_audit(appointments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile attended visits with billed treatments per patient and day from gold tables."""
    visits = attended_visits(appointments).select(
        patient_key("paciente").alias("patient_id"),
        F.col("fecha_cita").alias("visit_date"),
        "outcome",
    )
    treatment_date = F.col("fecha_tratamiento").alias("visit_date")
    charges = select_without_pushdown(
        invoices,
        patient_key("id_paciente").alias("patient_id"),
        treatment_date,
        "importe",
        "fecha_factura",
    )
    attended_count = F.count("outcome")
    invoice_row_count = F.count_if(F.isnull("outcome"))
    return (
        union_all([visits, charges.dropna(subset=["patient_id", "visit_date"])])
        .groupBy("patient_id", "visit_date")
        .agg(
            attended_count.alias("attended"),
            invoice_row_count.alias("invoice_rows"),
            money_sum_or_zero("importe").alias("billed"),
            F.when(invoice_row_count == 0, "not_billed")
            .when(attended_count == 0, "no_visit")
            .otherwise("matched")
            .alias("state"),
            F.datediff(F.min("fecha_factura"), "visit_date").alias("days_to_invoice"),
        )
    )
