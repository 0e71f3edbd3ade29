"""Warehouse reporting layer: eleven KPI views for SQL queries and a persisted report of fourteen analyses."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.numbers import money_sum
from chairside.kpis import (
    acquisition,
    appointments,
    billing,
    patients,
    quotes,
    revenue,
    treatments,
)
from chairside.kpis.totals import StarTotals, Totals
from chairside.layouts import MONEY_TOTAL
from chairside.operators.aggregates import union_all
from chairside.operators.numbering import with_rank
from chairside.operators.reuse import materialize
from chairside.session import run_concurrently
from chairside.sources.tables import replace_tables
from chairside.warehouse.model import Tables

# For each view, the column whose sum serves as its control total.
VIEW_CONTROL_COLUMNS = {
    "vw_facturacion_total": "facturacion_total",
    "vw_facturacion_mensual": "facturacion",
    "vw_ingreso_medio_paciente": "total_ingresos",
    "vw_ingreso_medio_cita": "ingreso_medio_por_cita",
    "vw_ventas_tratamiento": "ingresos",
    "vw_tasa_aceptacion": "tasa_aceptacion",
    "vw_estado_citas": "total",
    "vw_pacientes_nuevos": "nuevos_pacientes",
    "vw_dias_facturacion": "media_dias",
    "vw_ticket_medio_profesional": "ticket_medio",
    "vw_facturacion_profesional": "facturacion",
}

# Sentinel for `Analysis.label`: build the label from the year and month columns.
MONTH_LABEL = "yyyy-mm"


def kpi_views(tables: Tables) -> dict[str, DataFrame]:
    """Return the KPI view definitions over the warehouse `tables`. Views are evaluated lazily, when queried."""
    totals = StarTotals(tables)
    revenue_totals_df = revenue.revenue_totals(totals.overall())
    by_professional_df = revenue.revenue_by_professional(totals.by_professional())
    return {
        "vw_facturacion_total": revenue_totals_df.select("facturacion_total"),
        "vw_facturacion_mensual": revenue.monthly_revenue(totals.by_day()),
        "vw_ingreso_medio_paciente": patients.revenue_per_patient(totals.by_patient()),
        "vw_ingreso_medio_cita": revenue_totals_df.select(
            F.col("ticket_medio").alias("ingreso_medio_por_cita")
        ),
        "vw_ventas_tratamiento": treatments.treatment_sales(totals.by_treatment()),
        "vw_tasa_aceptacion": quotes.quote_acceptance(tables["presupuestos_gold"]),
        "vw_estado_citas": appointments.appointment_status_share(tables["citas_gold"]),
        "vw_pacientes_nuevos": acquisition.new_patients_by_month(tables["citas_gold"]),
        "vw_dias_facturacion": billing.billing_delay(tables["facturas_gold"]),
        "vw_ticket_medio_profesional": by_professional_df.select(
            F.col("profesional").alias("nombre_completo"), "ticket_medio"
        ),
        "vw_facturacion_profesional": by_professional_df,
    }


def publish_kpi_views(tables: Tables) -> None:
    """Register the KPI views as temporary views, replacing any that already exist."""
    for name, view_df in kpi_views(tables).items():
        view_df.createOrReplaceTempView(name)


def view_control_totals(spark: SparkSession) -> DataFrame:
    """Query each published view by name, as a SQL client would, for its `row_count` and control `total`."""
    return union_all(
        spark.sql(f"SELECT {column} FROM {name}").agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            money_sum(column).alias("total"),
        )
        for name, column in VIEW_CONTROL_COLUMNS.items()
    )


@dataclass(frozen=True)
class Analysis:
    """A named report result and the columns used as its `value` and `label` in the overview."""

    name: str
    result: DataFrame
    value: str
    label: str | None = None
    in_label_order: bool = False


def build_analyses(spark: SparkSession, totals: Totals) -> list[Analysis]:
    """Build the fourteen analyses in report order. Shared aggregates are materialized once."""
    shared_dfs = (
        totals.overall(),
        totals.by_day(),
        totals.by_patient(),
        totals.by_treatment(),
    )
    overall_df, by_day_df, by_patient_df, by_treatment_df = run_concurrently(
        spark, *[partial(materialize, df) for df in shared_dfs]
    )
    revenue_totals_df = revenue.revenue_totals(overall_df)
    active_patients_df = patients.active_patients_by_month(totals.patient_months())
    by_professional_df = revenue.collections_by_professional(
        totals.collected_by_professional()
    )
    by_method_df = revenue.collections_by_payment_method(totals.collected_by_method())
    status_share_df = appointments.appointment_status_share(totals.tables["citas_gold"])
    patient_col = "nombre_paciente"
    treatment_col = "tratamiento_limpio"
    return [
        Analysis(
            "total_revenue",
            revenue_totals_df.select("facturacion_total"),
            "facturacion_total",
        ),
        Analysis(
            "monthly_revenue",
            revenue.monthly_revenue(by_day_df),
            "facturacion",
            MONTH_LABEL,
            in_label_order=True,
        ),
        Analysis(
            "best_months", revenue.best_months(by_day_df), "facturacion", MONTH_LABEL
        ),
        Analysis(
            "top_spenders",
            patients.top_patients_by_spend(by_patient_df),
            "total_gastado",
            patient_col,
        ),
        Analysis(
            "top_recurring",
            patients.top_recurring_patients(by_patient_df),
            "num_cobros",
            patient_col,
        ),
        Analysis(
            "active_patients",
            active_patients_df,
            "pacientes_activos",
            MONTH_LABEL,
            in_label_order=True,
        ),
        Analysis(
            "best_sellers",
            treatments.best_selling_treatments(by_treatment_df),
            "ingresos",
            treatment_col,
        ),
        Analysis(
            "treatment_tickets",
            treatments.ticket_by_treatment(by_treatment_df),
            "ticket_medio",
            treatment_col,
        ),
        Analysis(
            "collections_by_professional",
            by_professional_df,
            "total_cobrado",
            "profesional",
        ),
        Analysis(
            "patient_spend",
            patients.patient_spend_ranking(by_patient_df),
            "total_gastado",
            patient_col,
        ),
        Analysis(
            "average_ticket", revenue_totals_df.select("ticket_medio"), "ticket_medio"
        ),
        Analysis("appointment_statuses", status_share_df, "porcentaje", "estado"),
        Analysis(
            "billing_delay",
            billing.billing_delay_range(totals.tables["facturas_gold"]),
            "media_redondeada",
        ),
        Analysis("collections_by_method", by_method_df, "total", "metodo_de_pago"),
    ]


def run_analysis_report(spark: SparkSession, totals: Totals, output: str) -> DataFrame:
    """Write the full result of every analysis to `output`, overwriting the previous run, and return an overview.

    The overview has each stored row's `query_no`, `label`, `value` and `position` within its analysis.
    """
    analyses = build_analyses(spark, totals)
    stored_tables = replace_tables(
        spark, {analysis.name: analysis.result for analysis in analyses}, output
    )
    overview_df = union_all(
        _build_overview(query_no, analysis, stored_tables[analysis.name])
        for query_no, analysis in enumerate(analyses, 1)
    )
    ranked_df = with_rank(
        overview_df,
        "position",
        [F.desc_nulls_last("weight"), F.asc_nulls_last("label")],
        by=["query_no"],
    )
    return ranked_df.select("query_no", "position", "label", "value")


def _build_overview(
    query_no: int, analysis: Analysis, result_df: DataFrame
) -> DataFrame:
    label_exprs = {
        None: F.lit(None).cast("string"),
        MONTH_LABEL: F.format_string("%04d-%02d", "anio", "mes"),
    }
    value = F.col(analysis.value).cast(MONEY_TOTAL)
    return result_df.select(
        F.lit(query_no).alias("query_no"),
        (
            label_exprs[analysis.label]
            if analysis.label in label_exprs
            else F.col(analysis.label)
        ).alias("label"),
        value.alias("value"),
        F.when(F.lit(not analysis.in_label_order), value).alias("weight"),
    )
