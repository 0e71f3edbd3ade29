"""Standalone KPI queries that read a directory of silver tables without building the star schema."""

from pyspark.sql import DataFrame, SparkSession

from chairside.kpis import (
    acquisition,
    appointments,
    billing,
    dashboard,
    patients,
    quotes,
    revenue,
    treatments,
)
from chairside.kpis.totals import SilverTotals
from chairside.layouts import APPOINTMENTS, INVOICES
from chairside.session import scratch_folder
from chairside.sources.tables import read_table, replace_table
from chairside.warehouse.cleaning import clean_appointments_without_ids
from chairside.warehouse.dimensions import patient_ages
from chairside.warehouse.model import LiveTables


def _read_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_appointments_without_ids(read_table(spark, data_dir, APPOINTMENTS))


def _load_totals(spark: SparkSession, data_dir: str) -> SilverTotals:
    return SilverTotals(LiveTables(spark, data_dir))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total billed revenue and the average ticket."""
    return revenue.revenue_totals(_load_totals(spark, data_dir).overall())


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed revenue and revenue rank per month, sorted by date."""
    return revenue.monthly_revenue(_load_totals(spark, data_dir).by_day())


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months sorted by billed revenue descending."""
    return revenue.best_months(_load_totals(spark, data_dir).by_day())


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in billed revenue."""
    return revenue.revenue_growth(_load_totals(spark, data_dir).by_day())


def revenue_by_four_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed revenue per four-month period."""
    return revenue.revenue_by_four_months(_load_totals(spark, data_dir).by_day())


def revenue_by_professional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice row count, billed revenue and average ticket per professional."""
    return revenue.revenue_by_professional(
        _load_totals(spark, data_dir).by_professional()
    )


def collections_by_professional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount collected per professional, before refunds."""
    return revenue.collections_by_professional(
        _load_totals(spark, data_dir).collected_by_professional()
    )


def collections_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount collected per payment method, before refunds."""
    return revenue.collections_by_payment_method(
        _load_totals(spark, data_dir).collected_by_method()
    )


def treatment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count, revenue, revenue share and average ticket per treatment."""
    return treatments.treatment_sales(_load_totals(spark, data_dir).by_treatment())


def best_selling_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all treatments sorted by revenue descending."""
    return treatments.best_selling_treatments(
        _load_totals(spark, data_dir).by_treatment()
    )


def ticket_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all treatments sorted by average ticket descending."""
    return treatments.ticket_by_treatment(_load_totals(spark, data_dir).by_treatment())


def treatment_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank treatments by sales count in both descending and ascending order."""
    return treatments.treatment_rankings(_load_totals(spark, data_dir).by_treatment())


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share of the top k treatments, for every k."""
    return treatments.revenue_concentration(
        _load_totals(spark, data_dir).by_treatment()
    )


def revenue_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, invoice row count and average amount per registered patient."""
    return patients.revenue_per_patient(_load_totals(spark, data_dir).by_patient())


def patient_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered patients with invoices, sorted by spend descending."""
    return patients.patient_spend_ranking(_load_totals(spark, data_dir).by_patient())


def top_patients_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five patients by billed amount."""
    return patients.top_patients_by_spend(_load_totals(spark, data_dir).by_patient())


def top_recurring_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five patients by invoice row count."""
    return patients.top_recurring_patients(_load_totals(spark, data_dir).by_patient())


def active_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct registered patients billed in each month."""
    return patients.active_patients_by_month(
        _load_totals(spark, data_dir).patient_months()
    )


def patient_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient distribution by age band: under 30, 30 and over, and unknown."""
    return patients.patient_age_bands(
        patient_ages(LiveTables(spark, data_dir)["pacientes_gold"])
    )


def quote_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and average prices of accepted and rejected quotes."""
    return quotes.quote_acceptance(LiveTables(spark, data_dir)["presupuestos_gold"])


def quote_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count and quoted amount per rejection reason."""
    return quotes.quote_rejection_reasons(
        LiveTables(spark, data_dir)["presupuestos_gold"]
    )


def appointment_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of appointments per recorded status."""
    return appointments.appointment_status_share(_read_appointments(spark, data_dir))


def appointment_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attended, cancelled and no-show appointments, and distinct patients seen."""
    return appointments.appointment_loss(_read_appointments(spark, data_dir))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of patients seen per day, month and year, and overall."""
    return appointments.approx_active_patients(_read_appointments(spark, data_dir))


def new_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by the month of their first appointment."""
    return acquisition.new_patients_by_month(_read_appointments(spark, data_dir))


def acquisition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new patients per month, with the month-over-month change and the period total and mean."""
    return acquisition.acquisition_trend(_read_appointments(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning patients per month."""
    return acquisition.new_vs_returning(_read_appointments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly patient retention for cohorts defined by month of first visit."""
    return acquisition.cohort_retention(_read_appointments(spark, data_dir))


def billing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and range of days from treatment to invoice, with same-day and late counts."""
    return billing.billing_delay(read_table(spark, data_dir, INVOICES))


def billing_delay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum days from treatment to invoice."""
    return billing.billing_delay_range(read_table(spark, data_dir, INVOICES))


def billing_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's reported billing delay against the treatment and invoice dates."""
    return billing.billing_delay_by_month(LiveTables(spark, data_dir)["facturas_gold"])


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six headline KPIs in a single row."""
    tables = LiveTables(spark, data_dir)
    gold_dfs = (
        tables["facturas_gold"],
        tables["presupuestos_gold"],
        _read_appointments(spark, data_dir),
    )
    return dashboard.kpi_scorecard(SilverTotals(tables), *gold_dfs)


def dashboard_revenue_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the revenue cube by month, professional and treatment, including all subtotals."""
    tables = LiveTables(spark, data_dir)
    cube = dashboard.revenue_cube(tables["facturas_gold"], tables["professionals"])
    return replace_table(cube, output or scratch_folder(spark, "revenue-cube"))
