"""Standalone queries that build each operational report from a folder of silver tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.numbers import MoneyFormat
from chairside.kpis.totals import SilverTotals
from chairside.practice import accounts, agenda, identity, progress, sales
from chairside.warehouse.cleaning import clean_appointments_without_ids
from chairside.warehouse.model import LiveTables


def patient_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient with visits, accepted quotes, billing, payments and outstanding balance."""
    tables = LiveTables(spark, data_dir)
    return accounts.patient_account_summary(
        tables["pacientes_gold"],
        clean_appointments_without_ids(tables["appointments"]),
        tables["presupuestos_gold"],
        tables["facturas_gold"],
        tables["cobros_gold"],
    )


def monthly_quoted_billed_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quoted, billed and collected totals and the running outstanding balance."""
    tables = LiveTables(spark, data_dir)
    return accounts.monthly_quoted_billed_collected(
        tables["quotations"],
        tables["invoices"],
        tables["payments"],
        MoneyFormat.EUROPEAN,
    )


def patient_recall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients who are overdue for a check-up and have no upcoming booking, with their phone numbers."""
    tables = LiveTables(spark, data_dir)
    return agenda.patient_recall_list(
        clean_appointments_without_ids(tables["appointments"]), tables["pacientes_gold"]
    )


def lost_appointment_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient's next attended visit for each cancelled or missed appointment."""
    return agenda.lost_appointment_rebooking(
        clean_appointments_without_ids(LiveTables(spark, data_dir)["appointments"])
    )


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked, busy and idle minutes and peak concurrent bookings per room and day."""
    return agenda.room_occupancy(
        clean_appointments_without_ids(LiveTables(spark, data_dir)["appointments"])
    )


def quote_to_invoice_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon each quote's patient was billed during its validity period."""
    tables = LiveTables(spark, data_dir)
    return sales.quote_to_invoice_conversion(
        tables["quotations"], tables["facturas_gold"]
    )


def treatment_mix_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by treatment within each age band."""
    tables = LiveTables(spark, data_dir)
    return sales.treatment_mix_by_age(tables["facturas_gold"], tables["pacientes_gold"])


def link_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link patient ids that belong to the same person."""
    tables = LiveTables(spark, data_dir)
    return identity.link_duplicate_patients(
        tables["pacientes_gold"], tables["facturas_gold"]
    )


def new_people_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new patient ids and new people per month; the latter excludes re-registrations."""
    appointments = clean_appointments_without_ids(
        LiveTables(spark, data_dir)["appointments"]
    )
    return identity.new_people_by_month(
        appointments, link_duplicate_patients(spark, data_dir)
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2027, 12, 31)
) -> DataFrame:
    """Split each patient's outstanding balance into aging bands at `as_of`, for payment collection."""
    tables = LiveTables(spark, data_dir)
    return accounts.receivables_aging(
        tables["facturas_gold"], tables["cobros_gold"], as_of
    )


def lost_appointment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue at risk from cancelled and missed appointments, per treatment."""
    tables = LiveTables(spark, data_dir)
    return agenda.lost_appointment_cost(
        clean_appointments_without_ids(tables["appointments"]),
        SilverTotals(tables).by_treatment(),
    )


def visit_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visits with billed amounts, flagging unbilled visits and charges without a visit."""
    tables = LiveTables(spark, data_dir)
    return accounts.visit_billing_audit(
        clean_appointments_without_ids(tables["appointments"]), tables["facturas_gold"]
    )


def treatment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate and duration statistics per treatment code."""
    return progress.treatment_progress(LiveTables(spark, data_dir)["tratamientos_gold"])
