"""Patient acquisition and retention KPIs, computed from gold appointments.

Unless stated otherwise, a patient is a distinct raw `paciente` value, including null, and counts as new in the
month of their first appointment, regardless of its status.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.clinic import APPOINTMENT_STATUSES, AppointmentStatuses
from chairside.functions.dates import month_start
from chairside.functions.numbers import percentage, rounded_ratio
from chairside.kpis.appointments import attended_visits
from chairside.kpis.months import fill_empty_months, previous_month, year_and_month
from chairside.operators.reuse import select_without_pushdown


def first_visits(appointments: DataFrame) -> DataFrame:
    """Return the `first_visit` date per `paciente`, or null if none of their appointments has a date."""
    return appointments.groupBy("paciente").agg(
        F.min("fecha_cita").alias("first_visit")
    )


def new_patients_per_month(first_visit_dates: DataFrame) -> DataFrame:
    """Count the rows of `first_visits` by `month_start`, excluding null dates."""
    dated = first_visit_dates.filter(F.isnotnull("first_visit"))
    return dated.groupBy(month_start("first_visit").alias("month_start")).agg(
        F.count("*").alias("new_patients")
    )


def new_patients_by_month(appointments: DataFrame) -> DataFrame:
    """Count new patients per month in date order, with a final row for those without a dated appointment."""
    return (
        first_visits(appointments)
        .groupBy(*year_and_month("first_visit"))
        .agg(F.count("*").alias("nuevos_pacientes"))
        .orderBy(F.asc_nulls_last("anio"), "mes")
    )


def acquisition_trend(appointments: DataFrame) -> DataFrame:
    """Count new patients for every month, with the month-over-month change and the period total and mean."""
    monthly_counts = fill_empty_months(
        new_patients_per_month(first_visits(appointments)), "new_patients"
    )
    global_window = Window.partitionBy()
    period_total = F.sum("new_patients").over(global_window)
    return monthly_counts.select(
        "month_start",
        "new_patients",
        (F.col("new_patients") - previous_month("new_patients")).alias("change"),
        period_total.alias("period_total"),
        rounded_ratio(period_total, F.count("*").over(global_window)).alias(
            "monthly_mean"
        ),
    )


def new_vs_returning(appointments: DataFrame) -> DataFrame:
    """Return monthly counts and percentages of new patients and patients returning from an earlier month."""
    is_new = F.col("month_start") == F.col("cohort_month")
    monthly_counts = (
        _patient_months(appointments)
        .groupBy("month_start")
        .agg(
            F.count_if(is_new).alias("new_patients"),
            F.count_if(~is_new).alias("returning_patients"),
        )
    )
    total = F.col("new_patients") + F.col("returning_patients")
    return monthly_counts.withColumns(
        {
            "new_pct": percentage("new_patients", total),
            "returning_pct": percentage("returning_patients", total),
        }
    )


def cohort_retention(
    appointments: DataFrame, statuses: AppointmentStatuses = APPOINTMENT_STATUSES
) -> DataFrame:
    """Compute monthly retention of identified patients, in cohorts by the month of their first attended visit."""
    months_since = (
        F.months_between("month_start", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    active_counts = (
        _patient_months(attended_visits(appointments, statuses))
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("active_patients"))
    )
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return active_counts.select(
        "cohort_month",
        months_since,
        cohort_size.alias("cohort_size"),
        "active_patients",
        percentage("active_patients", cohort_size).alias("retention_pct"),
    )


def _patient_months(appointments: DataFrame) -> DataFrame:
    """Return distinct patient and `month_start` pairs, with each patient's earliest month as `cohort_month`."""
    months = select_without_pushdown(
        appointments, "paciente", month_start("fecha_cita").alias("month_start")
    )
    patient_months = months.filter(F.isnotnull("month_start")).distinct()
    return patient_months.withColumn(
        "cohort_month", F.min("month_start").over(Window.partitionBy("paciente"))
    )
