"""Appointment attendance and active patient KPIs. Every function takes gold appointments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import (
    APPOINTMENT_STATUSES,
    LOST_OUTCOMES,
    AppointmentStatuses,
    outcome,
)
from chairside.functions.numbers import count_sum, percentage
from chairside.functions.text import is_not_blank
from chairside.operators.aggregates import grand_totals, with_labels, union_all
from chairside.operators.reuse import evaluate_once_per_group, select_without_pushdown

# HyperLogLog (HLL) sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14


def dated_visits(
    appointments: DataFrame, statuses: AppointmentStatuses = APPOINTMENT_STATUSES
) -> DataFrame:
    """Select `paciente`, `fecha_cita` and `outcome` for appointments with both a patient and a date."""
    identified = appointments.filter(is_not_blank("paciente"))
    visits = select_without_pushdown(
        identified,
        "paciente",
        "fecha_cita",
        outcome("estado", statuses).alias("outcome"),
    )
    return visits.filter(F.isnotnull("fecha_cita"))


def attended_visits(
    appointments: DataFrame, statuses: AppointmentStatuses = APPOINTMENT_STATUSES
) -> DataFrame:
    """Filter `dated_visits` to attended appointments."""
    return dated_visits(appointments, statuses).filter(F.col("outcome") == "attended")


def appointment_status_share(appointments: DataFrame) -> DataFrame:
    """Return the count and percentage of appointments per raw status, including null."""
    by_status = appointments.groupBy("estado").agg(F.count("*").alias("total"))
    return by_status.withColumn(
        "porcentaje", percentage("total", grand_totals(by_status, "total")["total"])
    )


def appointment_loss(
    appointments: DataFrame, statuses: AppointmentStatuses = APPOINTMENT_STATUSES
) -> DataFrame:
    """Summarize booked, attended, cancelled, no-show and lost appointments, and patients seen, in one row."""
    by_status = appointments.groupBy("estado").agg(
        evaluate_once_per_group(outcome("estado", statuses)).alias("outcome"),
        F.count("*").alias("rows"),
    )
    groups = {
        "attended": ["attended"],
        "cancelled": ["cancelled"],
        "no_show": ["no_show"],
        "lost": LOST_OUTCOMES,
    }
    count_exprs = [
        count_sum(F.when(F.col("outcome").isin(*outcomes), F.col("rows"))).alias(name)
        for name, outcomes in groups.items()
    ]
    return by_status.agg(count_sum("rows").alias("booked"), *count_exprs).select(
        "*",
        *[percentage(name, "booked").alias(f"{name}_pct") for name in groups],
        patients_seen(appointments, statuses).scalar().alias("patients_seen"),
    )


def patients_seen(
    appointments: DataFrame, statuses: AppointmentStatuses = APPOINTMENT_STATUSES
) -> DataFrame:
    """Return one row with the exact distinct count of identified patients who attended at least once."""
    attended = appointments.filter(
        is_not_blank("paciente") & (outcome("estado", statuses) == "attended")
    )
    return attended.agg(F.count_distinct("paciente").alias("patients_seen"))


def approx_active_patients(
    appointments: DataFrame, statuses: AppointmentStatuses = APPOINTMENT_STATUSES
) -> DataFrame:
    """Count attended visits and approximate distinct patients per day, month and year, and overall.

    Daily HLL sketches are merged into the coarser grains, which avoids shuffling patient IDs.
    """
    daily_sketches = (
        attended_visits(appointments, statuses)
        .groupBy("fecha_cita")
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("paciente", SKETCH_PRECISION).alias("sketch"),
        )
    )
    start_dates = {
        "day": F.col("fecha_cita"),
        "month": F.trunc("fecha_cita", "month"),
        "year": F.trunc("fecha_cita", "year"),
        "all": F.lit(None).cast("date"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), date.alias("period_start"))
        for grain, date in start_dates.items()
    ]
    period_sketches = daily_sketches.select(
        F.inline(F.array(*grains)), "visits", "sketch"
    )
    default_total_row = with_labels(
        appointments.sparkSession.range(1, numPartitions=1).select(), grain="all"
    )
    approx_patients = F.hll_sketch_estimate(
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    return (
        union_all([period_sketches, default_total_row])
        .groupBy("grain", "period_start")
        .agg(count_sum("visits").alias("visits"), approx_patients.alias("patients"))
    )
