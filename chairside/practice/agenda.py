"""Patient recall, lost appointment and room occupancy reports from gold appointments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.clinic import (
    LOST_OUTCOMES,
    outcome,
    patient_key,
    extract_treatment_name,
)
from chairside.functions.dates import parse_minute_of_day
from chairside.functions.text import is_not_blank
from chairside.kpis.appointments import dated_visits
from chairside.kpis.totals import average_ticket
from chairside.layouts import MONEY_TOTAL
from chairside.operators.aggregates import expand_copies
from chairside.operators.reuse import select_without_pushdown


def patient_recall_list(
    appointments: DataFrame, patients: DataFrame, overdue_after_days: int = 180
) -> DataFrame:
    """List patients who are overdue for a check-up and have no upcoming booking, with their phone numbers.

    The reference date is the latest attended visit of any patient, so results do not depend on when the job runs.
    """

    def get_latest_date(target_outcome: str) -> Column:
        return F.max(F.when(F.col("outcome") == target_outcome, F.col("fecha_cita")))

    latest_dates = (
        dated_visits(appointments)
        .groupBy(patient_key("paciente").alias("patient_id"))
        .agg(
            get_latest_date("attended").alias("last_visit"),
            get_latest_date("scheduled").alias("last_booking"),
        )
    )
    # Aggregating both columns lets the subquery reuse the main query's shuffle instead of scanning again.
    reference_date = latest_dates.agg(
        F.struct(F.max("last_visit").alias("day"), F.max("last_booking"))
    ).scalar()["day"]
    days_since_visit = F.datediff("today", "last_visit")
    no_upcoming_booking = F.isnull("last_booking") | (
        F.col("last_booking") < F.col("today")
    )
    overdue_patients = latest_dates.withColumn("today", reference_date).filter(
        (days_since_visit > overdue_after_days) & no_upcoming_booking
    )

    phones = patients.groupBy(F.col("id_paciente").alias("patient_id")).agg(
        F.max("movil").alias("phone")
    )
    return overdue_patients.join(phones, "patient_id", "left").select(
        "patient_id", "last_visit", days_since_visit.alias("days_since"), "phone"
    )


def lost_appointment_rebooking(appointments: DataFrame) -> DataFrame:
    """Return each cancelled or missed appointment with the patient's next attended visit on or after its date.

    The window runs over one row per patient and day, which bounds partition size even for the walk-in record.
    """
    daily_counts = (
        dated_visits(appointments)
        .groupBy("paciente", "fecha_cita")
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("attended", *LOST_OUTCOMES)
            ]
        )
    )
    lookahead_window = Window.partitionBy("paciente").orderBy(F.desc("fecha_cita"))
    next_visit = F.min(F.when(F.col("attended") > 0, F.col("fecha_cita"))).over(
        lookahead_window
    )
    lost_counts = daily_counts.withColumn("next_visit", next_visit).unpivot(
        ["paciente", "fecha_cita", "next_visit"], list(LOST_OUTCOMES), "status", "times"
    )
    return expand_copies(lost_counts, "times").select(
        F.col("paciente").alias("patient_id"),
        F.col("fecha_cita").alias("lost_date"),
        "status",
        "next_visit",
        F.datediff("next_visit", "fecha_cita").alias("wait_days"),
    )


def lost_appointment_cost(
    appointments: DataFrame, treatment_totals: DataFrame
) -> DataFrame:
    """Count lost appointments per treatment and value them at its average ticket, or null if it was never billed."""
    lost_counts = (
        appointments.filter(outcome("estado").isin(*LOST_OUTCOMES))
        .groupBy(extract_treatment_name("tratamiento").alias("treatment"))
        .agg(F.count("*").alias("lost"))
    )
    average_tickets = treatment_totals.select(
        "tratamiento_limpio", average_ticket()
    ).toDF("treatment", "average_ticket")
    revenue_at_stake = (F.col("lost") * F.col("average_ticket")).cast(MONEY_TOTAL)
    return lost_counts.join(average_tickets, "treatment", "left").withColumn(
        "revenue_at_stake", revenue_at_stake
    )


def room_occupancy(appointments: DataFrame) -> DataFrame:
    """Compute booked, busy and idle minutes and peak concurrent bookings per room and day.

    A sweep line runs over start and end events aggregated per minute, so each room and day has at most 1,440 rows
    however many slots overlap. Cancelled appointments are excluded.
    """
    active_bookings = appointments.filter(
        is_not_blank("gabinete") & ~outcome("estado").eqNullSafe("cancelled")
    )
    slots = select_without_pushdown(
        active_bookings,
        F.col("gabinete").alias("room"),
        F.col("fecha_cita").alias("visit_date"),
        parse_minute_of_day("hora_inicio").alias("start"),
        parse_minute_of_day("hora_fin").alias("end"),
    ).filter(F.isnotnull("visit_date") & (F.col("start") < F.col("end")))

    events = slots.select(
        "room",
        "visit_date",
        F.posexplode(F.array("start", "end")).alias("is_end", "minute"),
    )
    event_counts = events.groupBy("room", "visit_date", "minute").agg(
        F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
    )
    room_day_window = Window.partitionBy("room", "visit_date").orderBy("minute")
    intervals = event_counts.withColumns(
        {
            "depth": F.sum(F.col("starts") - F.col("ends")).over(room_day_window),
            "length": F.coalesce(
                F.lead("minute").over(room_day_window) - F.col("minute"), F.lit(0)
            ),
        }
    )
    concurrent_bookings = F.col("depth")
    duration = F.col("length")
    return intervals.groupBy("room", "visit_date").agg(
        F.sum("starts").alias("slots"),
        F.sum(concurrent_bookings * duration).alias("booked_minutes"),
        F.sum(F.when(concurrent_bookings > 0, duration))
        .cast("int")
        .alias("busy_minutes"),
        F.sum(F.when(concurrent_bookings == 0, duration))
        .cast("int")
        .alias("idle_minutes"),
        F.max(concurrent_bookings).alias("peak_overlap"),
    )
