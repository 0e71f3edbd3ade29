"""Predict appointment cancellation and no-show risk, used to target reminders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.clinic import LOST_OUTCOMES, age_band, outcome, patient_key
from chairside.functions.dates import parse_minute_of_day
from chairside.models.classifier import fit_logistic_model
from chairside.operators.aggregates import expand_copies
from chairside.operators.reuse import materialize, select_without_pushdown
from chairside.warehouse.dimensions import patient_ages

AGE_EDGES = (18, 30, 65)

# Smooth each patient's history with a prior of one lost appointment in twelve.
PRIOR_LOST, PRIOR_BOOKED = 1, 12


def lost_appointment_risk(
    appointments: DataFrame, patients: DataFrame, score_from: date
) -> DataFrame:
    """Score attended or lost gold appointments from `score_from` onward, using a model trained on earlier ones.

    The features are visit type, hour, weekday, age band and the patient's historical lost-appointment rate.
    To avoid leakage, outcomes on or after the appointment date are not used.
    """
    outcome_counts = _count_outcomes(appointments)
    patient_features = _patient_history_features(outcome_counts).join(
        patient_ages(patients), "patient_id", "left"
    )
    enriched_df = materialize(
        outcome_counts.join(patient_features, ["patient_id", "visit_date"], "left")
    )
    features = {
        "kind": F.coalesce("tipo_de_cita", F.lit("not recorded")),
        "hour": F.floor(parse_minute_of_day("hora_inicio") / 60).cast("string"),
        "weekday": F.weekday("visit_date").cast("string"),
        "age_band": age_band("age", AGE_EDGES),
        # Round to the nearest 0.25 to keep the number of distinct feature rows small.
        "history": F.rint(F.coalesce("history", F.lit(0.0)) * 4) / 4,
    }
    features_df = enriched_df.withColumns(features)
    is_train = F.col("visit_date") < score_from
    model = fit_logistic_model(
        features_df.filter(is_train), "lost", list(features), weight=F.col("copies")
    )
    scored_df = expand_copies(
        model.score(features_df.filter(~is_train), "risk"), "copies"
    )
    return scored_df.select("paciente", "visit_date", "hora_inicio", "lost", "risk")


def _count_outcomes(appointments: DataFrame) -> DataFrame:
    """Return distinct dated appointments that were attended or `lost`, with their row count in `copies`."""
    parsed_df = select_without_pushdown(
        appointments,
        "paciente",
        F.col("fecha_cita").alias("visit_date"),
        "hora_inicio",
        "tipo_de_cita",
        outcome("estado").alias("outcome"),
    )
    resolved_df = parsed_df.filter(
        F.isnotnull("visit_date") & F.col("outcome").isin("attended", *LOST_OUTCOMES)
    )
    slots = resolved_df.withColumn("lost", F.col("outcome") != "attended").drop(
        "outcome"
    )
    return slots.groupBy(*slots.columns).agg(
        patient_key("paciente").alias("patient_id"), F.count("*").alias("copies")
    )


def _patient_history_features(outcome_counts: DataFrame) -> DataFrame:
    """Compute, per patient and day, the log ratio of the smoothed lost rate on earlier days to the prior rate.

    The window has one row per day, so its size is bounded by the date range even for the walk-in record.
    """
    days = outcome_counts.filter(F.isnotnull("patient_id")).groupBy(
        "patient_id", "visit_date"
    )
    days = days.agg(
        F.sum("copies").alias("booked"),
        F.sum(F.col("copies") * F.col("lost").cast("int")).alias("lost"),
    )
    earlier_days = (
        Window.partitionBy("patient_id")
        .orderBy("visit_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lost_rate = (F.sum("lost").over(earlier_days) + PRIOR_LOST) / (
        F.sum("booked").over(earlier_days) + PRIOR_BOOKED
    )
    return days.select(
        "patient_id",
        "visit_date",
        F.log(lost_rate * (PRIOR_BOOKED / PRIOR_LOST)).alias("history"),
    )
