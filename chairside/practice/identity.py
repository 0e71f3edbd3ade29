"""Entity resolution for patient ids, so that a re-registration is not counted as a new patient."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.clinic import patient_key
from chairside.functions.dates import month_start
from chairside.functions.text import blank_to_null
from chairside.kpis.appointments import dated_visits
from chairside.operators.components import connected_components
from chairside.operators.joins import lookup_join
from chairside.operators.reuse import materialize, select_without_pushdown


def link_duplicate_patients(patients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Map each gold patient id to its `person_id` (the smallest linked id) and that person's `id_count`.

    Two ids are linked if they share a phone and birth date, or a tax id on invoices. Links are transitive.
    A phone match alone is not enough, because relatives share numbers.
    """
    patient_ids = patients.select(F.col("id_paciente").alias("patient_id")).distinct()
    match_keys = materialize(
        _contact_match_keys(patients).unionByName(
            _tax_id_match_keys(invoices, patient_ids)
        )
    )

    # Linking each id to the smallest id with the same match key connects the group without generating all pairs.
    key_stats = match_keys.groupBy("trait").agg(
        F.min("patient_id").alias("first_holder"), F.count("*").alias("holders")
    )
    shared_keys = materialize(key_stats.filter(F.col("holders") > 1).drop("holders"))
    edges = lookup_join(match_keys, shared_keys, ["trait"]).select(
        "patient_id", "first_holder"
    )

    components = connected_components(edges).toDF("patient_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("id_count")
    )
    linked_ids = lookup_join(components, component_sizes, ["person_id"]).unionByName(
        component_sizes.withColumn("patient_id", F.col("person_id"))
    )
    return patient_ids.join(linked_ids, "patient_id", "left").select(
        "patient_id",
        F.coalesce("person_id", "patient_id").alias("person_id"),
        F.coalesce("id_count", F.lit(1)).alias("id_count"),
    )


def new_people_by_month(appointments: DataFrame, patient_links: DataFrame) -> DataFrame:
    """Count patient ids and distinct people by the month of their first gold appointment.

    `patient_links` comes from `link_duplicate_patients`. An id missing from it counts as a separate person.
    """
    visits_by_id = dated_visits(appointments).groupBy(
        patient_key("paciente").alias("patient_id")
    )
    first_visits = visits_by_id.agg(
        month_start(F.min("fecha_cita")).alias("month_start")
    ).join(patient_links, "patient_id", "left")
    monthly_id_counts = first_visits.groupBy(
        F.coalesce("person_id", "patient_id").alias("person"), "month_start"
    ).count()
    is_first_month = F.col("month_start") == F.min("month_start").over(
        Window.partitionBy("person")
    )
    return (
        monthly_id_counts.withColumn("is_first", is_first_month)
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("new_ids"), F.count_if("is_first").alias("new_people")
        )
    )


def _contact_match_keys(patients: DataFrame) -> DataFrame:
    phone = blank_to_null(F.replace("movil", F.lit(" "), F.lit("")))
    match_key = F.concat(
        F.lit("contact:"), F.col("fecha_nacimiento").cast("string"), phone
    )
    return (
        select_without_pushdown(
            patients, F.col("id_paciente").alias("patient_id"), match_key.alias("trait")
        )
        .dropna()
        .distinct()
    )


def _tax_id_match_keys(invoices: DataFrame, patient_ids: DataFrame) -> DataFrame:
    match_key = F.concat(F.lit("tax:"), F.upper(F.trim(blank_to_null("nif"))))
    match_keys = select_without_pushdown(
        invoices,
        patient_key("id_paciente").alias("patient_id"),
        match_key.alias("trait"),
    )
    registered_ids = patient_ids.withColumn("on_record", F.lit(True))
    return (
        lookup_join(match_keys.dropna().distinct(), registered_ids, ["patient_id"])
        .filter("on_record")
        .drop("on_record")
    )
