"""KPIs for patient spend, activity and age distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.clinic import age_band
from chairside.functions.numbers import percentage
from chairside.kpis.months import year_and_month
from chairside.kpis.totals import average_ticket


def revenue_per_patient(patient_totals: DataFrame) -> DataFrame:
    """Return revenue, invoice row count (`num_cobros`) and average amount per patient."""
    return patient_totals.select(
        "nombre_paciente",
        F.col("revenue").alias("total_ingresos"),
        F.col("sales").alias("num_cobros"),
        average_ticket().alias("ingreso_medio"),
    )


def patient_spend_ranking(patient_totals: DataFrame) -> DataFrame:
    """Return invoice row count, spend and average amount per patient, ordered by descending spend."""
    return patient_totals.select(
        "nombre_paciente",
        F.col("sales").alias("num_cobros"),
        F.col("revenue").alias("total_gastado"),
        average_ticket().alias("ingreso_medio"),
    ).orderBy(F.desc_nulls_last("total_gastado"), "nombre_paciente")


def top_patients_by_spend(patient_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` patients by amount billed, breaking ties by ascending ID."""
    return (
        patient_spend_ranking(patient_totals)
        .limit(k)
        .select("nombre_paciente", "total_gastado", "num_cobros")
    )


def top_recurring_patients(patient_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` patients by invoice row count, breaking ties by ascending ID."""
    patients = patient_totals.select(
        "nombre_paciente",
        F.col("sales").alias("num_cobros"),
        F.col("revenue").alias("total_cobrado"),
    )
    return patients.orderBy(F.desc("num_cobros"), "nombre_paciente").limit(k)


def active_patients_by_month(patient_months: DataFrame) -> DataFrame:
    """Return the exact distinct count of registered patients billed per month, in date order."""
    return (
        patient_months.filter(F.isnotnull("month_start"))
        .groupBy(*year_and_month("month_start"))
        .agg(F.count("patient").alias("pacientes_activos"))
        .orderBy("anio", "mes")
    )


def patient_age_bands(ages: DataFrame, edges: Sequence[int] = (30,)) -> DataFrame:
    """Return the count and percentage of patients per age band. Expects one `age` row per patient."""
    bands = ages.groupBy(age_band("age", edges).alias("age_band")).agg(
        F.count("*").alias("patients")
    )
    return bands.withColumn(
        "share_pct",
        percentage("patients", F.sum("patients").over(Window.partitionBy())),
    )
