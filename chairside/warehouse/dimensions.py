"""The five dimension tables, built from gold tables. Surrogate keys are assigned in natural key order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.clinic import parse_patient_number, extract_treatment_name
from chairside.functions.dates import month_name, weekday_name
from chairside.operators.aggregates import collapse_by_max, union_all
from chairside.operators.numbering import with_surrogate_keys
from chairside.operators.reuse import select_without_pushdown

# The first and last year that the date dimension covers by default.
STANDARD_YEARS = (2026, 2027)


def dim_patient(patients: DataFrame) -> DataFrame:
    """Return one row per patient. `nombre_paciente` holds the padded id, as names never reach the warehouse.

    Each attribute is the maximum across all versions of the record, so a row may mix values from several versions.
    """
    versions_df = patients.select(
        F.col("id_paciente").alias("nombre_paciente"),
        F.col("movil").alias("telefono"),
        "edad",
        "sexo",
        "localidad",
        "fecha_nacimiento",
        "fecha_alta",
    )
    merged_df = collapse_by_max(versions_df, "nombre_paciente")
    return with_surrogate_keys(merged_df, "id_paciente_sk", ["nombre_paciente"])


def patient_keys(patients: DataFrame) -> DataFrame:
    """Return the surrogate and natural keys of `dim_patient`, without the cost of merging attributes."""
    ids_df = patients.select(F.col("id_paciente").alias("nombre_paciente")).distinct()
    return with_surrogate_keys(ids_df, "id_paciente_sk", ["nombre_paciente"])


def patient_ages(patients: DataFrame) -> DataFrame:
    """Return each padded `patient_id` and its `age` as in `dim_patient`, without the cost of surrogate keys."""
    return patients.groupBy(F.col("id_paciente").alias("patient_id")).agg(
        F.max("edad").alias("age")
    )


def known_ages(patients: DataFrame) -> DataFrame:
    """Return the non-null `patient_ages`, keyed by the numeric `id_paciente` used in invoices and payments."""
    ages_df = select_without_pushdown(
        patients, parse_patient_number("id_paciente").alias("id_paciente"), "edad"
    ).dropna()
    return ages_df.groupBy("id_paciente").agg(F.max("edad").alias("age"))


def dim_professional(professionals: DataFrame) -> DataFrame:
    """Return one row per staff list entry, reusing `id_profesional` as the surrogate key."""
    return professionals.select(
        F.col("id_profesional").alias("id_profesional_sk"),
        "id_profesional",
        F.col("nombre_profesional").alias("nombre_completo"),
        F.col("especialidad").alias("tipo_profesional"),
    )


def dim_treatment(treatments: DataFrame) -> DataFrame:
    """Return one row per raw treatment code, with the lexicographic maximum of teeth, tooth count and status."""
    attributes_df = treatments.select(
        "id_tratamiento",
        F.col("dientes").alias("tipo_dientes"),
        F.col("nro_dientes").alias("numero_dientes"),
        "estado_tratamiento",
    )
    # max() on strings uses a sort aggregate; deduplicating first with a hash aggregate leaves few rows to sort.
    merged_df = collapse_by_max(attributes_df.distinct(), "id_tratamiento")
    return with_surrogate_keys(merged_df, "id_tratamiento_sk", ["id_tratamiento"])


def dim_treatment_label(invoices: DataFrame) -> DataFrame:
    """Return one row per invoiced label, including null, with the treatment name extracted from it."""
    labels_df = invoices.select(
        F.col("tratamiento").alias("tratamiento_raw")
    ).distinct()
    keyed_df = with_surrogate_keys(
        labels_df, "id_tratamiento_fact_sk", ["tratamiento_raw"]
    )
    return keyed_df.withColumn(
        "tratamiento_limpio", extract_treatment_name("tratamiento_raw")
    )


def dim_date(
    spark: SparkSession, *dates: DataFrame, years: tuple[int, int] = STANDARD_YEARS
) -> DataFrame:
    """Return one row per day in `years`, extended by whole years to cover the single-column DataFrames `dates`."""
    requested_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(years))).alias("year")
    )
    observed_dfs = [df.select(F.year(df.columns[0]).alias("year")) for df in dates]
    years_df = union_all([requested_df, *observed_dfs]).agg(
        F.sequence(F.min("year"), F.max("year")).alias("years")
    )
    year_dates = F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )
    days_df = years_df.select(F.explode("years").alias("year")).select(
        F.explode(year_dates).alias("fecha")
    )
    return days_df.select(
        "fecha",
        F.year("fecha").alias("anio"),
        F.quarter("fecha").alias("trimestre"),
        F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"),
        month_name("fecha").alias("nombre_mes"),
        weekday_name("fecha").alias("nombre_dia"),
        F.weekofyear("fecha").alias("semana"),
    )
