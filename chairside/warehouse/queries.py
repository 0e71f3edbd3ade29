"""Standalone queries that build each gold, dimension and fact table from a directory of silver tables."""

from pyspark.sql import DataFrame, SparkSession

from chairside.warehouse.model import LiveTables


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments with a row id, a parsed date and a lowercase professional name."""
    return LiveTables(spark, data_dir)["citas_gold"]


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that have an amount, with parsed dates and amounts."""
    return LiveTables(spark, data_dir)["cobros_gold"]


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with parsed dates and a lowercase professional name."""
    return LiveTables(spark, data_dir)["facturas_gold"]


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that have an id, parsing their dates and European-format amounts."""
    return LiveTables(spark, data_dir)["presupuestos_gold"]


def clean_professionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff list with ids assigned in name order and values trimmed."""
    return LiveTables(spark, data_dir)["profesionales_gold"]


def clean_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatments with parsed dates and a lowercase professional name and status."""
    return LiveTables(spark, data_dir)["tratamientos_gold"]


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient records with padded ids, parsed dates and ages, and normalised town and sex."""
    return LiveTables(spark, data_dir)["pacientes_gold"]


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient, with a surrogate key."""
    return LiveTables(spark, data_dir)["dim_paciente"]


def dim_professional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staff list entry, with a surrogate key."""
    return LiveTables(spark, data_dir)["dim_profesional"]


def dim_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per treatment code, with a surrogate key."""
    return LiveTables(spark, data_dir)["dim_tratamiento"]


def dim_treatment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoiced label, with a surrogate key and the cleaned treatment name."""
    return LiveTables(spark, data_dir)["dim_tratamiento_fact"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date dimension covering every fact date, with Spanish month and weekday names."""
    return LiveTables(spark, data_dir)["dim_fecha"]


def fact_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice row with its patient, professional and treatment label foreign keys."""
    return LiveTables(spark, data_dir).with_lookups()["fact_facturacion"]


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every positive payment with its patient, professional and treatment label foreign keys."""
    return LiveTables(spark, data_dir).with_lookups()["fact_cobros"]
