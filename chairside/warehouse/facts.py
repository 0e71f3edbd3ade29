"""The invoice and payment fact tables. Lookups never add or drop rows; unmatched rows get null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import parse_patient_number, staff_key
from chairside.operators.joins import lookup_join
from chairside.operators.numbering import with_row_ids
from chairside.operators.reuse import materialize
from chairside.warehouse.dimensions import known_ages

_DIMENSION_KEYS = ("id_paciente_sk", "id_profesional_sk", "id_tratamiento_fact_sk")


def lookup_patient(
    documents: DataFrame, dim_patient: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Add `id_paciente_sk` by matching the numeric `id_paciente` to the dimension's padded id."""
    lookup_df = dim_patient.select(
        parse_patient_number("nombre_paciente").alias("id_paciente"), "id_paciente_sk"
    )
    return lookup_join(documents, lookup_df, ["id_paciente"], base)


def lookup_professional(documents: DataFrame, dim_professional: DataFrame) -> DataFrame:
    """Add `id_profesional_sk` by matching `profesional` without titles. Duplicate names resolve to the lowest key."""
    lookup_df = dim_professional.groupBy(
        F.lower("nombre_completo").alias("_staff")
    ).agg(F.min("id_profesional_sk").alias("id_profesional_sk"))
    keyed_df = documents.withColumn("_staff", staff_key("profesional"))
    return lookup_join(keyed_df, lookup_df, ["_staff"]).drop("_staff")


def lookup_treatment(
    documents: DataFrame, dim_label: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Add `id_tratamiento_fact_sk` by matching the label `tratamiento` exactly."""
    lookup_df = dim_label.select(
        F.col("tratamiento_raw").alias("tratamiento"), "id_tratamiento_fact_sk"
    )
    return lookup_join(documents, lookup_df, ["tratamiento"], base)


def with_patient_age(documents: DataFrame, patients: DataFrame) -> DataFrame:
    """Add `age` from gold patients by `id_paciente`. Equivalent to joining through the star schema."""
    return lookup_join(documents, materialize(known_ages(patients)), ["id_paciente"])


def fact_invoices(
    invoices: DataFrame,
    dim_patient: DataFrame,
    dim_professional: DataFrame,
    dim_label: DataFrame,
    *,
    stored: bool = False,
) -> DataFrame:
    """Return one row per gold invoice row, with the pre-VAT amount as revenue. See `with_row_ids` for `stored`."""
    with_ids_df = with_row_ids(invoices, "id_fact", stored=stored)
    return _with_keys(with_ids_df, dim_patient, dim_professional, dim_label).select(
        "id_fact",
        *_DIMENSION_KEYS,
        F.col("fecha_factura").alias("fecha"),
        F.col("importe").alias("ingreso"),
        "importe_iva",
        "metodo_pago",
    )


def collected(payments: DataFrame) -> DataFrame:
    """Filter gold payments to positive amounts; refunds and zero amounts do not count as collections."""
    return payments.filter(F.col("total_cobro") > 0)


def sort_collections_first(payments: DataFrame) -> DataFrame:
    """Sort gold payments within partitions (no shuffle) so that positive amounts come first in each output file."""
    return payments.sortWithinPartitions(F.col("total_cobro") <= 0)


def fact_payments(
    payments: DataFrame,
    dim_patient: DataFrame,
    dim_professional: DataFrame,
    dim_label: DataFrame,
    *,
    stored: bool = False,
) -> DataFrame:
    """Return one row per collected gold payment. Labels that were never invoiced get a null key.

    Pass `stored=True` for a table written from `sort_collections_first`; ids then come from stored row positions.
    """
    input_columns = [
        "id_paciente",
        "profesional",
        "tratamiento",
        "fecha_cobro",
        "total_cobro",
        "metodo_de_pago",
    ]
    with_ids_df = with_row_ids(
        collected(payments).select(input_columns), "id_fact", stored=stored
    )
    return _with_keys(with_ids_df, dim_patient, dim_professional, dim_label).select(
        "id_fact",
        *_DIMENSION_KEYS,
        F.col("fecha_cobro").alias("fecha"),
        F.col("total_cobro").alias("ingreso"),
        "metodo_de_pago",
    )


def _with_keys(
    documents: DataFrame,
    dim_patient: DataFrame,
    dim_professional: DataFrame,
    dim_label: DataFrame,
) -> DataFrame:
    return (
        documents.transform(lookup_professional, dim_professional)
        .transform(lookup_patient, dim_patient, base=documents)
        .transform(lookup_treatment, dim_label, base=documents)
    )
