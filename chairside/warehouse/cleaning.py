"""Silver-to-gold transformations: parse dates and numbers, and normalise case.

Unparseable values become null and are reported by `chairside.quality`. Rows are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import PATIENT_ID_WIDTH
from chairside.functions.dates import parse_agenda_day, parse_day
from chairside.functions.numbers import MoneyFormat, parse_money, parse_whole
from chairside.functions.text import folded, is_not_blank, pad_id
from chairside.layouts import INT
from chairside.operators.numbering import with_row_ids, with_surrogate_keys


def _day(column: str) -> Column:
    return parse_day(column).alias(column)


def _lower(column: str) -> Column:
    return F.lower(column).alias(column)


def clean_appointments_without_ids(silver_df: DataFrame) -> DataFrame:
    """Build gold appointments without row ids, which analyses do not need. The status is left unchanged."""
    return silver_df.select(
        parse_agenda_day("cita").alias("fecha_cita"),
        "hora_inicio",
        "hora_fin",
        "duracion_cita",
        "estado",
        "paciente",
        "telefono",
        _lower("profesional"),
        "gabinete",
        "tratamiento",
        "tipo_de_cita",
        F.col("observaciones").alias("observacion"),
    )


def clean_appointments(silver_df: DataFrame, *, stored: bool = False) -> DataFrame:
    """Build gold appointments with row ids 1..n, since the source has no id. See `with_row_ids` for `stored`."""
    return with_row_ids(
        clean_appointments_without_ids(silver_df), "id_cita", stored=stored
    )


def paid_amount() -> Column:
    """Parse the amount column of the silver payments table."""
    return parse_money("total_cobro", MoneyFormat.PLAIN)


def clean_payments(silver_df: DataFrame) -> DataFrame:
    """Build gold payments from rows with a parseable amount, including refunds and zero amounts."""
    return silver_df.select(
        "id_cobro",
        _day("fecha_cobro"),
        _day("fecha_tratamiento"),
        "id_paciente",
        "tratamiento",
        "metodo_de_pago",
        "facturado",
        "pago_completo",
        "pago_pendiente",
        _lower("profesional"),
        paid_amount().alias("total_cobro"),
    ).filter(F.isnotnull("total_cobro"))


def clean_invoices(silver_df: DataFrame) -> DataFrame:
    """Build gold invoices, one per silver row. The source's billing delay is kept even if the dates disagree."""
    return silver_df.select(
        "id_factura",
        _day("fecha_factura"),
        _day("fecha_tratamiento"),
        "id_paciente",
        "nif",
        "localidad",
        "cp",
        "tratamiento",
        "dias_hasta_facturacion",
        _lower("profesional"),
        F.col("metodo_de_pago").alias("metodo_pago"),
        "importe",
        "importe_iva",
    )


def clean_quotes(
    silver_df: DataFrame, money_format: MoneyFormat, day_first: bool = True
) -> DataFrame:
    """Build gold quotes from rows with a non-blank id. Unparseable ids become null; `money_format` varies by source."""
    return silver_df.filter(is_not_blank("id_presupuesto")).select(
        parse_whole("id_presupuesto").alias("id_presupuesto"),
        "nombre_presupuesto",
        "id_paciente",
        F.lower("estado_presupuesto").alias("estado"),
        F.col("motivo_del_rechazo").alias("motivo"),
        parse_day("fecha_inicio", day_first).alias("fecha_presupuesto"),
        parse_day("vencimiento", day_first).alias("fecha_vencimiento"),
        parse_money("cobro_total", money_format).alias("importe_presupuesto"),
        parse_money("cobro_total_iva", money_format).alias("importe_presupuesto_iva"),
    )


def clean_professionals(silver_df: DataFrame) -> DataFrame:
    """Build the gold staff list: assign ids ordered by raw name and speciality, then trim both columns."""
    keyed_df = with_surrogate_keys(
        silver_df, "id_profesional", ["nombre_profesional", "especialidad"]
    )
    return keyed_df.select(
        "id_profesional",
        F.trim("nombre_profesional").alias("nombre_profesional"),
        F.trim("especialidad").alias("especialidad"),
    )


def clean_treatments(silver_df: DataFrame) -> DataFrame:
    """Build gold treatments, one per silver row."""
    return silver_df.select(
        "id_tratamiento",
        "id_paciente",
        "dientes",
        "nro_dientes",
        _day("fecha_inicio"),
        _day("fecha_fin"),
        _lower("profesional"),
        _lower("estado_tratamiento"),
    )


def clean_patients(silver_df: DataFrame) -> DataFrame:
    """Build gold patients, keeping every version of each record and dropping the export's blank padding rows."""
    return silver_df.filter(is_not_blank("id_paciente")).select(
        pad_id("id_paciente", PATIENT_ID_WIDTH).alias("id_paciente"),
        _day("fecha_nacimiento"),
        parse_whole("edad", INT).alias("edad"),
        F.trim("calle").alias("calle"),
        F.upper(F.trim("localidad")).alias("localidad"),
        "cp",
        "pais",
        "movil",
        folded("sexo").alias("sexo"),
        _day("fecha_alta"),
    )
