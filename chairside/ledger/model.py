"""Schemas, keys and candidate row builders for the six tables of the ledger star schema."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.functions.clinic import PATIENT_ID_WIDTH, TREATMENT_ID_WIDTH
from chairside.functions.dates import (
    four_month_period,
    month_name,
    parse_day,
    weekday_name,
)
from chairside.functions.numbers import MoneyFormat, parse_money
from chairside.functions.text import ColumnOrName, as_column, blank_to_null, pad_id
from chairside.layouts import BIGINT, DATE, INT, LEDGER_MONEY, TEXT, build_schema
from chairside.operators.aggregates import with_labels, union_all
from chairside.operators.reuse import evaluate_once_per_group
from chairside.warehouse.model import Tables

# Stores the rejection reason and the full input row as JSON, so the row can be fixed and resubmitted.
QUARANTINE = build_schema(source=TEXT, reason=TEXT, record=TEXT)


@dataclass(frozen=True)
class MergeTableSpec:
    """Specification of a table loaded by insert-only merges.

    Each function in `candidates` builds one record type from the tables named in `inputs`. Record types have disjoint
    keys and omit the columns they do not populate. Rows with the same new key are deduplicated by keeping the first,
    ordered by `precedence` and then by the remaining columns. If `quarantines` is set, candidates include the
    quarantine columns, which are null for valid rows. `serial` names a monotonically increasing surrogate key column.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    inputs: tuple[str, ...]
    candidates: tuple[Callable[[Tables], DataFrame], ...]
    precedence: tuple[str, ...] = ("lote",)
    quarantines: bool = False
    serial: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)


def select_with_quarantine(
    tables: Tables, source: str, reason: Column, **columns: ColumnOrName
) -> DataFrame:
    """Select `columns` from a source table, plus quarantine columns populated where `reason` is not null."""
    is_rejected = reason.isNotNull()
    return tables[source].select(
        *[as_column(value).alias(name) for name, value in columns.items()],
        F.when(is_rejected, source).alias("source"),
        reason.alias("reason"),
        F.when(is_rejected, F.to_json(F.struct("*"))).alias("record"),
    )


def _extract_patients(tables: Tables) -> DataFrame:
    # Quotes have no batch number, so they rank after every invoice.
    invoices_df = tables["legacy_invoices"].select(
        "id_paciente", "lote", "nif", "localidad", "cp", "pais"
    )
    return union_all([invoices_df, tables["quotations"].select("id_paciente")]).dropna(
        subset="id_paciente"
    )


def _extract_treatments(tables: Tables) -> DataFrame:
    feeds = [
        with_labels(
            tables[name].select("id_tratamiento", "nombre_tratamiento", "lote"),
            feed=priority,
        )
        for priority, name in enumerate(("legacy_treatments", "legacy_invoices"))
    ]
    return union_all(feeds).dropna().distinct()


def _extract_professionals(tables: Tables) -> DataFrame:
    df = union_all(
        tables[name].select("profesional", "lote") for name in DIM_PROFESSIONAL.inputs
    )
    return (
        df.dropna()
        .groupBy(F.col("profesional").alias("nombre_profesional"))
        .agg(F.min("lote").alias("lote"))
    )


def _extract_observed_dates(tables: Tables) -> DataFrame:
    dates = union_all(
        tables[name].select(date_col.cast("date").alias("day"))
        for name, date_col in (
            ("legacy_treatments", F.col("fecha_inicio")),
            ("legacy_invoices", F.col("fecha_factura")),
            ("legacy_payments", F.col("fecha_cobro")),
            ("quotations", parse_day("fecha_inicio")),
        )
    )
    distinct_dates = (
        dates.groupBy("day")
        .agg(evaluate_once_per_group("day").alias("fecha"))
        .filter(F.isnotnull("fecha"))
    )
    return distinct_dates.select(
        "fecha",
        F.dayofmonth("fecha").alias("dia"),
        F.weekofyear("fecha").alias("semana"),
        F.month("fecha").alias("mes"),
        F.year("fecha").alias("anio"),
        F.quarter("fecha").alias("trimestre"),
        four_month_period("fecha").alias("cuatrimestre"),
        weekday_name("fecha").alias("dia_semana_texto"),
        month_name("fecha").alias("mes_texto"),
    )


def _extract_appointments(tables: Tables) -> DataFrame:
    return select_with_quarantine(
        tables,
        "legacy_appointments",
        F.when(F.isnull("id_cita"), "no id"),
        id_cita="id_cita",
        lote="lote",
        id_paciente="id_paciente",
        id_profesional="profesional",
        id_tratamiento="id_tratamiento",
        fecha_cita=F.col("fecha_cita").cast("date"),
        estado_cita="estado",
    )


def _build_entries(
    tables: Tables,
    source: str,
    record_type: str,
    id_column: str,
    event_date: Column,
    **columns: ColumnOrName
) -> DataFrame:
    """Build ledger entries for one record type, selecting only populated columns in schema (tie-break) order."""
    is_missing_id = blank_to_null(F.col(id_column).cast("string")).isNull()
    reason = F.when(is_missing_id, "no id").when(event_date.isNull(), "no date")
    columns |= {"tipo_registro": F.lit(record_type), "fecha_evento": event_date}
    populated_columns = [
        name
        for name in (*FACT_LEDGER.precedence, *FACT_LEDGER.schema.names)
        if name in columns
    ]
    return select_with_quarantine(
        tables, source, reason, **{name: columns[name] for name in populated_columns}
    )


def _build_invoice_entries(tables: Tables) -> DataFrame:
    return _build_entries(
        tables,
        "legacy_invoices",
        "Factura",
        "id_factura",
        F.col("fecha_factura").cast("date"),
        lote="lote",
        id_paciente="id_paciente",
        id_tratamiento="id_tratamiento",
        id_profesional="profesional",
        id_factura_ref="id_factura",
        importe_facturado="importe",
        iva_facturado="importe_iva",
    )


def _build_payment_entries(tables: Tables) -> DataFrame:
    return _build_entries(
        tables,
        "legacy_payments",
        "Cobro",
        "id_cobro",
        F.col("fecha_cobro").cast("date"),
        lote="lote",
        id_paciente=pad_id("id_paciente", PATIENT_ID_WIDTH),
        id_tratamiento=pad_id("id_tratamiento", TREATMENT_ID_WIDTH),
        id_profesional="profesional",
        id_cobro_ref="id_cobro",
        importe_cobrado="total_cobro",
        pago_pendiente_actual="pago_pendiente",
        metodo_pago="metodo_de_pago",
    )


def _build_quote_entries(tables: Tables) -> DataFrame:
    return _build_entries(
        tables,
        "quotations",
        "Presupuesto",
        "id_presupuesto",
        parse_day("fecha_inicio"),
        id_paciente="id_paciente",
        id_presupuesto_ref="id_presupuesto",
        monto_presupuestado=parse_money(
            "cobro_total", MoneyFormat.EUROPEAN, LEDGER_MONEY
        ),
        estado_presupuesto="estado",
        es_enviado="enviado",
    )


DIM_PATIENT = MergeTableSpec(
    "dim_paciente",
    build_schema(id_paciente=TEXT, nif=TEXT, localidad=TEXT, cp=TEXT, pais=TEXT),
    key=("id_paciente",),
    inputs=("legacy_invoices", "quotations"),
    candidates=(_extract_patients,),
)

DIM_TREATMENT = MergeTableSpec(
    "dim_tratamiento",
    build_schema(id_tratamiento=TEXT, nombre_tratamiento=TEXT),
    key=("id_tratamiento",),
    inputs=("legacy_treatments", "legacy_invoices"),
    candidates=(_extract_treatments,),
    precedence=("lote", "feed"),
)

DIM_PROFESSIONAL = MergeTableSpec(
    "dim_profesional",
    build_schema(nombre_profesional=TEXT, lote=INT),
    key=("nombre_profesional",),
    inputs=("legacy_treatments", "legacy_invoices", "legacy_payments"),
    candidates=(_extract_professionals,),
)

DIM_DATE = MergeTableSpec(
    "dim_tiempo",
    build_schema(
        fecha=DATE,
        dia=INT,
        semana=INT,
        mes=INT,
        anio=INT,
        trimestre=INT,
        cuatrimestre=INT,
        dia_semana_texto=TEXT,
        mes_texto=TEXT,
    ),
    key=("fecha",),
    inputs=("legacy_treatments", "legacy_invoices", "legacy_payments", "quotations"),
    candidates=(_extract_observed_dates,),
    precedence=(),
)

DIM_APPOINTMENT = MergeTableSpec(
    "dim_citas",
    build_schema(
        id_cita=TEXT,
        id_paciente=TEXT,
        id_profesional=TEXT,
        id_tratamiento=TEXT,
        fecha_cita=DATE,
        estado_cita=TEXT,
    ),
    key=("id_cita",),
    inputs=("legacy_appointments",),
    candidates=(_extract_appointments,),
    quarantines=True,
)

FACT_LEDGER = MergeTableSpec(
    "fact_ledger",
    build_schema(
        id_hecho=BIGINT,
        fecha_evento=DATE,
        id_paciente=TEXT,
        id_tratamiento=TEXT,
        id_profesional=TEXT,
        id_factura_ref=TEXT,
        importe_facturado=LEDGER_MONEY,
        iva_facturado=LEDGER_MONEY,
        id_cobro_ref=BIGINT,
        importe_cobrado=LEDGER_MONEY,
        pago_pendiente_actual=LEDGER_MONEY,
        metodo_pago=TEXT,
        id_presupuesto_ref=TEXT,
        monto_presupuestado=LEDGER_MONEY,
        estado_presupuesto=TEXT,
        es_enviado=TEXT,
        tipo_registro=TEXT,
    ),
    key=("tipo_registro", "id_factura_ref", "id_cobro_ref", "id_presupuesto_ref"),
    inputs=("legacy_invoices", "legacy_payments", "quotations"),
    candidates=(_build_invoice_entries, _build_payment_entries, _build_quote_entries),
    quarantines=True,
    serial="id_hecho",
    defaults={
        "importe_facturado": 0,
        "iva_facturado": 0,
        "importe_cobrado": 0,
        "pago_pendiente_actual": 0,
        "monto_presupuestado": 0,
    },
)

STAR_TABLES = (
    DIM_PATIENT,
    DIM_TREATMENT,
    DIM_PROFESSIONAL,
    DIM_DATE,
    DIM_APPOINTMENT,
    FACT_LEDGER,
)

# Maps each foreign key column of the appointment and ledger tables to the dimension it references.
FOREIGN_KEYS = {
    "id_paciente": DIM_PATIENT,
    "id_tratamiento": DIM_TREATMENT,
    "id_profesional": DIM_PROFESSIONAL,
    "fecha_evento": DIM_DATE,
}
