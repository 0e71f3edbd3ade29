"""Data quality audits for the clinics' input tables. Each audit takes the input tables keyed by name.

To fail a build on an audit's violations, pass them to `constraints.require_no_violations`.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import patient_key, staff_key
from chairside.functions.dates import parse_agenda_day, parse_day
from chairside.functions.numbers import MoneyFormat, parse_money, parse_whole
from chairside.functions.text import blank_to_null, folded
from chairside.layouts import INT, SILVER_TABLE_SPECS, TEXT, TableSpec
from chairside.operators.aggregates import with_labels, union_all
from chairside.quality import constraints
from chairside.warehouse.dimensions import dim_date
from chairside.warehouse.model import Tables

# Each table's natural key column, and the function that normalizes it for comparison.
NATURAL_KEYS = {
    "patients": ("id_paciente", patient_key),
    "professionals": ("nombre_profesional", lambda name: blank_to_null(folded(name))),
    "payments": ("id_cobro", F.col),
    "quotations": ("id_presupuesto", blank_to_null),
    "legacy_invoices": ("id_factura", blank_to_null),
    "legacy_appointments": ("id_cita", blank_to_null),
}

# The column that identifies a row in each table's reported violations.
ROW_IDS = {
    "legacy_treatments": "id_registro_interno",
    "legacy_invoices": "id_factura",
    "quotations": "id_presupuesto",
}

REQUIRED_COLUMNS = {
    "legacy_treatments": ("nombre_tratamiento", "fecha_inicio"),
    "legacy_invoices": ("id_factura", "fecha_factura", "id_paciente"),
    "quotations": ("id_presupuesto", "id_paciente"),
}

# Allowed statuses for treatments and quotations in the legacy schema.
TREATMENT_STATES = (
    "en curso",
    "finalizado",
    "nuevo",
    "previsto",
    "cancelado",
    "previo",
    "pendiente",
)
QUOTE_STATES = ("aceptado", "pendiente", "rechazado", "enviado")
ALLOWED_STATUSES = {
    "legacy_treatments": ("estado_tratamiento", TREATMENT_STATES),
    "quotations": ("estado", QUOTE_STATES),
}

# Maximum length of silver string columns, in characters: the default and per-column overrides.
DEFAULT_MAX_LENGTH = 50
MAX_LENGTHS = {
    "appointments": {"tratamiento": 200, "observaciones": 500},
    "patients": {
        "id_paciente": 10,
        "edad": 10,
        "calle": 100,
        "cp": 10,
        "movil": 20,
        "sexo": 20,
    },
    "professionals": {"nombre_profesional": 100},
}


def check_primary_keys(tables: Tables, only: Iterable[str] = NATURAL_KEYS) -> DataFrame:
    """Return natural keys that are blank or duplicated."""
    violations = []
    for name in only:
        column, normalize_key = NATURAL_KEYS[name]
        violations.append(
            with_labels(
                constraints.check_primary_key(tables[name], normalize_key(column)),
                table_name=name,
            )
        )
    return union_all(violations)


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return the patients, professionals, treatments and dates on invoices and payments that have no parent row."""
    transactions = union_all(
        with_labels(
            tables[name].select(
                "id_paciente",
                "profesional",
                "tratamiento",
                F.col(date_column).alias("fecha"),
            ),
            table_name=name,
        )
        for name, date_column in (
            ("invoices", "fecha_factura"),
            ("payments", "fecha_cobro"),
        )
    )
    patients = tables["patients"].select(patient_key("id_paciente"))
    staff = tables["professionals"].select(folded("nombre_profesional"))
    treatments = tables["invoices"].select("tratamiento")
    calendar = dim_date(transactions.sparkSession).select("fecha")

    find_orphans = partial(constraints.check_foreign_key, by=["table_name"])
    # Invoices define the known treatments, so only payments can reference an unknown one.
    payments = transactions.filter(F.col("table_name") == "payments")
    relations = {
        "patient": (
            find_orphans(
                transactions, "id_paciente", patients, patient_key("id_paciente")
            ),
            patient_key,
        ),
        "professional": (
            find_orphans(transactions, "profesional", staff, staff_key("profesional")),
            F.col,
        ),
        "treatment": (find_orphans(payments, "tratamiento", treatments), F.col),
        "date": (
            find_orphans(transactions, "fecha", calendar, parse_day("fecha")),
            parse_day,
        ),
    }
    violations = union_all(
        with_labels(
            orphans.withColumn("value", format_value("value").cast("string")),
            relation=relation,
        )
        for relation, (orphans, format_value) in relations.items()
    )
    return violations.groupBy("table_name", "relation", "value").agg(
        F.sum("row_count").alias("row_count")
    )


def check_required_values(tables: Tables) -> DataFrame:
    """Return a violation for each null in a column that the ledger model requires."""
    return union_all(
        with_labels(
            constraints.check_not_null(tables[name], required, ROW_IDS[name]),
            table_name=name,
        )
        for name, required in REQUIRED_COLUMNS.items()
    )


def check_allowed_statuses(tables: Tables) -> DataFrame:
    """Return treatments and quotations whose status is not an allowed value (case-insensitive)."""
    return union_all(
        with_labels(
            constraints.check_allowed_values(
                tables[name], column, allowed, ROW_IDS[name]
            ),
            table_name=name,
        )
        for name, (column, allowed) in ALLOWED_STATUSES.items()
    ).withColumnRenamed("value", "status")


def check_types_and_lengths(tables: Tables, quote_format: MoneyFormat) -> DataFrame:
    """Return silver string values that are too long, or that cannot be parsed and would become null in cleaning."""
    parse_quote_amount = partial(parse_money, money_format=quote_format)
    number_parsers = {
        "patients": {"edad": partial(parse_whole, data_type=INT)},
        "payments": {
            "total_cobro": partial(parse_money, money_format=MoneyFormat.PLAIN)
        },
        "quotations": {
            "id_presupuesto": parse_whole,
            "cobro_total": parse_quote_amount,
            "cobro_total_iva": parse_quote_amount,
        },
    }
    violations = []
    for spec in SILVER_TABLE_SPECS:
        parsers = {
            "date": _date_parsers(spec),
            "number": number_parsers.get(spec.name, {}),
        }
        table_violations = constraints.check_types(
            tables[spec.name], _max_lengths(spec), parsers
        )
        violations.append(with_labels(table_violations, table_name=spec.name))
    return union_all(violations)


def _max_lengths(spec: TableSpec) -> dict[str, int]:
    defaults = {
        field.name: DEFAULT_MAX_LENGTH
        for field in spec.schema
        if field.dataType == TEXT
    }
    return defaults | MAX_LENGTHS.get(spec.name, {})


def _date_parsers(spec: TableSpec) -> dict[str, constraints.Parser]:
    return {
        name: parse_agenda_day if name == "cita" else parse_day
        for name in spec.schema.names
        if name.startswith("fecha_") or name in ("vencimiento", "cita")
    }
