"""Registry of the fourteen warehouse tables: their builders, dependencies and star schema keys."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.dates import parse_day
from chairside.functions.numbers import MoneyFormat
from chairside.layouts import BIGINT, DATE, TABLE_SPECS, MONEY, TEXT, build_schema
from chairside.operators.reuse import select_without_pushdown
from chairside.session import run_concurrently
from chairside.sources.tables import read_table
from chairside.warehouse import cleaning, dimensions, facts

Tables = Mapping[str, DataFrame]

GOLD_TABLES = (
    "citas_gold",
    "cobros_gold",
    "facturas_gold",
    "pacientes_gold",
    "presupuestos_gold",
    "profesionales_gold",
    "tratamientos_gold",
)

_SHARED_FACT_COLUMNS = {
    "id_fact": BIGINT,
    "id_paciente_sk": BIGINT,
    "id_profesional_sk": BIGINT,
    "id_tratamiento_fact_sk": BIGINT,
    "fecha": DATE,
    "ingreso": MONEY,
}

# Schema of each fact table.
FACTS = {
    "fact_facturacion": build_schema(
        **_SHARED_FACT_COLUMNS, importe_iva=MONEY, metodo_pago=TEXT
    ),
    "fact_cobros": build_schema(**_SHARED_FACT_COLUMNS, metodo_de_pago=TEXT),
}

# Primary key of each dimension table.
PRIMARY_KEYS = {
    "dim_paciente": "id_paciente_sk",
    "dim_profesional": "id_profesional_sk",
    "dim_tratamiento": "id_tratamiento_sk",
    "dim_tratamiento_fact": "id_tratamiento_fact_sk",
    "dim_fecha": "fecha",
}
DIMENSIONS = tuple(PRIMARY_KEYS)

# Both fact tables look up these dimensions. Foreign keys to them and to the date dimension use the primary key names.
LOOKUP_DIMENSIONS = ("dim_paciente", "dim_profesional", "dim_tratamiento_fact")
REFERENCED_DIMENSIONS = (*LOOKUP_DIMENSIONS, "dim_fecha")

# A table depends only on silver tables and on earlier layers.
LAYERS = (GOLD_TABLES, DIMENSIONS, tuple(FACTS))


def get_table_builders(
    money_format: MoneyFormat,
) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return a builder for each warehouse table. Silver inputs must be full, untransformed Parquet reads."""
    return {
        "citas_gold": lambda t: cleaning.clean_appointments(
            t["appointments"], stored=True
        ),
        "cobros_gold": lambda t: cleaning.clean_payments(t["payments"]),
        "facturas_gold": lambda t: cleaning.clean_invoices(t["invoices"]),
        "pacientes_gold": lambda t: cleaning.clean_patients(t["patients"]),
        "presupuestos_gold": lambda t: cleaning.clean_quotes(
            t["quotations"], money_format
        ),
        "profesionales_gold": lambda t: cleaning.clean_professionals(
            t["professionals"]
        ),
        "tratamientos_gold": lambda t: cleaning.clean_treatments(t["treatments"]),
        "dim_paciente": lambda t: dimensions.dim_patient(t["pacientes_gold"]),
        "dim_profesional": lambda t: dimensions.dim_professional(
            t["profesionales_gold"]
        ),
        "dim_tratamiento": lambda t: dimensions.dim_treatment(t["tratamientos_gold"]),
        "dim_tratamiento_fact": lambda t: dimensions.dim_treatment_label(
            t["facturas_gold"]
        ),
        "dim_fecha": _build_dim_date_for_facts,
        "fact_facturacion": lambda t: facts.fact_invoices(
            t["facturas_gold"], *_get_lookup_dimensions(t), stored=True
        ),
        "fact_cobros": lambda t: facts.fact_payments(
            t["cobros_gold"], *_get_lookup_dimensions(t)
        ),
    }


def get_refresh_builders(
    money_format: MoneyFormat,
) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return builders for a refresh, which writes each layer before the next, so nothing is parsed or written twice."""
    return get_table_builders(money_format) | {
        "cobros_gold": lambda t: facts.sort_collections_first(
            cleaning.clean_payments(t["payments"])
        ),
        "dim_fecha": _build_dim_date_from_gold,
        "fact_cobros": lambda t: facts.fact_payments(
            t["cobros_gold"], *_get_lookup_dimensions(t), stored=True
        ),
    }


def _get_lookup_dimensions(tables: Tables) -> list[DataFrame]:
    return [tables[name] for name in LOOKUP_DIMENSIONS]


def _build_dim_date_for_facts(tables: Tables) -> DataFrame:
    invoice_dates_df = tables["invoices"].select("fecha_factura")
    collected_df = facts.collected(
        select_without_pushdown(
            tables["payments"],
            "fecha_cobro",
            cleaning.paid_amount().alias("total_cobro"),
        )
    )
    raw_dates_df = (
        invoice_dates_df.union(collected_df.select("fecha_cobro"))
        .toDF("day")
        .distinct()
    )
    return dimensions.dim_date(
        invoice_dates_df.sparkSession, raw_dates_df.select(parse_day("day"))
    )


def _build_dim_date_from_gold(tables: Tables) -> DataFrame:
    invoice_dates_df = tables["facturas_gold"].select("fecha_factura")
    payment_dates_df = facts.collected(tables["cobros_gold"]).select("fecha_cobro")
    return dimensions.dim_date(
        invoice_dates_df.sparkSession, invoice_dates_df, payment_dates_df
    )


class LiveTables(dict[str, DataFrame]):
    """A mapping of input and warehouse tables by name, built on first access from a directory of input tables.

    Use it to query the latest data without publishing the warehouse first.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        money_format: MoneyFormat = MoneyFormat.EUROPEAN,
    ):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir
        self._definitions = get_table_builders(money_format)

    def __missing__(self, name: str) -> DataFrame:
        if name in TABLE_SPECS:
            self[name] = read_table(self.spark, self.data_dir, TABLE_SPECS[name])
        else:
            self[name] = self._definitions[name](self)
        return self[name]

    def with_lookups(self) -> "LiveTables":
        """Build the fact tables' lookup dimensions concurrently. The patient dimension gets only its key columns."""
        self["dim_paciente"], *_ = run_concurrently(
            self.spark,
            lambda: dimensions.patient_keys(self["pacientes_gold"]),
            lambda: self["dim_profesional"],
            lambda: self["dim_tratamiento_fact"],
        )
        return self
