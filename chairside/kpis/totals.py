"""Additive aggregates shared by the revenue KPIs.

A totals table has its grouping keys and three measures: `sales` (row count), `priced` (non-null amount count)
and `revenue`. Invoices and payments are always pre-aggregated by their raw key. Parsing, name matching and joins
then process one row per key, which avoids skew even if one patient or professional has a third of all rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import (
    patient_key,
    parse_patient_number,
    staff_key,
    extract_treatment_name,
)
from chairside.functions.dates import month_start, parse_day
from chairside.functions.numbers import money_sum, rounded_ratio
from chairside.functions.text import ColumnOrName, folded
from chairside.operators.reuse import evaluate_once_per_group, select_without_pushdown
from chairside.warehouse.cleaning import paid_amount
from chairside.warehouse.facts import collected
from chairside.warehouse.model import PRIMARY_KEYS, Tables

MEASURES = ("sales", "priced", "revenue")


def totals(
    df: DataFrame, amount: ColumnOrName, *keys: str, **derived_columns: Column
) -> DataFrame:
    """Aggregate `df` by `keys`. `derived_columns` are expressions over the keys, evaluated once per group."""
    return df.groupBy(*keys).agg(
        *[
            evaluate_once_per_group(expression).alias(name)
            for name, expression in derived_columns.items()
        ],
        F.count("*").alias("sales"),
        F.count(amount).alias("priced"),
        money_sum(amount).alias("revenue"),
    )


def roll_up(totals_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Re-aggregate totals to the coarser grain defined by `keys`."""
    return totals_df.groupBy(*keys).agg(
        F.sum("sales").alias("sales"),
        F.sum("priced").alias("priced"),
        money_sum("revenue").alias("revenue"),
    )


def average_ticket() -> Column:
    """Return the mean amount (`revenue` / `priced`) for a totals row, rounded to two decimal places."""
    return rounded_ratio("revenue", "priced")


def build_staff_lookup(professionals: DataFrame) -> DataFrame:
    """Map each `staff_key` in the silver professionals table to the `nombre_completo` that sorts first."""
    return professionals.groupBy(folded("nombre_profesional").alias("staff_key")).agg(
        F.trim(F.min("nombre_profesional")).alias("nombre_completo")
    )


class Totals(ABC):
    """Interface for invoice and payment totals. The star schema and silver implementations give the same totals."""

    def __init__(self, tables: Tables) -> None:
        self.tables = tables

    @abstractmethod
    def overall(self) -> DataFrame:
        """Aggregate all invoices into a single row."""

    @abstractmethod
    def by_day(self) -> DataFrame:
        """Aggregate invoices by `fecha`, excluding null dates. A date may appear in multiple rows."""

    @abstractmethod
    def by_patient(self) -> DataFrame:
        """Aggregate invoices by `nombre_paciente`, for registered patients only."""

    @abstractmethod
    def by_professional(self) -> DataFrame:
        """Aggregate invoices by `nombre_completo`, for professionals on the staff list only."""

    @abstractmethod
    def by_treatment(self) -> DataFrame:
        """Aggregate invoices with a treatment label by `tratamiento_limpio`, the name extracted from the label."""

    @abstractmethod
    def patient_months(self) -> DataFrame:
        """Return the billed (`month_start`, `patient`) pairs. `patient` is null for unknown patients."""

    @abstractmethod
    def collected_by_professional(self) -> DataFrame:
        """Aggregate positive payments by `nombre_completo`, for professionals on the staff list only."""

    @abstractmethod
    def collected_by_method(self) -> DataFrame:
        """Aggregate positive payments by `metodo_de_pago`."""


class StarTotals(Totals):
    """Totals computed from the warehouse fact and dimension tables."""

    def overall(self) -> DataFrame:
        return totals(self.tables["fact_facturacion"], "ingreso")

    def by_day(self) -> DataFrame:
        return totals(
            self.tables["fact_facturacion"].filter(F.isnotnull("fecha")),
            "ingreso",
            "fecha",
        )

    def by_patient(self) -> DataFrame:
        return self._joined("fact_facturacion", "dim_paciente").select(
            "nombre_paciente", *MEASURES
        )

    def by_professional(self) -> DataFrame:
        return roll_up(
            self._joined("fact_facturacion", "dim_profesional"), "nombre_completo"
        )

    def by_treatment(self) -> DataFrame:
        return roll_up(
            self._joined("fact_facturacion", "dim_tratamiento_fact"),
            "tratamiento_limpio",
        )

    def patient_months(self) -> DataFrame:
        pairs = self.tables["fact_facturacion"].select(
            month_start("fecha"), "id_paciente_sk"
        )
        return pairs.toDF("month_start", "patient").distinct()

    def collected_by_professional(self) -> DataFrame:
        return roll_up(
            self._joined("fact_cobros", "dim_profesional"), "nombre_completo"
        )

    def collected_by_method(self) -> DataFrame:
        return totals(self.tables["fact_cobros"], "ingreso", "metodo_de_pago")

    def _joined(self, fact_table: str, dim_table: str) -> DataFrame:
        join_key = PRIMARY_KEYS[dim_table]
        return totals(self.tables[fact_table], "ingreso", join_key).join(
            self.tables[dim_table], join_key
        )


class SilverTotals(Totals):
    """Totals computed directly from silver tables, without surrogate key generation or per-row key lookups."""

    def overall(self) -> DataFrame:
        return self._billed()

    def by_day(self) -> DataFrame:
        return self._billed("fecha_factura", fecha=parse_day("fecha_factura")).filter(
            F.isnotnull("fecha")
        )

    def by_patient(self) -> DataFrame:
        patient_totals = self._billed(
            "id_paciente", nombre_paciente=patient_key("id_paciente")
        )
        return patient_totals.join(
            self._on_record(), F.col("id_paciente") == F.col("patient"), "left_semi"
        )

    def by_professional(self) -> DataFrame:
        return self._by_staff(self.tables["invoices"], "importe")

    def by_treatment(self) -> DataFrame:
        label_totals = self._billed(
            "tratamiento", tratamiento_limpio=extract_treatment_name("tratamiento")
        )
        return roll_up(
            label_totals.filter(F.isnotnull("tratamiento")), "tratamiento_limpio"
        )

    def patient_months(self) -> DataFrame:
        month = month_start(parse_day("fecha_factura")).alias("month_start")
        pairs = select_without_pushdown(
            self.tables["invoices"], month, "id_paciente"
        ).distinct()
        return pairs.join(
            self._on_record(), F.col("id_paciente") == F.col("patient"), "left"
        )

    def collected_by_professional(self) -> DataFrame:
        return self._by_staff(self._collected("profesional"), "total_cobro")

    def collected_by_method(self) -> DataFrame:
        return totals(
            self._collected("metodo_de_pago"), "total_cobro", "metodo_de_pago"
        )

    def _billed(self, *keys: str, **derived_columns: Column) -> DataFrame:
        return totals(self.tables["invoices"], "importe", *keys, **derived_columns)

    def _collected(self, key: str) -> DataFrame:
        return collected(
            select_without_pushdown(
                self.tables["payments"], key, paid_amount().alias("total_cobro")
            )
        )

    def _on_record(self) -> DataFrame:
        return select_without_pushdown(
            self.tables["patients"],
            parse_patient_number("id_paciente").alias("patient"),
        ).distinct()

    def _by_staff(self, df: DataFrame, amount: str) -> DataFrame:
        raw_name_totals = totals(
            df, amount, "profesional", staff_key=staff_key("profesional")
        )
        return roll_up(
            raw_name_totals.join(
                build_staff_lookup(self.tables["professionals"]), "staff_key"
            ),
            "nombre_completo",
        )
