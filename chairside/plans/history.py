"""Consolidate appointments, invoices and payments from the current and legacy layouts into one chain-wide history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside import layouts
from chairside.functions.clinic import (
    LABEL_SEPARATOR,
    patient_key,
    extract_treatment_name,
)
from chairside.functions.dates import month_start, parse_agenda_day, parse_day
from chairside.functions.numbers import money_sum_or_zero
from chairside.functions.text import ColumnOrName, as_column, folded
from chairside.ledger import model
from chairside.operators.aggregates import first_per_key, with_labels, union_all
from chairside.operators.joins import lookup_join
from chairside.operators.reuse import materialize
from chairside.sources.tables import read_checked_table, store
from chairside.sources.versions import VersionStore
from chairside.warehouse.cleaning import paid_amount
from chairside.warehouse.model import Tables

INPUTS = (
    layouts.APPOINTMENTS,
    layouts.INVOICES,
    layouts.PAYMENTS,
    layouts.LEGACY_APPOINTMENTS,
    layouts.LEGACY_INVOICES,
    layouts.LEGACY_PAYMENTS,
    layouts.LEGACY_TREATMENTS,
)


def consolidate(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Overwrite `history` and `left_out` (excluded row counts by input table and reason) at `output`.

    The history has the `layout`, `kind`, `day`, `patient_id`, `treatment` and `amount` of each appointment, invoice
    line and positive payment. Legacy sources resend rows, so deduplication keeps the earliest version of each
    appointment and the latest version of each invoice.
    """
    tables = {spec.name: read_checked_table(spark, data_dir, spec) for spec in INPUTS}
    rules = _rejection_rules()
    valid_tables = tables | {
        name: tables[name].filter(reason.isNull()) for name, reason in rules.items()
    }
    events_df = union_all(
        [
            with_labels(_current_events(valid_tables), layout="current"),
            with_labels(_legacy_events(valid_tables, tables), layout="legacy"),
        ]
    )
    with VersionStore(spark, output).write() as version_dir:
        history_df = store(events_df, f"{version_dir}/history")
        excluded_counts_df = store(
            _count_excluded_rows(tables, rules, history_df), f"{version_dir}/left_out"
        )
    return {"history": history_df, "left_out": excluded_counts_df}


def activity_by_month_and_treatment(history_df: DataFrame) -> DataFrame:
    """Aggregate appointments, billed and collected amounts, and distinct patients by month and treatment.

    Null months and treatments form their own groups.
    """
    kind, amount = F.col("kind"), F.col("amount")
    return history_df.groupBy(month_start("day").alias("month_start"), "treatment").agg(
        F.count_if(kind == "appointments").alias("appointments"),
        money_sum_or_zero(F.when(kind == "invoices", amount)).alias("billed"),
        money_sum_or_zero(F.when(kind == "payments", amount)).alias("collected"),
        F.count_distinct("patient_id").alias("patients"),
    )


def _rejection_rules() -> dict[str, Column]:
    """Map each input that can have invalid rows to a rejection reason expression, which is null for valid rows."""

    def check_payment_amount(amount: Column) -> Column:
        return F.when(amount.isNull(), "no amount").when(amount <= 0, "refund or zero")

    return {
        "payments": check_payment_amount(paid_amount()),
        "legacy_payments": check_payment_amount(F.col("total_cobro")),
        "legacy_appointments": F.when(F.isnull("id_cita"), "no id"),
        "legacy_invoices": F.when(F.isnull("id_factura"), "no id").when(
            F.isnull("fecha_factura"), "no date"
        ),
    }


def _to_events(
    df: DataFrame,
    kind: str,
    event_date: ColumnOrName,
    treatment: Column,
    *amounts: ColumnOrName,
) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        as_column(event_date).cast("date").alias("day"),
        patient_key("id_paciente").alias("patient_id"),
        folded(treatment).alias("treatment"),
        *[as_column(amount).cast(layouts.MONEY).alias("amount") for amount in amounts],
    )


def _current_events(valid_tables: Tables) -> DataFrame:
    treatment_name = extract_treatment_name("tratamiento")
    appointments_df = valid_tables["appointments"].withColumnRenamed(
        "paciente", "id_paciente"
    )
    return union_all(
        [
            _to_events(
                appointments_df,
                "appointments",
                parse_agenda_day("cita"),
                treatment_name,
            ),
            _to_events(
                valid_tables["invoices"],
                "invoices",
                parse_day("fecha_factura"),
                treatment_name,
                "importe",
            ),
            _to_events(
                valid_tables["payments"],
                "payments",
                parse_day("fecha_cobro"),
                treatment_name,
                paid_amount(),
            ),
        ]
    )


def _legacy_events(valid_tables: Tables, unfiltered_tables: Tables) -> DataFrame:
    def build_dimension(spec: model.MergeTableSpec, inputs: Tables) -> DataFrame:
        candidates_df = union_all(derive(inputs) for derive in spec.candidates)
        return first_per_key(candidates_df, spec.key, spec.precedence).select(
            *spec.schema.names
        )

    treatments_df = materialize(build_dimension(model.DIM_TREATMENT, unfiltered_tables))
    appointments_df = lookup_join(
        build_dimension(model.DIM_APPOINTMENT, valid_tables),
        treatments_df,
        ["id_tratamiento"],
    )
    descending_sort_keys = {
        "_delivery": -F.col("lote").cast("long"),
        "_moment": F.lit("1970-01-01").cast("timestamp_ntz") - F.col("fecha_factura"),
        "_amount": -F.col("importe"),
    }
    sort_columns = [
        *descending_sort_keys,
        "id_paciente",
        "nombre_tratamiento",
        "fecha_factura",
        "importe",
    ]
    invoice_versions_df = (
        valid_tables["legacy_invoices"]
        .withColumns(descending_sort_keys)
        .select("id_factura", *sort_columns)
    )
    latest_invoices_df = first_per_key(invoice_versions_df, ["id_factura"])

    treatment_name = F.split("nombre_tratamiento", LABEL_SEPARATOR, 2)[0]
    return union_all(
        [
            _to_events(appointments_df, "appointments", "fecha_cita", treatment_name),
            _to_events(
                latest_invoices_df,
                "invoices",
                "fecha_factura",
                treatment_name,
                "importe",
            ),
            _to_events(
                valid_tables["legacy_payments"],
                "payments",
                "fecha_cobro",
                treatment_name,
                "total_cobro",
            ),
        ]
    )


def _count_excluded_rows(
    tables: Tables, rules: dict[str, Column], history_df: DataFrame
) -> DataFrame:
    """Count excluded rows by table and reason. Valid rows missing from the history were dropped as duplicates."""
    duplicate_reason = F.lit("another sending counts")
    input_dfs = [
        tables[name].select(F.lit(name), F.coalesce(reason, duplicate_reason), F.lit(1))
        for name, reason in rules.items()
    ]
    source_table = F.concat_ws("_", F.nullif("layout", F.lit("current")), "kind")
    included_df = history_df.filter(source_table.isin(*rules)).select(
        source_table, duplicate_reason, F.lit(-1)
    )
    signed_counts_df = union_all(
        df.toDF("table_name", "reason", "rows") for df in [*input_dfs, included_df]
    )
    return (
        signed_counts_df.groupBy("table_name", "reason")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )
