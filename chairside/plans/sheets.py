"""Convert incoming workbooks to one CSV file per sheet and load them into typed silver tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from chairside.functions.text import folded, is_not_blank
from chairside.layouts import (
    APPOINTMENTS,
    LEGACY_INVOICES,
    LEGACY_PAYMENTS,
    LEGACY_TREATMENTS,
    TEXT,
    TableSpec,
)
from chairside.operators.aggregates import with_labels, union_all
from chairside.operators.reuse import materialize, select_without_pushdown
from chairside.quality.audits import REQUIRED_COLUMNS
from chairside.sources.csv_exports import parse_number
from chairside.sources.tables import read_folder, replace_tables
from chairside.sources.workbooks import convert_workbooks, read_converted_rows

# Sheets to load, mapped to their table specs. Sheets have no batch number (`lote`).
SHEET_LAYOUTS = {
    "facturas_silver": LEGACY_INVOICES,
    "cobros_silver": LEGACY_PAYMENTS,
    "tratamientos_silver": LEGACY_TREATMENTS,
    "citas_silver": APPOINTMENTS,
}

_LINEAGE_COLUMNS = ("file_id", "file_name", "sheet_no", "row_no")
_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *\z"


def load_workbooks(
    spark: SparkSession, landing_dir: str, output: str
) -> dict[str, DataFrame]:
    """Stage the workbooks in `landing_dir` as CSV in `<output>/csv`, then overwrite the tables at `<output>/silver`.

    Returns the four tables, `quarantine` (records with an unparseable value or a missing required value) and
    `problems` (corrupt or empty workbooks, and sheets that map to no table).
    """
    converted_dir = convert_workbooks(spark, landing_dir, f"{output}/csv")
    rows_df = read_converted_rows(spark, converted_dir).withColumn(
        "table_name", F.regexp_replace("table_name", "_+", "_")
    )
    rows_df = materialize(rows_df.withColumn("header", F.transform("header", folded)))
    data_rows_df = rows_df.filter(
        (F.col("row_no") > 1) & F.exists("cells", lambda cell: cell != "")
    )

    tables, quarantine_dfs = {}, []
    for name, spec in SHEET_LAYOUTS.items():
        records_df = _apply_layout(
            data_rows_df.filter(F.col("table_name") == name), spec
        )
        tables[name] = records_df.filter(F.isnull("reason")).drop("reason", "cells")
        rejected_df = records_df.filter(F.isnotnull("reason")).select(
            *_LINEAGE_COLUMNS, "reason", "cells"
        )
        quarantine_dfs.append(with_labels(rejected_df, table_name=name))

    unmapped_sheets_df = rows_df.filter(
        (F.col("row_no") == 1) & ~F.col("table_name").isin(*SHEET_LAYOUTS)
    )
    sheet_problems_df = unmapped_sheets_df.select(
        "file_name",
        F.format_string("sheet %s is not loaded", "table_name").alias("problem"),
    )
    problems_df = read_folder(spark, f"{converted_dir}/problems").union(
        sheet_problems_df
    )
    return replace_tables(
        spark,
        tables | {"quarantine": union_all(quarantine_dfs), "problems": problems_df},
        f"{output}/silver",
    )


def listing(tables: dict[str, DataFrame]) -> DataFrame:
    """Return every record loaded by `load_workbooks` as a pipe-delimited string."""

    def serialize_records(name: str) -> DataFrame:
        values = F.array(
            *[
                F.col(column).cast("string")
                for column in tables[name].drop(*_LINEAGE_COLUMNS).columns
            ]
        )
        return with_labels(
            tables[name].select(
                "file_id", F.array_join(values, "|", "").alias("record")
            ),
            table_name=name,
        )

    return union_all(map(serialize_records, SHEET_LAYOUTS)).select(
        "file_id", "table_name", "record"
    )


def _apply_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Map cells to the spec's typed columns by header name and add a rejection `reason`, null for valid records."""
    fields = [field for field in spec.schema if field.name != "lote"]
    raw_columns = [
        F.nullif(
            F.get("cells", F.array_position("header", field.name).cast("int") - 1),
            F.lit(""),
        ).alias(field.name)
        for field in fields
    ]
    parsed_columns = {
        field.name: _parse_field(field) for field in fields if field.dataType != TEXT
    }
    parse_errors = [
        F.when(is_not_blank(name) & value.isNull(), f"{name} is unreadable")
        for name, value in parsed_columns.items()
    ]
    required_columns = [
        field.name
        for field in fields
        if field.name in REQUIRED_COLUMNS.get(spec.name, ())
    ]
    missing_value_errors = [
        F.when(parsed_columns.get(name, F.col(name)).isNull(), f"{name} is missing")
        for name in required_columns
    ]
    reason = F.coalesce(*parse_errors, *missing_value_errors, F.lit(None).cast(TEXT))
    return select_without_pushdown(
        df, *_LINEAGE_COLUMNS, "cells", *raw_columns
    ).withColumns({"reason": reason, **parsed_columns})


def _parse_field(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return F.when(
            F.col(field.name).rlike(_TIMESTAMP_PATTERN),
            F.col(field.name).try_cast(field.dataType),
        )
    return parse_number(field)
