"""End-to-end jobs. Each reads a directory of input tables and returns a summary of its published output."""

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.numbers import MoneyFormat
from chairside.kpis.totals import SilverTotals
from chairside.ledger.queries import INITIAL_LOAD, INCREMENTAL_LOAD
from chairside.operators.reuse import materialize
from chairside.plans import history, ledger, reporting, warehouse
from chairside.session import scratch_folder
from chairside.warehouse.model import LiveTables


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full warehouse refresh and return the control totals of its fourteen stored tables."""
    output = output or scratch_folder(spark, "warehouse")
    return warehouse.control_totals(
        warehouse.build_warehouse(spark, data_dir, output, MoneyFormat.EUROPEAN)
    )


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice star schema, publish the eleven KPI views over it and return each view's control totals."""
    tables = LiveTables(spark, data_dir).with_lookups()
    tables["fact_facturacion"] = materialize(tables["fact_facturacion"])
    reporting.publish_kpi_views(tables)
    return reporting.view_control_totals(spark)


def run_analysis_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the fourteen analyses from a single snapshot of the silver tables and return an overview of their rows."""
    totals = SilverTotals(LiveTables(spark, data_dir))
    return reporting.run_analysis_report(
        spark, totals, output or scratch_folder(spark, "report")
    )


def build_ledger_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the initial (first year) and incremental ledger loads, and return row and orphan counts per table."""
    return ledger.load_ledger_star(
        spark,
        data_dir,
        output or scratch_folder(spark, "ledger"),
        INITIAL_LOAD,
        INCREMENTAL_LOAD,
    )


def consolidate_branch_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one history of current and legacy records, and return chain-wide activity by month and treatment."""
    tables = history.consolidate(
        spark, data_dir, output or scratch_folder(spark, "history")
    )
    return history.activity_by_month_and_treatment(tables["history"])
