"""Build each table of the incremental model independently from a directory of source tables.

Dimensions are built at `output` in two loads: the first year's batches, then the remaining batches and the quotes.
"""

from pyspark.sql import DataFrame, SparkSession

from chairside.layouts import LEGACY_INVOICES
from chairside.ledger import model
from chairside.ledger.monthly import MonthlyInvoices, compare_monthly_revenue
from chairside.ledger.store import LedgerStar, Load
from chairside.session import scratch_folder
from chairside.sources.tables import read_table
from chairside.warehouse.model import LiveTables

# Each batch covers two months, so the initial load covers the first year.
INITIAL_LOAD = Load(until=6)
INCREMENTAL_LOAD = Load(after=6, quotes=True)


def _merged(
    spec: model.MergeTableSpec, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    star = LedgerStar(spark, output or scratch_folder(spark, "ledger"))
    tables = LiveTables(spark, data_dir)
    for batch_range in (INITIAL_LOAD, INCREMENTAL_LOAD):
        star.merge(spec, tables, batch_range)
    return star.table(spec).read()


def merge_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the patient dimension from first-seen invoice details, falling back to the id on a quote."""
    return _merged(model.DIM_PATIENT, spark, data_dir, output)


def merge_treatments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the treatment dimension with each code's first-seen name. Ties prefer the treatments feed to invoices."""
    return _merged(model.DIM_TREATMENT, spark, data_dir, output)


def merge_professionals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the professional dimension from treatments, invoices and payments, recording each first-seen batch."""
    return _merged(model.DIM_PROFESSIONAL, spark, data_dir, output)


def merge_observed_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension from only the dates that have a treatment, invoice, payment or quote."""
    return _merged(model.DIM_DATE, spark, data_dir, output)


def merge_appointments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the appointment dimension, keeping the earliest version of each appointment."""
    return _merged(model.DIM_APPOINTMENT, spark, data_dir, output)


def fact_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the fact table of deduplicated invoices, payments and quotes in a single load."""
    star = LedgerStar(spark, output or scratch_folder(spark, "ledger"))
    star.merge(model.FACT_LEDGER, LiveTables(spark, data_dir), Load(quotes=True))
    return star.table(model.FACT_LEDGER).read()


def refresh_late_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored_until: int = 11,
) -> DataFrame:
    """Compare monthly revenue before and after upserting the batches that follow `stored_until`."""
    source_df = read_table(spark, data_dir, LEGACY_INVOICES)
    invoices = MonthlyInvoices(
        spark, output or scratch_folder(spark, "monthly-invoices")
    )
    invoices.upsert(Load(until=stored_until).rows_of(source_df))
    before_df = invoices.read()
    invoices.upsert(Load(after=stored_until).rows_of(source_df))
    return compare_monthly_revenue(before_df, invoices.read())
