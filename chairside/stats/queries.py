"""Standalone queries for billed revenue statistics, computed from a directory of silver tables."""

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.clinic import extract_treatment_name
from chairside.layouts import INVOICES
from chairside.operators.aggregates import union_all
from chairside.session import run_concurrently, scratch_folder
from chairside.sources.tables import read_table
from chairside.stats import age_study
from chairside.stats.distribution import Distribution, approx_density, approx_quartiles
from chairside.stats.profile import profile_columns
from chairside.warehouse.model import LiveTables
from chairside.warehouse.queries import fact_invoices


def _read_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICES).withColumnRenamed("importe", "ingreso")


def profile_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and non-null count of each column in the invoice fact table."""
    return profile_columns(fact_invoices(spark, data_dir))


def describe_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for invoice amounts before and after VAT."""
    distributions = Distribution.of_each(
        _read_invoice_amounts(spark, data_dir), "ingreso", "importe_iva"
    )
    return union_all(
        run_concurrently(spark, *[dist.describe for dist in distributions])
    )


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin density histogram of invoice amounts."""
    return Distribution(_read_invoice_amounts(spark, data_dir), "ingreso").histogram()


def revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gaussian kernel density estimate of invoice amounts, evaluated at 500 points."""
    return Distribution(_read_invoice_amounts(spark, data_dir), "ingreso").density()


def approx_revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `revenue_density` to within 1% of its peak, at a cost independent of the amounts' cardinality."""
    return approx_density(_read_invoice_amounts(spark, data_dir), "ingreso")


def approx_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and approximate quartiles of invoice amounts for each treatment."""
    labelled_df = _read_invoice_amounts(spark, data_dir).dropna(subset="tratamiento")
    with_treatment_df = labelled_df.withColumn(
        "treatment", extract_treatment_name("tratamiento")
    )
    return approx_quartiles(with_treatment_df, "ingreso", by="treatment")


def predict_revenue_from_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split invoice rows 80/20 into training and test sets, and predict revenue from age for the test set."""
    tables = LiveTables(spark, data_dir)
    return age_study.predict_revenue_from_age(
        tables["facturas_gold"], tables["pacientes_gold"]
    )


def revenue_vs_age(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full age study and return its regression coefficients and test set metrics."""
    tables = LiveTables(spark, data_dir)
    output = output or scratch_folder(spark, "age-study")
    return age_study.run_age_study(
        tables["facturas_gold"], tables["pacientes_gold"], output
    )["evaluation"]
