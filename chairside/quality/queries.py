"""Entry points that each run one audit against a directory of input tables.

An audit returns its violations. With `strict`, any violation raises `ConstraintViolation` to fail the build.
"""

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.numbers import MoneyFormat
from chairside.quality import audits
from chairside.quality.constraints import require_no_violations
from chairside.session import scratch_folder
from chairside.sources.tables import replace_table
from chairside.warehouse.model import LiveTables


def _report_violations(
    violations: DataFrame, constraint: str, strict: bool
) -> DataFrame:
    if strict:
        require_no_violations(violations, constraint)
    return violations


def check_primary_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find blank or duplicate natural keys before downstream jobs rely on them."""
    return _report_violations(
        audits.check_primary_keys(LiveTables(spark, data_dir)), "Primary keys", strict
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the patients, professionals, treatments and dates on invoices and payments that have no parent row."""
    return _report_violations(
        audits.check_foreign_keys(LiveTables(spark, data_dir)), "Foreign keys", strict
    )


def check_required_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return a violation for each null in a column that the ledger model requires."""
    return _report_violations(
        audits.check_required_values(LiveTables(spark, data_dir)),
        "Required values",
        strict,
    )


def check_allowed_statuses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return treatments and quotations whose status is not an allowed value."""
    return _report_violations(
        audits.check_allowed_statuses(LiveTables(spark, data_dir)),
        "Allowed statuses",
        strict,
    )


def check_types_and_lengths(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Write and return the silver values that are too long or are invalid dates or numbers."""
    violations = audits.check_types_and_lengths(
        LiveTables(spark, data_dir), MoneyFormat.EUROPEAN
    )
    saved_violations = replace_table(
        violations, output or scratch_folder(spark, "type-findings")
    )
    return _report_violations(saved_violations, "Types and lengths", strict)
