"""Bronze to silver: remove names and national IDs from patient data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.layouts import PATIENTS, LayoutError
from chairside.operators.reuse import materialize
from chairside.session import run_concurrently
from chairside.sources.csv_exports import LINEAGE_SCHEMA, split_records
from chairside.sources.csv_pieces import read_exports
from chairside.sources.csv_tables import read_csv, write_csv
from chairside.sources.tables import store
from chairside.sources.versions import VersionStore

# PII columns in a raw patient export that directly identify a person.
IDENTIFIERS = ("Nombre", "Apellidos", "DNI")

RAW_EXPORT_PATTERN = "pacientes_bronze_*.csv"


class AnonymizationResult(NamedTuple):
    """Anonymized patient records, plus the lineage and reason for each rejected file or record."""

    patients: DataFrame
    refused: DataFrame


def anonymize(df: DataFrame, identifiers: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """Drop identifier columns. Unlike `drop`, raise if one is missing, since it may have been renamed."""
    normalized_names = {name: name.strip(" ").lower() for name in df.columns}
    pii_columns = {name.lower() for name in identifiers}
    if missing := pii_columns - set(normalized_names.values()):
        raise LayoutError(f"No column to remove for {', '.join(sorted(missing))}")
    return df.drop(
        *[name for name in df.columns if normalized_names[name] in pii_columns]
    )


def anonymize_patient_exports(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    identifiers: Sequence[str] = IDENTIFIERS,
) -> AnonymizationResult:
    """Anonymize the raw patient exports in `landing_dir` into silver CSV (`patients`) and write a `refused` report.

    Only the declared patient columns ever leave a task unencrypted, and rejected records are reported without their
    raw text. A file missing an identifier column is rejected entirely, since its schema cannot be trusted.
    """
    files_df = read_exports(spark, landing_dir, RAW_EXPORT_PATTERN)
    records_df = materialize(
        split_records(
            files_df,
            PATIENTS.schema.names,
            required=identifiers,
            keep_refused_text=False,
        )
    )
    patients_df = records_df.filter(F.isnull("reason")).select(
        "file_id", *PATIENTS.schema.names
    )
    rejected_df = (
        records_df.filter(F.isnotnull("reason"))
        .select(*LINEAGE_SCHEMA.names, "reason")
        .distinct()
    )
    with VersionStore(spark, output).write() as version_dir:
        _, stored_rejected_df = run_concurrently(
            spark,
            lambda: write_csv(patients_df, f"{version_dir}/patients"),
            lambda: store(rejected_df, f"{version_dir}/refused"),
        )
    return AnonymizationResult(
        read_csv(spark, f"{version_dir}/patients", patients_df.schema),
        stored_rejected_df,
    )
