"""Export jobs for silver tables."""

from pyspark.sql import DataFrame, SparkSession

from chairside.layouts import APPOINTMENTS
from chairside.session import scratch_folder
from chairside.sources.csv_tables import export_csv, read_csv
from chairside.sources.tables import read_table


def export_appointments_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export appointments to CSV, including free-text columns, and read the exported files back."""
    folder = export_csv(
        read_table(spark, data_dir, APPOINTMENTS),
        output or scratch_folder(spark, "agenda-csv"),
    )
    return read_csv(spark, folder, APPOINTMENTS.schema)
