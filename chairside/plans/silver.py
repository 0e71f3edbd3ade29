"""Load CSV exports from the landing directory into the seven silver tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.functions.numbers import MoneyFormat
from chairside.layouts import (
    QUOTATIONS,
    SILVER_TABLE_SPECS,
    TEXT,
    TableSpec,
    build_schema,
)
from chairside.operators.aggregates import with_labels, union_all
from chairside.session import run_concurrently
from chairside.sources import filesystem
from chairside.sources.csv_exports import LINEAGE_SCHEMA, read_export_records
from chairside.sources.csv_pieces import read_exports
from chairside.sources.tables import read_folders, replace_table
from chairside.sources.versions import VersionStore
from chairside.warehouse.cleaning import clean_quotes

QUARANTINE_SCHEMA = StructType([*LINEAGE_SCHEMA, *build_schema(reason=TEXT, text=TEXT)])


def export_prefix(spec: TableSpec) -> str:
    """Return the file name prefix of a table's CSV exports."""
    return f"{spec.export_name}_silver_"


class SilverStore:
    """Silver tables and their quarantined records under one directory. Loads are atomic across all tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Sequence[TableSpec] = SILVER_TABLE_SPECS,
    ) -> None:
        self.spark = spark
        self.layouts = layouts
        self.versions = VersionStore(spark, path)

    def replace_from(self, landing_dir: str) -> None:
        """Overwrite the tables with the exports currently in `landing_dir`."""
        with self.versions.write() as version_dir:
            self._write(
                version_dir,
                lambda spec: read_exports(
                    self.spark, landing_dir, f"{export_prefix(spec)}*.csv"
                ),
            )

    def append(self, files_df: DataFrame, load: str) -> None:
        """Append the records from the given files. No-op if a load with this name is already committed."""
        if not self.versions.has_load(load):
            with self.versions.write(full=False, load=load) as version_dir:
                self._write(
                    version_dir,
                    lambda spec: files_df.filter(
                        F.col("file_name").startswith(export_prefix(spec))
                    ),
                )

    def records(self, spec: TableSpec) -> DataFrame:
        """Return one silver table with its lineage columns (source file and position)."""
        return self._read(spec, "loaded", StructType([*LINEAGE_SCHEMA, *spec.schema]))

    def tables(self) -> dict[str, DataFrame]:
        """Return the silver tables by name, with their declared columns only."""
        return {
            spec.name: self._read(spec, "loaded", spec.schema) for spec in self.layouts
        }

    def quarantine(self) -> DataFrame:
        """Return every rejected record with its `table_name`, lineage, `reason` and `text`."""
        return self._stack(
            lambda spec: self._read(spec, "quarantined", QUARANTINE_SCHEMA)
        )

    def listing(self) -> DataFrame:
        """Return every loaded record across all tables as a pipe-delimited string."""

        def serialize_records(spec: TableSpec) -> DataFrame:
            values = F.array(
                *[F.col(name).cast("string") for name in spec.schema.names]
            )
            return self.records(spec).select(
                "file_id", F.array_join(values, "|", "").alias("record")
            )

        return self._stack(serialize_records).select("file_id", "table_name", "record")

    def file_summary(self) -> DataFrame:
        """Return the loaded and quarantined row counts for each file with at least one record."""
        loaded_df = self._stack(lambda spec: self._read(spec, "loaded", LINEAGE_SCHEMA))
        return (
            union_all([loaded_df, self.quarantine()])
            .groupBy("file_id", "file_name", "table_name")
            .agg(
                F.count_if(F.isnull("reason")).alias("loaded_rows"),
                F.count("reason").alias("quarantined_rows"),
            )
        )

    def _write(self, folder: str, get_files: Callable[[TableSpec], DataFrame]) -> None:
        def write_table(spec: TableSpec) -> None:
            # Partition by outcome to write valid and rejected records in a single pass over the files.
            outcome = F.when(F.isnull("reason"), "loaded").otherwise("quarantined")
            records_df = read_export_records(get_files(spec), spec).withColumn(
                "outcome", outcome
            )
            records_df.hint("rebalance").write.partitionBy("outcome").parquet(
                f"{folder}/{spec.name}"
            )

        run_concurrently(
            self.spark, *[partial(write_table, spec) for spec in self.layouts]
        )

    def _read(self, spec: TableSpec, outcome: str, schema: StructType) -> DataFrame:
        partition_dirs = [
            f"{version_dir}/{spec.name}/outcome={outcome}"
            for version_dir in self.versions.live()
        ]
        return read_folders(
            self.spark,
            schema,
            [path for path in partition_dirs if filesystem.exists(self.spark, path)],
        )

    def _stack(self, get_records: Callable[[TableSpec], DataFrame]) -> DataFrame:
        return union_all(
            with_labels(get_records(spec), table_name=spec.export_name)
            for spec in self.layouts
        )


def load_quote_files(
    spark: SparkSession, landing_dir: str, output: str, money_format: MoneyFormat
) -> DataFrame:
    """Load only the quote exports into `<output>/silver`, write the cleaned quotes to `<output>/gold` and return them."""
    silver_store = SilverStore(spark, f"{output}/silver", [QUOTATIONS])
    silver_store.replace_from(landing_dir)
    return replace_table(
        clean_quotes(silver_store.records(QUOTATIONS), money_format), f"{output}/gold"
    )
