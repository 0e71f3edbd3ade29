"""The latest version of each invoice, partitioned by month so that corrections rewrite only affected partitions."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.dates import month_start
from chairside.functions.numbers import count_sum, money_sum_or_zero
from chairside.layouts import INT, LEDGER_MONEY, TEXT, TIMESTAMP, build_schema
from chairside.operators.aggregates import union_all
from chairside.operators.joins import prefilter_by_incoming_keys
from chairside.operators.reuse import materialize
from chairside.sources import filesystem
from chairside.sources.tables import read_folders
from chairside.sources.versions import VersionStore

SCHEMA = build_schema(
    id_factura=TEXT, lote=INT, fecha_factura=TIMESTAMP, importe=LEDGER_MONEY
)

# Versions of an invoice are compared on these columns, in order; the greatest is the latest.
RECENCY_COLUMNS = ("lote", "fecha_factura", "importe")

# Manifest of the partitions that a version replaces. A month with no invoices left is listed but has no folder.
MONTHS_FILE = "_months.json"


class MonthlyInvoices:
    """A month-partitioned table with one row per invoice id. Upserts are atomic across all affected partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def month_folders(self) -> dict[str, str]:
        """Return the current folder of each non-empty partition, keyed by month start date."""
        folders = {}
        for version in self.versions.live():
            for month in json.loads(
                filesystem.read_text(self.spark, f"{version}/{MONTHS_FILE}")
            ):
                folders[month] = f"{version}/month_start={month}"
        return {
            month: folder
            for month, folder in folders.items()
            if filesystem.exists(self.spark, folder)
        }

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Read a snapshot of the invoices, optionally limited to `months`. Later upserts do not affect it."""
        folders = [
            folder
            for month, folder in self.month_folders().items()
            if months is None or month in months
        ]
        return read_folders(self.spark, SCHEMA, folders)

    def upsert(self, updates_df: DataFrame) -> list[str]:
        """Upsert invoices by id, including those that move to another month, and return the months rewritten.

        Rows with a null id or date are ignored, as are versions that are not newer than the stored one.
        """
        changes_df = materialize(self._changes(updates_df))
        month_col = F.explode(
            F.array(
                month_start("sent.fecha_factura"), month_start("stored.fecha_factura")
            )
        )
        months_df = changes_df.select(month_col.alias("month")).agg(
            F.collect_set(F.col("month").cast("string"))
        )
        affected_months = sorted(months_df.first()[0])
        if affected_months:
            unchanged_df = self.read(affected_months).join(
                changes_df, "id_factura", "left_anti"
            )
            df = unchanged_df.unionByName(changes_df.select("id_factura", "sent.*"))
            output_df = df.withColumn("month_start", month_start("fecha_factura")).hint(
                "rebalance", "month_start"
            )
            with self.versions.write(full=False) as folder:
                output_df.write.partitionBy("month_start").parquet(folder)
                filesystem.create_file(
                    self.spark, f"{folder}/{MONTHS_FILE}", json.dumps(affected_months)
                )
        return affected_months

    def _changes(self, updates_df: DataFrame) -> DataFrame:
        """Return new and updated invoice ids with their incoming (`sent`) and existing (`stored`) versions."""
        version = F.struct(*RECENCY_COLUMNS)
        valid_df = updates_df.dropna(subset=["id_factura", "fecha_factura"])
        latest_df = valid_df.groupBy("id_factura").agg(F.max(version).alias("sent"))
        stored_df = prefilter_by_incoming_keys(self.read(), valid_df, ["id_factura"])
        joined_df = latest_df.join(
            stored_df.select("id_factura", version.alias("stored")),
            "id_factura",
            "left",
        )
        return joined_df.filter(F.isnull("stored") | (F.col("sent") > F.col("stored")))


def compare_monthly_revenue(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return monthly invoice counts and revenue for two snapshots of the table."""
    snapshots = {"before": before_df, "after": after_df}
    combined_df = union_all(
        invoices_df.select(
            month_start("fecha_factura").alias("month_start"),
            F.lit(1).alias(f"invoices_{label}"),
            F.col("importe").alias(f"revenue_{label}"),
        )
        for label, invoices_df in snapshots.items()
    )
    measures = [
        agg_fn(f"{measure}_{label}").alias(f"{measure}_{label}")
        for label in snapshots
        for measure, agg_fn in (("invoices", count_sum), ("revenue", money_sum_or_zero))
    ]
    return combined_df.groupBy("month_start").agg(*measures)
