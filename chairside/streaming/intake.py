"""Streaming ingestion jobs that store each CSV export and each invoice id exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chairside.layouts import LEGACY_INVOICES
from chairside.operators.aggregates import min_row
from chairside.plans.silver import SilverStore
from chairside.quality.audits import REQUIRED_COLUMNS
from chairside.quality.constraints import any_null
from chairside.session import run_concurrently
from chairside.sources.csv_pieces import watch_exports, with_file_chunks
from chairside.sources.tables import StoredTable
from chairside.streaming.base import ROCKSDB_STATE_STORE_CONFIG, StreamJob

# When a batch contains duplicates of an invoice, keep the first row in ascending order of these columns.
INVOICE_DEDUP_ORDER = ("lote", "fecha_factura", "id_paciente", "importe")


class ExportLoader(StreamJob):
    """Appends CSV exports to the silver tables as they arrive."""

    @property
    def silver(self) -> SilverStore:
        """The silver tables and quarantined records loaded so far."""
        return SilverStore(self.spark, f"{self.path}/silver")

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start watching `landing_dir` for new exports."""
        return self._run(
            watch_exports(self.spark, landing_dir, "*_silver_*.csv"),
            "append",
            self._load,
        )

    def result(self) -> DataFrame:
        """Return the loaded and quarantined record counts for each file."""
        return self.silver.file_summary().drop("file_name")

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        files_df.persist()
        try:
            self.silver.append(with_file_chunks(files_df), load=f"batch-{batch_id}")
        finally:
            files_df.unpersist()


class InvoiceIngestionJob(StreamJob):
    """Deduplicates invoices by id, keeping the first valid record no matter how late a duplicate arrives.

    Seen ids are kept as keyed state on executor disks, so a batch never scans or lists the stored data.
    """

    @property
    def invoices(self) -> StoredTable:
        """The accepted invoices, with all their columns."""
        return StoredTable(self.spark, f"{self.path}/invoices", LEGACY_INVOICES.schema)

    @property
    def quarantine(self) -> StoredTable:
        """The rows rejected for a missing id, date or patient. Their ids are not marked as seen."""
        return StoredTable(
            self.spark, f"{self.path}/quarantine", LEGACY_INVOICES.schema
        )

    def start(self, deliveries: DataFrame) -> StreamingQuery:
        """Consume a stream of legacy-schema invoices. Deliveries must arrive complete and in order."""
        df = LEGACY_INVOICES.check(deliveries)
        sort_columns = [
            *INVOICE_DEDUP_ORDER,
            *[name for name in df.columns if name not in INVOICE_DEDUP_ORDER],
        ]
        # In a stream this is the batch timestamp, which is stable on replay. An id is new if seen in only one batch.
        valid_df = df.filter(~_has_missing_required_values()).withColumn(
            "batch", F.current_timestamp()
        )
        deduplicated_df = valid_df.groupBy("id_factura").agg(
            min_row(sort_columns).alias("first"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        new_df = deduplicated_df.filter("is_new").select(
            *[f"first.{name}" for name in df.columns]
        )
        return self._run(
            new_df.unionByName(df.filter(_has_missing_required_values())),
            "update",
            self._take_in,
            ROCKSDB_STATE_STORE_CONFIG,
        )

    def result(self) -> DataFrame:
        """Return the id, date, patient, amount and delivery of each accepted invoice."""
        return self.invoices.read().select(
            "id_factura", "fecha_factura", "id_paciente", "importe", "lote"
        )

    def compact(self) -> None:
        """Compact the stored batches into a few large files. Call periodically; safe while the stream is running."""
        run_concurrently(self.spark, self.invoices.compact, self.quarantine.compact)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation: a replayed batch may have nothing left to write, but must still update the state store.
            batch_df.count()
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append_batch(
                    batch_df.filter(_has_missing_required_values()), batch_id
                ),
                lambda: self.invoices.append_batch(
                    batch_df.filter(~_has_missing_required_values()), batch_id
                ),
            )
        finally:
            batch_df.unpersist()


def _has_missing_required_values() -> Column:
    return any_null(REQUIRED_COLUMNS[LEGACY_INVOICES.name])
