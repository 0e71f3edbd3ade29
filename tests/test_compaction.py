"""Tests that compacting appends into one version preserves all rows across failures, retries and concurrent writes."""

from datetime import datetime
from unittest import mock

import pytest

from chairside.layouts import BIGINT, LEGACY_INVOICES, build_schema
from chairside.sources.tables import StoredTable
from chairside.sources.versions import VersionStore
from chairside.streaming.intake import InvoiceIngestionJob
from tests.support import rows_of, stopping_before_commit
from tests.test_streaming import ParquetStreamSource


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), build_schema(id=BIGINT))
    for batch_id in range(2):
        table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    return table


def test_interrupted_or_repeated_compaction_and_batch_replay_preserve_rows(
    spark, table, tmp_path
):
    with stopping_before_commit(str(tmp_path)), pytest.raises(InterruptedError):
        table.compact()
    assert (rows_of(table.read()), len(table.versions.live())) == ([(0,), (1,)], 2)

    table.compact()
    [compacted_folder] = table.versions.live()
    table.compact()
    table.append_batch(spark.range(1, 2), 1)
    assert (rows_of(table.read()), table.versions.live()) == (
        [(0,), (1,)],
        [compacted_folder],
    )


def test_compaction_preserves_concurrent_append(spark, table):
    original_commit = VersionStore.commit

    def commit_with_concurrent_append(version_store, folder):
        if "compacted" in folder:
            table.append_batch(spark.range(2, 3), 2)
        original_commit(version_store, folder)

    with mock.patch.object(VersionStore, "commit", commit_with_concurrent_append):
        table.compact()
    assert (rows_of(table.read()), len(table.versions.live())) == (
        [(0,), (1,), (2,)],
        2,
    )


def test_compaction_preserves_load_names_and_delivery_ids(spark, table):
    table.append(spark.range(2, 3), load="march", deliveries=[7, None])
    table.compact()
    table.append(spark.range(2, 3), load="march")
    assert (rows_of(table.read()), table.deliveries()) == (
        [(0,), (1,), (2,)],
        {7, None},
    )


def test_invoice_ingestion_resumes_after_compaction(spark, tmp_path):
    source = ParquetStreamSource(
        spark, tmp_path, LEGACY_INVOICES, "id_factura fecha_factura id_paciente lote"
    )
    job = InvoiceIngestionJob(spark, f"{tmp_path}/job", available_now=True)
    for batch_id, invoice_ids in enumerate([["A", None], ["B"], ["A", "C"]], 1):
        source.deliver(
            *[
                (invoice_id, datetime(2026, 1, 15), "00002", batch_id)
                for invoice_id in invoice_ids
            ]
        )
        job.start(source.stream).awaitTermination()
        job.compact()
    assert rows_of(job.result().select("id_factura", "lote")) == [
        ("A", 1),
        ("B", 2),
        ("C", 3),
    ]
    assert (job.quarantine.read().count(), len(job.invoices.versions.live())) == (1, 1)
