"""Streaming job tests covering late-arriving data, mid-batch failures and checkpoint recovery."""

import os
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from chairside.layouts import (
    APPOINTMENTS,
    INT,
    INVOICES,
    LEGACY_INVOICES,
    PAYMENTS,
    PROFESSIONALS,
    TEXT,
    build_schema,
)
from chairside.session import session_settings
from chairside.sources.csv_pieces import WHOLE_FILE_LIMIT
from chairside.sources.landing import watch_table
from chairside.streaming import intake, monitors
from chairside.streaming.base import ChangeLog
from tests.support import (
    create_df,
    rows_of,
    stopping_after_commit,
    stopping_before_commit,
)


class ParquetStreamSource:
    """A Parquet file stream source that accepts test rows as tuples matching the given columns."""

    def __init__(self, spark, folder, layout, columns):
        self.folder = folder / layout.name
        self.layout = layout
        self.columns = columns.split()
        self.folder.mkdir()
        self.stream = watch_table(spark, str(self.folder), layout)

    def deliver(self, *rows):
        records = [dict(zip(self.columns, row)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(self.layout.schema))
        pq.write_table(table, self.folder / f"{len(os.listdir(self.folder))}.parquet")


@pytest.fixture(params=[stopping_before_commit, stopping_after_commit])
def crash_then_resume(request, tmp_path):
    def run(start_query):
        with request.param(str(tmp_path)), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_monthly_revenue_counts_late_invoices_once(spark, tmp_path, crash_then_resume):
    source = ParquetStreamSource(
        spark, tmp_path, INVOICES, "fecha_factura profesional importe"
    )
    professionals_df = create_df(
        spark, PROFESSIONALS.schema, [("Ana Uno", None), ("ana uno", None)]
    )
    job = monitors.MonthlyRevenueMonitor(spark, f"{tmp_path}/job", available_now=True)

    source.deliver(
        ("1/1/2026", "Dra. Ana Uno", 10),
        ("1/12/2027", "Nadie", None),
        ("-", "Ana Uno", 99),
    )
    job.start(source.stream, professionals_df).awaitTermination()
    source.deliver(("31/1/2026", "ANA UNO", 5))
    crash_then_resume(lambda: job.start(source.stream, professionals_df))

    assert rows_of(job.result()) == [
        (date(2026, 1, 1), "Ana Uno", 2, 15),
        (date(2027, 12, 1), None, 1, None),
    ]


def test_appointment_is_counted_in_seven_sliding_windows(
    spark, tmp_path, crash_then_resume
):
    source = ParquetStreamSource(spark, tmp_path, APPOINTMENTS, "cita estado")
    job = monitors.AppointmentLossMonitor(spark, f"{tmp_path}/job", available_now=True)

    source.deliver(("2026-01-13", "attended"), ("2026-01-13", None), (None, "no_show"))
    job.start(source.stream).awaitTermination()
    source.deliver(("7/1/2026", " No_show"))
    crash_then_resume(lambda: job.start(source.stream))

    expected_metrics = [(1, 1, 100)] * 6 + [(3, 1, Decimal("33.33"))] + [(2, 0, 0)] * 6
    assert rows_of(job.result()) == [
        (date(2026, 1, day), *row) for day, row in enumerate(expected_metrics, 1)
    ]


def test_late_arriving_earlier_appointment_updates_patient_cohort_month(
    spark, tmp_path, crash_then_resume
):
    source = ParquetStreamSource(spark, tmp_path, APPOINTMENTS, "paciente cita")
    job = monitors.NewPatientMonitor(spark, f"{tmp_path}/job", available_now=True)

    source.deliver(("A", "2027-06-01"), (None, "2026-02-01"), ("B", "-"))
    job.start(source.stream).awaitTermination()
    assert rows_of(job.result()) == [(date(2026, 2, 1), 1), (date(2027, 6, 1), 1)]
    source.deliver(("A", "2026-02-20"), (None, "2026-03-01"))
    crash_then_resume(lambda: job.start(source.stream))

    assert rows_of(job.result()) == [(date(2026, 2, 1), 2)]


def test_reconciles_invoices_and_payments_in_any_arrival_order(
    spark, tmp_path, crash_then_resume
):
    invoices = ParquetStreamSource(
        spark, tmp_path, INVOICES, "id_paciente tratamiento fecha_tratamiento importe"
    )
    payments = ParquetStreamSource(
        spark,
        tmp_path,
        PAYMENTS,
        "id_paciente tratamiento fecha_tratamiento total_cobro",
    )
    job = monitors.PaymentReconciliation(spark, f"{tmp_path}/job", available_now=True)

    invoices.deliver(
        (1, "x", "1/2/2026", 100), (2, "x", "1/2/2026", 0), (5, "x", "1/2/2026", 1)
    )
    payments.deliver(
        (1, "x", "01/02/2026", "40"),
        (3, "x", "1/2/2026", "5"),
        (2, "x", "1/2/2026", "n/d"),
    )
    job.start(invoices.stream, payments.stream).awaitTermination()
    invoices.deliver((3, "x", "1/2/2026", 9))
    payments.deliver(
        (1, "x", "1/2/2026", "60"), (4, "x", "1/2/2026", "0"), (5, "x", "1/2/2026", "2")
    )
    crash_then_resume(lambda: job.start(invoices.stream, payments.stream))

    assert rows_of(job.result().drop("label", "treatment_date")) == [
        (1, 100, 100, "settled"),
        (2, 0, 0, "unpaid"),
        (3, 9, 5, "underpaid"),
        (4, 0, 0, "not_invoiced"),
        (5, 1, 2, "overpaid"),
    ]


def test_ingestion_keeps_first_valid_record_per_invoice(
    spark, tmp_path, crash_then_resume
):
    source = ParquetStreamSource(
        spark,
        tmp_path,
        LEGACY_INVOICES,
        "id_factura fecha_factura id_paciente importe lote",
    )
    job = intake.InvoiceIngestionJob(spark, f"{tmp_path}/job", available_now=True)
    old_date = datetime(2020, 1, 1)
    new_date = datetime(2027, 1, 1)

    source.deliver(
        ("A", new_date, "p", None, 1),
        ("A", new_date, "p", 7, 1),
        ("B", None, "p", 1, 1),
    )
    job.start(source.stream).awaitTermination()
    source.deliver(
        ("A", old_date, "p", 1, 2),
        ("B", old_date, "p", 2, 2),
        (None, old_date, "p", 3, 2),
    )
    crash_then_resume(lambda: job.start(source.stream))

    assert rows_of(job.result()) == [
        ("A", new_date, "p", 7, 1),
        ("B", old_date, "p", 2, 2),
    ]
    assert job.quarantine.read().count() == 2


def test_each_export_is_loaded_once_even_with_an_old_timestamp(
    spark, tmp_path, crash_then_resume
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = intake.ExportLoader(spark, f"{tmp_path}/job", available_now=True)

    (landing_dir / "facturas_silver_1.csv").write_text("importe\n1\nuno\n1\n")
    job.start(str(landing_dir)).awaitTermination()
    for name in ("citas_silver_2.csv", "otros_silver_3.csv"):
        (landing_dir / name).write_text("estado\nattended\n")
        os.utime(landing_dir / name, (10**9, 10**9))
    crash_then_resume(lambda: job.start(str(landing_dir)))

    assert rows_of(job.result()) == [(1, "facturas", 2, 1), (2, "citas", 1, 0)]


def test_large_export_is_streamed_in_chunks_without_a_whole_file_read(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "citas_silver_1.csv").write_text(
        "estado;observaciones\n" + 'attended;"dos\nlineas"\n' * 300
    )
    (landing_dir / "citas_silver_2.csv").write_text("estado\nattended\n")
    job = intake.ExportLoader(spark, f"{tmp_path}/job", available_now=True)

    size_limit_keys = (
        WHOLE_FILE_LIMIT,
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    with session_settings(spark, dict.fromkeys(size_limit_keys, "1000")):
        job.start(str(landing_dir)).awaitTermination()

    assert rows_of(job.result()) == [(1, "citas", 300, 0), (2, "citas", 1, 0)]
    record_numbers_df = (
        job.silver.records(APPOINTMENTS).where("file_id = 1").select("record_no")
    )
    assert rows_of(record_numbers_df) == [(record_no,) for record_no in range(1, 301)]


def test_change_log_compaction_keeps_latest_row_per_key(spark, tmp_path):
    schema = build_schema(key=TEXT, value=INT)
    change_log = ChangeLog(spark, str(tmp_path), schema, ["key"], compact_after=2)
    for batch_id, rows in enumerate(
        [[("a", 1), (None, 1)], [("b", 2)], [("a", None)], [(None, 4)]]
    ):
        change_log.upsert(create_df(spark, schema, rows), batch_id)
    assert rows_of(change_log.read()) == [("a", None), ("b", 2), (None, 4)]
    assert len(change_log.changes.versions.live()) == 2


def test_stream_source_paths_are_not_treated_as_globs(spark, tmp_path):
    landing_dir = tmp_path / "in[2026]"
    landing_dir.mkdir()
    (landing_dir / "profesionales_silver_1.csv").write_text(
        "nombre_profesional;especialidad\nAna Uno;General\n"
    )
    loader = intake.ExportLoader(spark, f"{tmp_path}/loader", available_now=True)
    loader.start(str(landing_dir)).awaitTermination()
    assert [row.file_id for row in loader.result().collect()] == [1]

    source = ParquetStreamSource(spark, landing_dir, APPOINTMENTS, "paciente cita")
    source.deliver(("00002", "2026-01-13"))
    monitor = monitors.NewPatientMonitor(
        spark, f"{tmp_path}/monitor", available_now=True
    )
    monitor.start(source.stream).awaitTermination()
    assert rows_of(monitor.result()) == [(date(2026, 1, 1), 1)]


def test_small_exports_share_listing_and_parsing_tasks(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    num_files = 100 * spark.sparkContext.defaultParallelism
    landing_dir.mkdir()
    for file_id in range(num_files):
        (landing_dir / f"citas_silver_{file_id}.csv").write_text("estado\nattended\n")
    job = intake.ExportLoader(spark, f"{tmp_path}/job", available_now=True)
    original_conf = spark.conf.getAll

    query = job.start(str(landing_dir))
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        < num_files / 2
    )
    assert rows_of(job.result()) == [
        (file_id, "citas", 1, 0) for file_id in range(num_files)
    ]
    assert spark.conf.getAll == original_conf
