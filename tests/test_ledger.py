"""Tests that incremental loads give the same result regardless of batching, retries or interruptions."""

from datetime import datetime

import pytest

from chairside.layouts import LEGACY_PAYMENTS
from chairside.ledger import model, monthly
from chairside.ledger.monthly import MonthlyInvoices
from chairside.ledger.store import LedgerStar, Load
from chairside.plans.ledger import input_findings, load_ledger_star
from chairside.sources.tables import read_published
from tests.support import create_df, rows_of, run_sql, stopping_before_commit


def read_star_tables(spark, path):
    star = LedgerStar(spark, path)
    return {
        spec.name: (
            rows_of(star.table(spec).read().drop("id_hecho")),
            rows_of(star.quarantine(spec).read()),
        )
        for spec in model.STAR_TABLES
    }


@pytest.fixture(scope="module")
def loaded_at_once(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger"))
    load_ledger_star(spark, awkward_dir, path, Load(quotes=True))
    return path


def test_incremental_interrupted_and_overlapping_loads_match_full_load(
    spark, awkward_dir, loaded_at_once, tmp_path
):
    path = str(tmp_path)
    initial_range = Load(until=2)
    remaining_range = Load(after=2, quotes=True)
    load_ledger_star(spark, awkward_dir, path, initial_range)
    ledger = LedgerStar(spark, path).table(model.FACT_LEDGER)
    initial_rows = rows_of(ledger.read())

    with stopping_before_commit(f"{path}/fact_ledger"), pytest.raises(InterruptedError):
        load_ledger_star(spark, awkward_dir, path, remaining_range)
    load_ledger_star(
        spark,
        awkward_dir,
        path,
        remaining_range,
        initial_range,
        Load(after=1, until=7, quotes=True),
    )

    assert read_star_tables(spark, path) == read_star_tables(spark, loaded_at_once)
    assert rows_of(ledger.read())[: len(initial_rows)] == initial_rows
    assert rows_of(input_findings(spark, path).read()) == rows_of(
        input_findings(spark, loaded_at_once).read()
    )


def test_overlapping_and_open_ended_appends_store_each_payment_once(spark, tmp_path):
    payment_date = datetime(2026, 1, 15)
    rows = [
        {
            "id_cobro": n,
            "lote": n // 3 + 1,
            "fecha_cobro": payment_date if n % 3 else None,
        }
        for n in range(12)
    ]
    payments_df = create_df(spark, LEGACY_PAYMENTS.schema, rows)
    star = LedgerStar(spark, str(tmp_path))
    star.append_payments(payments_df, Load(until=1))
    star.append_payments(payments_df, Load(until=2))
    star.append_payments(payments_df.filter("lote <= 3"), Load(after=1))
    with stopping_before_commit(f"{tmp_path}/fact_ledger"), pytest.raises(
        InterruptedError
    ):
        star.append_payments(payments_df, Load(after=1))
    star.append_payments(payments_df, Load(after=1))

    assert sorted(
        row.id_cobro_ref for row in star.table(model.FACT_LEDGER).read().collect()
    ) == [1, 2, 4, 5, 7, 8, 10, 11]
    assert star.quarantine(model.FACT_LEDGER).read().count() == 4


def test_stores_rejected_rows_quality_findings_and_foreign_key_violations(
    spark, awkward_dir, loaded_at_once
):
    rejected_df = (
        LedgerStar(spark, loaded_at_once).quarantine(model.DIM_APPOINTMENT).read()
    )
    _, expected = run_sql(
        awkward_dir,
        "SELECT 'no id', count(*) FROM legacy_appointments WHERE id_cita IS NULL",
    )
    assert rows_of(rejected_df.groupBy("reason").count()) == expected

    problems = {
        row.problem for row in input_findings(spark, loaded_at_once).read().collect()
    }
    assert problems == {"missing value", "blank or repeated id", "unknown status"}
    violations_df = read_published(spark, f"{loaded_at_once}/foreign_key_violations")
    assert ("fact_ledger", "id_paciente", "00030") in rows_of(
        violations_df.select("table_name", "column_name", "value")
    )


def create_submissions_df(spark, *rows):
    dated_rows = [
        (invoice_id, batch_id, datetime(2026, month, 15), amount)
        for invoice_id, batch_id, month, amount in rows
    ]
    return create_df(spark, monthly.SCHEMA, dated_rows)


@pytest.fixture
def invoices(spark, tmp_path):
    table = MonthlyInvoices(spark, str(tmp_path))
    table.upsert(
        create_submissions_df(spark, ("A", 2, 1, 10), ("B", 2, 2, 20), ("C", 2, 3, 30))
    )
    return table


def test_upsert_rewrites_only_affected_month_partitions(spark, invoices):
    march_partition = invoices.month_folders()["2026-03-01"]
    moved_and_stale_df = create_submissions_df(spark, ("A", 3, 2, 11), ("C", 1, 4, 99))

    assert invoices.upsert(moved_and_stale_df) == ["2026-01-01", "2026-02-01"]
    assert invoices.upsert(moved_and_stale_df) == []
    assert sorted(invoices.month_folders()) == ["2026-02-01", "2026-03-01"]
    assert invoices.month_folders()["2026-03-01"] == march_partition
    assert rows_of(invoices.read()) == rows_of(
        create_submissions_df(spark, ("A", 3, 2, 11), ("B", 2, 2, 20), ("C", 2, 3, 30))
    )


def test_interrupted_upsert_preserves_all_partitions(spark, invoices, tmp_path):
    initial_rows = rows_of(invoices.read())
    correction_df = create_submissions_df(spark, ("A", 3, 2, 11))
    with stopping_before_commit(str(tmp_path)), pytest.raises(InterruptedError):
        invoices.upsert(correction_df)
    assert rows_of(invoices.read()) == initial_rows

    invoices.upsert(correction_df)
    assert rows_of(invoices.read()) == rows_of(correction_df) + initial_rows[1:]
