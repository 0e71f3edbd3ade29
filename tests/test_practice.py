"""Test the practice queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from chairside.plans.history import activity_by_month_and_treatment, consolidate
from chairside.practice import queries
from chairside.session import session_settings
from tests.datasets import write_tables
from tests.support import LARGE_DATA_CONFIG, rows_of


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_aging_buckets_sum_to_balance_regardless_of_invoice_dates(spark, tmp_path):
    invoices = records(
        "id_paciente fecha_factura importe",
        *[(1, "1/1/2026", 100), (1, "-", 100)],
        (2, None, 500),
        *[
            (3, "1/1/2026", 40),
            (3, "1/5/2026", 30),
            (3, "31/5/2026", 20),
            (3, "2/6/2026", -15),
        ],
        (4, "1/1/2062", 7),
        (5, "1/1/2026", 9),
    )
    payments = records("id_paciente total_cobro", (1, "100"), (3, "10"), (5, "12"))
    data_dir = write_tables(tmp_path, invoices=invoices, payments=payments)
    assert rows_of(
        queries.receivables_aging(spark, data_dir, as_of=date(2026, 6, 30))
    ) == [
        (1, None, 100, 0, 0, 0, 0, 100),
        (2, None, 500, 0, 0, 0, 0, 500),
        (3, date(2026, 1, 1), 65, 0, 20, 30, 15, 0),
        (4, date(2062, 1, 1), 7, 7, 0, 0, 0, 0),
    ]


def test_billing_audit_joins_visits_and_invoices_on_patient_and_date(spark, tmp_path):
    appointments = records(
        "paciente cita estado",
        *[
            ("7", "2026-03-02", " Attended"),
            ("7", "3/3/2026", "attended"),
            ("8", "2/3/2026", "no_show"),
        ],
    )
    invoices = records(
        "id_paciente fecha_tratamiento fecha_factura importe",
        *[
            (7, "2/3/2026", "9/3/2026", 50),
            (7, "02/03/2026", "1/3/2026", -5),
            (8, "2/3/2026", "-", None),
        ],
    )
    data_dir = write_tables(tmp_path, appointments=appointments, invoices=invoices)
    assert rows_of(queries.visit_billing_audit(spark, data_dir)) == [
        ("00007", date(2026, 3, 2), 1, 2, 45, "matched", -1),
        ("00007", date(2026, 3, 3), 1, 0, 0, "not_billed", None),
        ("00008", date(2026, 3, 2), 0, 1, 0, "no_visit", None),
    ]


def test_duration_uses_only_completed_treatments_with_valid_date_ranges(
    spark, tmp_path
):
    treatments = records(
        "id_tratamiento estado_tratamiento fecha_inicio fecha_fin",
        *[
            ("7", "Finalizado ", "1/1/2026", end_date)
            for end_date in ("1/1/2026", "4/1/2026", "31/12/2025", None)
        ],
        *[
            ("7", "En curso", "1/1/2026", "9/1/2026"),
            ("7", None, None, None),
            ("007", "Cancelado", None, None),
        ],
    )
    assert rows_of(
        queries.treatment_progress(spark, write_tables(tmp_path, treatments=treatments))
    ) == [
        ("007", 1, 0, 0, 1, 0, 0, None, None, None),
        ("7", 6, 4, 1, 0, Decimal("66.67"), 2, Decimal("1.5"), Decimal("1.5"), 3),
    ]


def test_consolidate_merges_current_and_legacy_data_and_reports_excluded_rows(
    spark, tmp_path
):
    january = datetime(2026, 1, 9)
    february = datetime(2026, 2, 9)
    data_dir = write_tables(
        tmp_path,
        invoices=records(
            "id_paciente fecha_factura tratamiento importe",
            (7, "1/1/2026", "061 - Limpieza", 10),
        ),
        payments=records("total_cobro", ("-5",), ("n/d",)),
        legacy_invoices=records(
            "id_factura lote fecha_factura id_paciente nombre_tratamiento importe",
            *[
                ("A", 1, february, "7", "Otra", 99),
                ("A", 2, january, "7", "LIMPIEZA - Fase 1", 5),
            ],
            (None, 1, january, "8", "Limpieza", 99),
        ),
    )
    tables = consolidate(spark, data_dir, f"{tmp_path}/out")
    assert rows_of(activity_by_month_and_treatment(tables["history"])) == [
        (date(2026, 1, 1), "limpieza", 0, 15, 0, 1)
    ]
    assert rows_of(tables["left_out"]) == [
        ("legacy_invoices", "another sending counts", 1),
        ("legacy_invoices", "no id", 1),
        ("payments", "no amount", 1),
        ("payments", "refund or zero", 1),
    ]


def test_account_summary_nets_invoices_payments_and_refunds_for_known_patients(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        patients=records("id_paciente", ("7",), ("00007",), ("8",)),
        appointments=records(
            "paciente cita estado",
            *[
                ("00007", "2/3/2026", "attended"),
                ("00007", "2026-03-09", "Attended "),
                ("00007", "1/4/2026", "no_show"),
            ],
        ),
        quotations=records(
            "id_presupuesto id_paciente estado_presupuesto",
            ("1", "7", "Accepted"),
            ("2", "7", "pending"),
        ),
        invoices=records("id_paciente importe", (7, 100), (7, -10), (9, 500)),
        payments=records("id_paciente total_cobro", (7, "60"), (7, "-5"), (7, "n/d")),
    )
    assert rows_of(queries.patient_account_summary(spark, data_dir)) == [
        ("00007", 2, 1, date(2026, 3, 9), 1, 90, 60, 5, 35),
        ("00008", 0, 0, None, 0, 0, 0, 0, 0),
    ]


def test_outstanding_balance_accumulates_across_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        quotations=records(
            "id_presupuesto fecha_inicio estado_presupuesto cobro_total",
            *[
                ("1", "5/1/2026", "accepted", "1.000,50"),
                ("2", "6/1/2026", "rejected", "200"),
            ],
            (" ", "6/1/2026", "accepted", "999"),
        ),
        invoices=records(
            "fecha_factura importe",
            ("9/1/2026", 300),
            ("1/3/2026", 50),
            ("31/02/2026", 999),
        ),
        payments=records(
            "fecha_cobro total_cobro",
            ("9/1/2026", "100"),
            ("2/3/2026", "260"),
            ("3/3/2026", "-20"),
        ),
    )
    assert rows_of(queries.monthly_quoted_billed_collected(spark, data_dir)) == [
        (date(2026, 1, 1), Decimal("1200.50"), Decimal("1000.50"), 300, 100, 200),
        (date(2026, 3, 1), 0, 0, 50, 240, 10),
    ]


def test_patients_without_future_booking_are_recalled_after_180_days(spark, tmp_path):
    appointments = records(
        "paciente cita estado",
        *[("00001", "1/7/2026", "attended"), ("00002", "2/1/2026", "attended")],
        *[
            (patient_id, "1/1/2026", "attended")
            for patient_id in ("00003", "00004", "00005")
        ],
        *[
            ("00004", "2/7/2026", "scheduled"),
            ("00005", "30/6/2026", "scheduled"),
            ("00006", "1/1/2026", "no_show"),
        ],
    )
    data_dir = write_tables(
        tmp_path,
        appointments=appointments,
        patients=records("id_paciente movil", ("3", "600")),
    )
    assert rows_of(queries.patient_recall_list(spark, data_dir)) == [
        ("00003", date(2026, 1, 1), 181, "600"),
        ("00005", date(2026, 1, 1), 181, None),
    ]


def test_lost_appointment_matches_next_visit_on_or_after_its_date(spark, tmp_path):
    outcomes = [
        (1, "no_show"),
        (1, "no_show"),
        (4, "attended"),
        (4, "cancelled"),
        (6, "attended"),
        (9, "cancelled"),
    ]
    appointments = records(
        "paciente cita estado",
        *[("00007", f"{day}/3/2026", status) for day, status in outcomes],
    )
    assert rows_of(
        queries.lost_appointment_rebooking(
            spark, write_tables(tmp_path, appointments=appointments)
        )
    ) == [
        *[("00007", date(2026, 3, 1), "no_show", date(2026, 3, 4), 3)] * 2,
        ("00007", date(2026, 3, 4), "cancelled", date(2026, 3, 4), 0),
        ("00007", date(2026, 3, 9), "cancelled", None, None),
    ]


def test_room_occupancy_merges_overlapping_slots_and_excludes_cancellations(
    spark, tmp_path
):
    slots = [
        *[
            ("9:00", "10:00", "attended"),
            ("9:30", "10:15", "no_show"),
            ("10:00", "10:30", None),
        ],
        *[
            ("10:30", "11:00", "cancelled"),
            ("11:00", "11:20", "attended"),
            ("13:00", "12:00", "attended"),
        ],
    ]
    appointments = records(
        "gabinete cita hora_inicio hora_fin estado",
        *[("A", "2/3/2026", *slot) for slot in slots],
    )
    assert rows_of(
        queries.room_occupancy(spark, write_tables(tmp_path, appointments=appointments))
    ) == [("A", date(2026, 3, 2), 4, 155, 110, 30, 2)]


def test_quote_conversion_counts_charges_within_inclusive_validity_period(
    spark, tmp_path
):
    quotations = records(
        "id_presupuesto id_paciente fecha_inicio vencimiento",
        *[
            ("1", "7", "2/3/2026", "9/3/2026"),
            ("2", "7", "3/3/2026", "8/3/2026"),
            ("3", "7", "3/3/2026", "30/3/2026"),
        ],
        *[("4", "7", "9/3/2026", "2/3/2026"), ("5", "7", None, "9/3/2026")],
    )
    charges = [(1, 1), (2, 20), (5, -7), (9, 300), (10, 4000)]
    invoices = records(
        "id_paciente fecha_factura importe",
        *[(7, f"{day}/3/2026", amount) for day, amount in charges],
    )
    data_dir = write_tables(tmp_path, quotations=quotations, invoices=invoices)
    with session_settings(spark, LARGE_DATA_CONFIG):
        conversion_df = queries.quote_to_invoice_conversion(spark, data_dir)
        actual = rows_of(
            conversion_df.select(
                "quote_id", "invoice_rows", "billed", "days_to_invoice"
            )
        )
    assert actual == [
        ("1", 2, 320, 0),
        ("2", 0, 0, None),
        ("3", 2, 4300, 6),
        ("4", 0, 0, None),
    ]


def test_treatment_mix_computes_revenue_rank_and_share_per_age_band(spark, tmp_path):
    invoices = records(
        "id_paciente tratamiento importe",
        *[(1, "1 - Corona", 30), (1, "2 - Corona", 45), (1, "3 - Limpieza", 25)],
        *[
            (2, "1 - Corona", 10),
            (2, "3 - Limpieza", 10),
            (2, None, 99),
            (3, "3 - Limpieza", 5),
        ],
    )
    data_dir = write_tables(
        tmp_path,
        invoices=invoices,
        patients=records("id_paciente edad", ("1", "29"), ("2", "30")),
    )
    mix_df = queries.treatment_mix_by_age(spark, data_dir)
    assert rows_of(mix_df.select("revenue", "sales", "share_pct", "revenue_rank")) == [
        *[(5, 1, 100, 1), (10, 1, 50, 1), (10, 1, 50, 1)],
        *[(25, 1, 25, 2), (75, 2, 75, 1)],
    ]


def test_duplicate_patients_link_transitively_by_contact_and_tax_id_and_count_once(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        patients=records(
            "id_paciente movil fecha_nacimiento",
            *[
                ("1", "600 1", "1/2/1990"),
                ("2", "6001", "01/02/1990"),
                ("3", None, None),
                ("4", "6001", "5/5/2015"),
            ],
        ),
        invoices=records(
            "id_paciente nif", (2, "x1 "), (3, "X1"), (9, "X1"), (1, " "), (4, " ")
        ),
        appointments=records(
            "paciente cita",
            ("00002", "1/1/2026"),
            ("00003", "1/2/2026"),
            ("00004", "2/2/2026"),
            ("00002", "1/3/2026"),
        ),
    )
    assert rows_of(queries.link_duplicate_patients(spark, data_dir)) == [
        *[(patient_id, "00001", 3) for patient_id in ("00001", "00002", "00003")],
        ("00004", "00004", 1),
    ]
    assert rows_of(queries.new_people_by_month(spark, data_dir)) == [
        (date(2026, 1, 1), 1, 1),
        (date(2026, 2, 1), 2, 1),
    ]


def test_lost_appointment_cost_uses_average_invoice_amount_per_treatment(
    spark, tmp_path
):
    appointments = records(
        "tratamiento estado",
        *[
            ("1 - Corona", "no_show"),
            ("2 - Corona", "Cancelled"),
            ("1 - Corona", "attended"),
            ("3 - Otra", "no_show"),
        ],
    )
    invoices = records("tratamiento importe", ("1 - Corona", 100), ("2 - Corona", 51))
    cost_df = queries.lost_appointment_cost(
        spark, write_tables(tmp_path, appointments=appointments, invoices=invoices)
    )
    assert rows_of(cost_df.drop("treatment")) == [
        (1, None, None),
        (2, Decimal("75.50"), 151),
    ]
