"""End-to-end tests from silver to the star schema and its views, using synthetic data and hand-computed results."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chairside.functions.numbers import MoneyFormat
from chairside.kpis.queries import revenue_growth
from chairside.kpis.totals import StarTotals
from chairside.layouts import LayoutError
from chairside.plans import reporting
from chairside.plans.sql import REPORT_OVERVIEW
from chairside.plans.warehouse import (
    UNREADABLE_VALUES,
    build_warehouse,
    control_totals,
    open_warehouse,
)
from chairside.quality.constraints import ConstraintViolation
from chairside.sources.tables import read_published
from chairside.sources.versions import VersionStore
from chairside.warehouse import dimensions, facts
from tests.datasets import write_tables
from tests.support import assert_same_rows, final_plan, rows_of, run_sql


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


CLINIC = {
    "patients": records(
        "id_paciente edad localidad",
        ("1", "20", "norte"),
        ("00002", "", "SUR"),
        ("00003", "40", "ESTE"),
        ("3", "39", "OESTE"),
        (None, None, None),
    ),
    "professionals": records("nombre_profesional", ("Ana Uno",), ("Bruno Dos",)),
    "invoices": records(
        "fecha_factura id_paciente tratamiento dias_hasta_facturacion profesional importe",
        ("10/01/2026", 1, "001 - Higiene", 0, "Dra. Ana Uno", 50),
        ("20/01/2026", 2, "002 - Ortodoncia - Fase 1", 31, "Dr. Bruno Dos", 300),
        ("05/02/2026", 1, "003 - Higiene", 30, "Ana Uno", 60),
        ("06/02/2026", 3, "Revision", None, "Dra. Ana Uno", 40),
        ("01/04/2026", 9, None, 4, "Nadie", 100),
    ),
    "payments": records(
        "total_cobro metodo_de_pago",
        ("50", "card"),
        ("-20", "card"),
        ("0", "cash"),
        ("n/d", "cash"),
        ("300", "cash"),
    ),
    "quotations": records(
        "id_presupuesto estado_presupuesto cobro_total",
        ("1", "Accepted", "1.234,50"),
        ("2", "accepted", "100"),
        ("3", "rejected", "80,25"),
        ("4", "pending", ""),
        ("", "accepted", "999"),
    ),
    "appointments": records(
        "paciente cita estado",
        ("A", "2026-01-10", "attended"),
        ("A", "5/2/2026", "attended"),
        ("B", "2026-01-20", "cancelled"),
        ("B", "2026-02-01", "attended"),
        ("C", "2026-02-06", "no_show"),
        ("C", "2026-04-01", "attended"),
    ),
}


@pytest.fixture(scope="module")
def clinic_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clinic"), **CLINIC)


@pytest.fixture(scope="module")
def warehouse_dir(spark, clinic_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, clinic_dir, path, MoneyFormat.EUROPEAN)
    return path


@pytest.fixture(scope="module")
def tables(spark, warehouse_dir):
    return open_warehouse(spark, warehouse_dir)


def as_text(rows):
    return ["|".join(str(value) for value in row) for row in rows]


def test_kpi_views_return_expected_rows(spark, tables):
    expected = {
        "vw_facturacion_total": ["550.00"],
        "vw_ingreso_medio_cita": ["110.00"],
        "vw_facturacion_mensual": [
            "2026|1|Enero|350.00|1",
            "2026|2|Febrero|100.00|2",
            "2026|4|Abril|100.00|2",
        ],
        "vw_ingreso_medio_paciente": [
            "00001|110.00|2|55.00",
            "00002|300.00|1|300.00",
            "00003|40.00|1|40.00",
        ],
        "vw_ventas_tratamiento": [
            "|1|40.00|8.89|40.00",
            "Higiene|2|110.00|24.44|55.00",
            "Ortodoncia|1|300.00|66.67|300.00",
        ],
        "vw_tasa_aceptacion": ["4|2|1|50.00|667.25|80.25"],
        "vw_estado_citas": ["attended|4|66.67", "cancelled|1|16.67", "no_show|1|16.67"],
        "vw_pacientes_nuevos": ["2026|1|2", "2026|2|1"],
        "vw_dias_facturacion": ["16.3|16.25|17.0|0|31|1|20.00|1"],
        "vw_ticket_medio_profesional": ["Ana Uno|50.00", "Bruno Dos|300.00"],
        "vw_facturacion_profesional": [
            "Ana Uno|3|150.00|50.00",
            "Bruno Dos|1|300.00|300.00",
        ],
    }
    for _ in range(2):
        reporting.publish_kpi_views(tables)
    assert {
        view: as_text(rows_of(spark.sql(f"SELECT * FROM {view}"))) for view in expected
    } == expected


def test_report_writes_complete_sorted_results_for_each_analysis(
    spark, tables, tmp_path
):
    reporting.run_analysis_report(spark, StarTotals(tables), str(tmp_path))
    expected = {
        "active_patients": ["2026|1|2", "2026|2|2", "2026|4|0"],
        "collections_by_method": ["cash|300.00", "card|50.00"],
        "top_recurring": ["00001|2|110.00", "00002|1|300.00", "00003|1|40.00"],
    }
    assert {
        name: as_text(read_published(spark, str(tmp_path), name).collect())
        for name in expected
    } == expected


def test_report_on_stored_warehouse_matches_reference_sql(spark, awkward_dir, tmp_path):
    warehouse_tables = build_warehouse(
        spark, awkward_dir, f"{tmp_path}/warehouse", MoneyFormat.EUROPEAN
    )
    overview_df = reporting.run_analysis_report(
        spark, StarTotals(warehouse_tables), f"{tmp_path}/report"
    )
    assert_same_rows(overview_df.collect(), run_sql(awkward_dir, REPORT_OVERVIEW)[1])


def test_revenue_growth_treats_missing_month_as_zero(spark, clinic_dir):
    pct_changes = [
        row.change_pct for row in sorted(revenue_growth(spark, clinic_dir).collect())
    ]
    assert pct_changes == [None, Decimal("-71.43"), Decimal("-100.00"), None]


def test_patient_dimension_merges_fields_from_duplicate_records(tables):
    patients_df = tables["dim_paciente"].select(
        "id_paciente_sk", "nombre_paciente", "edad", "localidad"
    )
    assert as_text(rows_of(patients_df)) == [
        "1|00001|20|NORTE",
        "2|00002|None|SUR",
        "3|00003|40|OESTE",
    ]


def test_fact_tables_are_partitioned_by_month_and_keep_null_dates(
    spark, tables, warehouse_dir
):
    year_dir = Path(
        VersionStore(spark, warehouse_dir).latest().removeprefix("file:"),
        "fact_facturacion/anio=2026",
    )
    assert sorted(month_dir.name for month_dir in year_dir.iterdir()) == [
        "mes=1",
        "mes=2",
        "mes=4",
    ]
    assert "PartitionFilters: [isnotnull(mes" in final_plan(
        tables["fact_facturacion"].filter("mes = 2")
    )
    assert tables["fact_cobros"].filter("anio IS NULL").count() == 2


def test_unparseable_values_are_reported(spark, warehouse_dir):
    unparseable_df = read_published(spark, warehouse_dir, UNREADABLE_VALUES)
    assert rows_of(unparseable_df) == [("payments", "total_cobro", "number", "n/d", 1)]


def test_key_constraint_violation_aborts_refresh_without_publishing(
    spark, clinic_dir, tmp_path, monkeypatch
):
    def build_invalid_dim_date(session, *_dates):
        return session.range(2).select(F.to_date(F.lit("2026-01-10")).alias("fecha"))

    monkeypatch.setattr(dimensions, "dim_date", build_invalid_dim_date)
    with pytest.raises(ConstraintViolation) as exc:
        build_warehouse(spark, clinic_dir, str(tmp_path), MoneyFormat.EUROPEAN)

    assert rows_of(exc.value.violations.groupBy("table_name").count()) == [
        ("dim_fecha", 1),
        ("fact_facturacion", 4),
    ]
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, str(tmp_path))


def test_interrupted_refresh_keeps_previous_version_until_rerun(
    spark, clinic_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_args, **_kwargs):
        raise KeyboardInterrupt

    path = f"{tmp_path}/warehouse"
    single_invoice_dir = write_tables(
        tmp_path / "newer", **CLINIC | {"invoices": CLINIC["invoices"][:1]}
    )
    initial_totals = rows_of(
        control_totals(build_warehouse(spark, clinic_dir, path, MoneyFormat.EUROPEAN))
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(facts, "fact_payments", raise_interrupt)
        build_warehouse(spark, single_invoice_dir, path, MoneyFormat.EUROPEAN)
    assert rows_of(control_totals(open_warehouse(spark, path))) == initial_totals

    build_warehouse(spark, single_invoice_dir, path, MoneyFormat.EUROPEAN)
    assert set(rows_of(control_totals(open_warehouse(spark, path)))) - set(
        initial_totals
    ) == {
        ("dim_tratamiento_fact", 1, None),
        ("fact_facturacion", 1, 50),
        ("facturas_gold", 1, 50),
    }


def test_silver_schema_mismatch_aborts_refresh(spark, tmp_path):
    silver_dir = Path(write_tables(tmp_path / "silver"))
    (silver_dir / "invoices.parquet").write_bytes(
        (silver_dir / "legacy_invoices.parquet").read_bytes()
    )
    with pytest.raises(LayoutError, match="invoices: fecha_factura should be string"):
        build_warehouse(
            spark, str(silver_dir), f"{tmp_path}/warehouse", MoneyFormat.EUROPEAN
        )
