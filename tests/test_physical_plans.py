"""Test physical plan properties that matter at scale but do not show up in run times on small tables."""

import re
from datetime import date
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import functions as F

from chairside.kpis import dashboard
from chairside.kpis import queries as kpis
from chairside.kpis.dashboard import revenue_cube
from chairside.models import attendance
from chairside.practice import queries as practice
from chairside.session import session_settings
from chairside.warehouse import queries as warehouse
from tests.support import LARGE_DATA_CONFIG, final_plan, create_df, rows_of


@pytest.fixture
def plan_of(spark, small_dir):
    def get_executed_plan(query):
        with session_settings(
            spark, LARGE_DATA_CONFIG | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            return final_plan(query(spark, small_dir))

    return get_executed_plan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (kpis.treatment_sales, ["tratamiento importe"]),
        (kpis.treatment_rankings, ["tratamiento"]),
        (kpis.revenue_growth, ["fecha_factura importe"]),
        (kpis.billing_delay, ["dias_hasta_facturacion"]),
        (kpis.appointment_status_share, ["estado"]),
        (kpis.cohort_retention, ["cita estado paciente"]),
        (kpis.revenue_per_patient, ["id_paciente", "id_paciente importe"]),
        (practice.lost_appointment_rebooking, ["cita estado paciente"]),
        (practice.patient_recall_list, ["cita estado paciente", "id_paciente movil"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_each_table_is_scanned_once_with_column_pruning(plan_of, query, scans):
    plan = plan_of(query)
    columns = [
        " ".join(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(columns) == scans
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_appointment_ids_are_assigned_without_shuffle(plan_of):
    post_scan_plan = plan_of(warehouse.clean_appointments).partition("FileScan")[0]
    assert not re.search("Exchange|Window|Sort", post_scan_plan)


def test_dates_are_parsed_after_invoice_aggregation(plan_of):
    pre_shuffle_plan = plan_of(kpis.monthly_revenue).rpartition("Exchange")[2]
    assert "partial_sum" in pre_shuffle_plan and "RLIKE" not in pre_shuffle_plan


def test_patient_join_reuses_partitioning_from_aggregations(plan_of):
    assert plan_of(kpis.revenue_per_patient).count("Exchange") == 2


def test_top_patients_avoids_global_sort(plan_of):
    plan = plan_of(kpis.top_patients_by_spend)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_cube_does_not_shuffle_by_patient_id_alone(plan_of):
    assert not re.search(
        r"hashpartitioning\(id_paciente#\w+, \d+\)",
        plan_of(kpis.dashboard_revenue_cube),
    )


def test_cube_counts_distinct_patients_without_exploding_by_grouping_set(spark):
    cells = product(
        [date(2026, 1, 1), date(2026, 2, 1), None],
        ["Ana", "Eva", None],
        ["a", "b", None],
        [1, 2, 3, None],
    )
    schema = "fecha_factura date, profesional string, name string, id_paciente long, importe decimal(18,2)"
    rows = [(*cell, i) for i, cell in enumerate(cells) if i % 7 < 3]
    invoices_df = create_df(spark, schema, rows * 2).withColumn(
        "tratamiento", F.concat(F.lit("1 - "), "name")
    )
    cube_df = revenue_cube(
        invoices_df, create_df(spark, "nombre_profesional string", [("Ana",), ("Eva",)])
    )

    generate_nodes = re.findall("Generate .*", final_plan(cube_df))
    assert generate_nodes and not any("id_paciente" in node for node in generate_nodes)
    keys = ["fecha_factura", "profesional", "name"]
    measures = [
        F.count("*").alias("n"),
        F.sum("importe").alias("sum"),
        F.count_distinct("id_paciente").alias("ids"),
    ]
    expected_df = invoices_df.cube(*keys).agg(F.grouping_id().alias("level"), *measures)
    assert rows_of(cube_df) == rows_of(
        expected_df.select("level", *keys, "n", "sum", "ids")
    )


@pytest.mark.parametrize(
    ("busy_share", "busy_ids"), [(0, {None, 1, 2, 3}), (0.5, {None, 2}), (1, {None})]
)
def test_cube_shuffles_regular_patients_once_and_distributes_hot_keys(
    spark, busy_share, busy_ids
):
    cells = product(
        [date(2026, 1, 1), date(2026, 2, 1), None],
        ["Ana", "Eva", None],
        ["a", "b", None],
        [1, 2, 3, None],
    )
    schema = "fecha_factura date, profesional string, name string, id_paciente long, importe decimal(18,2)"
    rows = [(*cell, i if i % 4 else None) for i, cell in enumerate(cells) if i % 5 < 3]
    rows = rows * 2 + [row for row in rows if row[3] == 2] * 5
    invoices_df = create_df(spark, schema, rows).withColumn(
        "tratamiento", F.concat(F.lit("1 - "), "name")
    )
    with mock.patch.object(
        dashboard, "_mark_first_cells", wraps=dashboard._mark_first_cells
    ) as mark_spy:
        cube_df = revenue_cube(
            invoices_df,
            create_df(spark, "nombre_profesional string", [("Ana",), ("Eva",)]),
            busy_share,
        )

    skewed_df, regular_df = (
        dashboard._mark_first_cells(call.args[0]) for call in mark_spy.call_args_list
    )
    assert {row.id_paciente for row in skewed_df.collect()} == busy_ids
    assert not re.search(
        r"hashpartitioning\(id_paciente#\w+, \d+\)", final_plan(skewed_df)
    )
    assert final_plan(regular_df).count("hashpartitioning(id_paciente") <= 1
    keys = ["fecha_factura", "profesional", "name"]
    measures = [
        F.count("*").alias("n"),
        F.sum("importe").alias("sum"),
        F.count_distinct("id_paciente").alias("ids"),
    ]
    expected_df = invoices_df.cube(*keys).agg(F.grouping_id().alias("level"), *measures)
    assert rows_of(cube_df) == rows_of(
        expected_df.select("level", *keys, "n", "sum", "ids")
    )


def test_patient_history_aggregates_slots_by_day_before_window(spark, small_dir):
    slots_df = attendance._count_outcomes(
        warehouse.clean_appointments(spark, small_dir)
    )
    plan = final_plan(attendance._patient_history_features(slots_df))
    patient_shuffle_input = re.search(
        r"hashpartitioning\(patient_id#\w+, \d+\).*\n(.*)", plan
    )[1]
    assert re.search(
        r"HashAggregate\(keys=\[patient_id#\w+, visit_date#\w+\]", patient_shuffle_input
    )
