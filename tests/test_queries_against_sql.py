"""Compare each deterministic query with its DuckDB reference SQL on sample, edge-case and empty datasets."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from chairside.kpis import queries as kpis
from chairside.kpis import sql as kpis_sql
from chairside.ledger import queries as ledger
from chairside.ledger import sql as ledger_sql
from chairside.plans import queries as plans
from chairside.plans import sql as plans_sql
from chairside.practice import queries as practice
from chairside.practice import sql as practice_sql
from chairside.quality import queries as quality
from chairside.quality import sql as quality_sql
from chairside.session import session_settings
from chairside.stats import queries as stats
from chairside.stats import sql as stats_sql
from chairside.warehouse import queries as warehouse
from chairside.warehouse import sql as warehouse_sql
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, run_sql


class QueryCase(NamedTuple):
    """A Spark query and its reference SQL.

    `row_id` names a leading ID column that the SQL omits. `sorted_by` lists the columns whose row order must match.
    """

    query: Callable
    sql: str
    row_id: str | None = None
    sorted_by: tuple[str, ...] = ()


CASES = [
    QueryCase(
        warehouse.clean_appointments, warehouse_sql.CLEAN_APPOINTMENTS, row_id="id_cita"
    ),
    QueryCase(warehouse.clean_payments, warehouse_sql.CLEAN_PAYMENTS),
    QueryCase(warehouse.clean_invoices, warehouse_sql.CLEAN_INVOICES),
    QueryCase(warehouse.clean_quotes, warehouse_sql.CLEAN_QUOTES),
    QueryCase(warehouse.clean_professionals, warehouse_sql.CLEAN_PROFESSIONALS),
    QueryCase(warehouse.clean_treatments, warehouse_sql.CLEAN_TREATMENTS),
    QueryCase(warehouse.clean_patients, warehouse_sql.CLEAN_PATIENTS),
    QueryCase(warehouse.dim_patient, warehouse_sql.DIM_PATIENT),
    QueryCase(warehouse.dim_professional, warehouse_sql.DIM_PROFESSIONAL),
    QueryCase(warehouse.dim_treatment, warehouse_sql.DIM_TREATMENT),
    QueryCase(warehouse.dim_treatment_label, warehouse_sql.DIM_TREATMENT_LABEL),
    QueryCase(warehouse.dim_date, warehouse_sql.DIM_DATE),
    QueryCase(warehouse.fact_invoices, warehouse_sql.FACT_INVOICES, row_id="id_fact"),
    QueryCase(warehouse.fact_payments, warehouse_sql.FACT_PAYMENTS, row_id="id_fact"),
    QueryCase(quality.check_primary_keys, quality_sql.PRIMARY_KEY_VIOLATIONS),
    QueryCase(quality.check_foreign_keys, quality_sql.FOREIGN_KEY_VIOLATIONS),
    QueryCase(quality.check_required_values, quality_sql.MISSING_REQUIRED_VALUES),
    QueryCase(quality.check_allowed_statuses, quality_sql.UNKNOWN_STATUSES),
    QueryCase(quality.check_types_and_lengths, quality_sql.TYPE_AND_LENGTH_VIOLATIONS),
    QueryCase(ledger.merge_patients, ledger_sql.MERGED_PATIENTS),
    QueryCase(ledger.merge_treatments, ledger_sql.MERGED_TREATMENTS),
    QueryCase(ledger.merge_professionals, ledger_sql.MERGED_PROFESSIONALS),
    QueryCase(ledger.merge_observed_dates, ledger_sql.OBSERVED_DATES),
    QueryCase(ledger.merge_appointments, ledger_sql.MERGED_APPOINTMENTS),
    QueryCase(ledger.fact_ledger, ledger_sql.LEDGER, row_id="id_hecho"),
    QueryCase(ledger.refresh_late_months, ledger_sql.LATE_MONTH_CHANGES),
    QueryCase(kpis.revenue_totals, kpis_sql.REVENUE_TOTALS),
    QueryCase(
        kpis.monthly_revenue, kpis_sql.MONTHLY_REVENUE, sorted_by=("anio", "mes")
    ),
    QueryCase(kpis.best_months, kpis_sql.BEST_MONTHS, sorted_by=("anio", "mes")),
    QueryCase(kpis.revenue_growth, kpis_sql.REVENUE_GROWTH),
    QueryCase(kpis.revenue_by_four_months, kpis_sql.REVENUE_BY_FOUR_MONTHS),
    QueryCase(
        kpis.revenue_by_professional,
        kpis_sql.REVENUE_BY_PROFESSIONAL,
        sorted_by=("facturacion",),
    ),
    QueryCase(
        kpis.collections_by_professional,
        kpis_sql.COLLECTIONS_BY_PROFESSIONAL,
        sorted_by=("total_cobrado",),
    ),
    QueryCase(
        kpis.collections_by_payment_method,
        kpis_sql.COLLECTIONS_BY_PAYMENT_METHOD,
        sorted_by=("total",),
    ),
    QueryCase(kpis.treatment_sales, kpis_sql.TREATMENT_SALES, sorted_by=("ingresos",)),
    QueryCase(
        kpis.best_selling_treatments,
        kpis_sql.BEST_SELLING_TREATMENTS,
        sorted_by=("tratamiento_limpio",),
    ),
    QueryCase(
        kpis.ticket_by_treatment,
        kpis_sql.TICKET_BY_TREATMENT,
        sorted_by=("tratamiento_limpio",),
    ),
    QueryCase(kpis.treatment_rankings, kpis_sql.TREATMENT_RANKINGS),
    QueryCase(kpis.revenue_concentration, kpis_sql.REVENUE_CONCENTRATION),
    QueryCase(kpis.revenue_per_patient, kpis_sql.REVENUE_PER_PATIENT),
    QueryCase(
        kpis.patient_spend_ranking,
        kpis_sql.PATIENT_SPEND_RANKING,
        sorted_by=("nombre_paciente",),
    ),
    QueryCase(
        kpis.top_patients_by_spend,
        kpis_sql.TOP_PATIENTS_BY_SPEND,
        sorted_by=("nombre_paciente",),
    ),
    QueryCase(
        kpis.top_recurring_patients,
        kpis_sql.TOP_RECURRING_PATIENTS,
        sorted_by=("nombre_paciente",),
    ),
    QueryCase(
        kpis.active_patients_by_month,
        kpis_sql.ACTIVE_PATIENTS_BY_MONTH,
        sorted_by=("anio", "mes"),
    ),
    QueryCase(kpis.patient_age_bands, kpis_sql.PATIENT_AGE_BANDS),
    QueryCase(kpis.quote_acceptance, kpis_sql.QUOTE_ACCEPTANCE),
    QueryCase(kpis.appointment_status_share, kpis_sql.APPOINTMENT_STATUS_SHARE),
    QueryCase(kpis.appointment_loss, kpis_sql.APPOINTMENT_LOSS),
    QueryCase(
        kpis.new_patients_by_month,
        kpis_sql.NEW_PATIENTS_BY_MONTH,
        sorted_by=("anio", "mes"),
    ),
    QueryCase(kpis.acquisition_trend, kpis_sql.ACQUISITION_TREND),
    QueryCase(kpis.new_vs_returning, kpis_sql.NEW_VS_RETURNING),
    QueryCase(kpis.cohort_retention, kpis_sql.COHORT_RETENTION),
    QueryCase(kpis.billing_delay, kpis_sql.BILLING_DELAY),
    QueryCase(kpis.billing_delay_range, kpis_sql.BILLING_DELAY_RANGE),
    QueryCase(kpis.billing_delay_by_month, kpis_sql.BILLING_DELAY_BY_MONTH),
    QueryCase(kpis.quote_rejection_reasons, kpis_sql.QUOTE_REJECTION_REASONS),
    QueryCase(kpis.kpi_scorecard, kpis_sql.KPI_SCORECARD),
    QueryCase(kpis.dashboard_revenue_cube, kpis_sql.DASHBOARD_REVENUE_CUBE),
    QueryCase(practice.patient_account_summary, practice_sql.PATIENT_ACCOUNT_SUMMARY),
    QueryCase(
        practice.monthly_quoted_billed_collected,
        practice_sql.MONTHLY_QUOTED_BILLED_COLLECTED,
    ),
    QueryCase(practice.patient_recall_list, practice_sql.PATIENT_RECALL_LIST),
    QueryCase(
        practice.lost_appointment_rebooking, practice_sql.LOST_APPOINTMENT_REBOOKING
    ),
    QueryCase(practice.room_occupancy, practice_sql.ROOM_OCCUPANCY),
    QueryCase(
        practice.quote_to_invoice_conversion, practice_sql.QUOTE_TO_INVOICE_CONVERSION
    ),
    QueryCase(practice.treatment_mix_by_age, practice_sql.TREATMENT_MIX_BY_AGE),
    QueryCase(practice.link_duplicate_patients, practice_sql.DUPLICATE_PATIENT_LINKS),
    QueryCase(practice.new_people_by_month, practice_sql.NEW_PEOPLE_BY_MONTH),
    QueryCase(practice.receivables_aging, practice_sql.RECEIVABLES_AGING),
    QueryCase(practice.lost_appointment_cost, practice_sql.LOST_APPOINTMENT_COST),
    QueryCase(practice.visit_billing_audit, practice_sql.VISIT_BILLING_AUDIT),
    QueryCase(practice.treatment_progress, practice_sql.TREATMENT_PROGRESS),
    QueryCase(stats.profile_fact_columns, stats_sql.FACT_COLUMN_PROFILE),
    QueryCase(stats.describe_revenue, stats_sql.REVENUE_SUMMARY),
    QueryCase(stats.revenue_histogram, stats_sql.REVENUE_HISTOGRAM),
    QueryCase(stats.revenue_density, stats_sql.REVENUE_DENSITY),
    QueryCase(stats.revenue_vs_age, stats_sql.REVENUE_VS_AGE),
    QueryCase(plans.build_warehouse, plans_sql.WAREHOUSE_CONTROL_TOTALS),
    QueryCase(plans.publish_kpi_views, plans_sql.VIEW_CONTROL_TOTALS),
    QueryCase(plans.run_analysis_report, plans_sql.REPORT_OVERVIEW),
    QueryCase(plans.build_ledger_star, plans_sql.LEDGER_STAR_SUMMARY),
    QueryCase(plans.consolidate_branch_activity, plans_sql.BRANCH_ACTIVITY),
]

# Spark config overrides for each dataset fixture.
SPARK_CONFIG_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_CONFIG,
    "empty_dir": {},
}


def compare(spark, data_dir, case):
    result_df = case.query(spark, data_dir)
    columns, rows = result_df.columns, result_df.collect()
    if case.row_id:
        row_ids = {row[case.row_id] for row in rows}
        assert len(row_ids) == len(rows)
        assert case.row_id == "id_hecho" or row_ids == set(range(1, len(rows) + 1))
        columns, rows = columns[1:], [row[1:] for row in rows]

    expected_columns, expected_rows = run_sql(data_dir, case.sql)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    for column_index in map(columns.index, case.sorted_by):
        assert [row[column_index] for row in rows] == [
            row[column_index] for row in expected_rows
        ]


@pytest.fixture(scope="module", params=SPARK_CONFIG_BY_DATASET)
def comparisons(request, spark):
    """Run the selected comparisons and return a completed future for each case.

    Comparisons run concurrently because a single small query leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        params["case"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with session_settings(
        spark, SPARK_CONFIG_BY_DATASET[request.param]
    ), ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(compare, spark, data_dir, case) for case in cases}


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.query.__name__)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
