"""Tests for publishing the warehouse as persistent catalog objects."""

from chairside.functions.numbers import MoneyFormat
from chairside.plans.reporting import kpi_views
from chairside.plans.warehouse import build_warehouse, publish_warehouse_catalog
from tests.support import assert_same_rows


def test_new_session_sees_refreshed_tables_and_views(
    spark, empty_dir, awkward_dir, tmp_path
):
    path = f"{tmp_path}/the chain's warehouse"
    spark.sql("CREATE DATABASE clinics")
    for name in ("unrelated", "dim_fecha", "vw_estado_citas"):
        spark.sql(f"CREATE VIEW clinics.{name} AS SELECT 1 AS one")
    build_warehouse(spark, empty_dir, path, MoneyFormat.EUROPEAN)
    publish_warehouse_catalog(spark, path, "clinics")
    assert spark.table("clinics.fact_facturacion").count() == 0
    tables = build_warehouse(spark, awkward_dir, path, MoneyFormat.EUROPEAN)

    new_session = spark.newSession()
    assert new_session.table("clinics.unrelated").count() == 1
    for name, expected_df in (tables | kpi_views(tables)).items():
        actual_df = new_session.sql(f"SELECT * FROM clinics.{name}")
        assert actual_df.dtypes == expected_df.dtypes, name
        assert_same_rows(actual_df.collect(), expected_df.collect())
