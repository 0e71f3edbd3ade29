"""Register the warehouse tables and KPI views as persistent catalog objects that later sessions can query with SQL."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.clinic import QUOTE_STATUSES
from chairside.session import run_concurrently
from chairside.sources import filesystem
from chairside.sources.versions import VersionStore
from chairside.warehouse.model import FACTS, PRIMARY_KEYS, Tables

# Warehouse subdirectory with one empty marker file per database the warehouse is published to.
_DATABASES = "_databases"


def publish_catalog(
    spark: SparkSession, warehouse_dir: str, tables: Tables, database: str
) -> None:
    """Register the latest version of `tables` in `warehouse_dir`, and their KPI views, in a catalog database.

    Objects with the same names are replaced; all others are left untouched. Each later warehouse refresh repoints the
    database to the new version. A session that has already read a table must run `REFRESH TABLE` to see the change.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(
            f"A database name may hold only letters, digits and '_': {database!r}"
        )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    views = view_statements(f"`{database}`")
    version_dir = VersionStore(spark, warehouse_dir).latest()
    existing_views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN `{database}`").collect()
        if not row.isTemporary
    }

    def create_table(name: str, df: DataFrame) -> None:
        qualified_name = f"`{database}`.{name}"
        spark.sql(
            f"DROP {'VIEW' if name in existing_views else 'TABLE'} IF EXISTS {qualified_name}"
        )
        columns_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in df.dtypes
        )
        partition_clause = "PARTITIONED BY (anio, mes)" if name in FACTS else ""
        location = re.sub(r"['\\]", r"\\\g<0>", f"{version_dir}/{name}")
        spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION '{location}'"
        )
        if partition_clause:
            spark.catalog.recoverPartitions(qualified_name)

    def create_view(name: str, statement: str) -> None:
        if name not in existing_views:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.{name}")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {statement}")

    run_concurrently(
        spark, *[partial(create_table, *table) for table in tables.items()]
    )
    run_concurrently(spark, *[partial(create_view, *view) for view in views.items()])
    if database not in list_published_databases(spark, warehouse_dir):
        filesystem.create_file(spark, f"{warehouse_dir}/{_DATABASES}/{database}")


def list_published_databases(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Return the names of the databases the warehouse has been published to."""
    markers = filesystem.glob(
        spark, f"{filesystem.literal(warehouse_dir)}/{_DATABASES}/*"
    )
    return [marker.rpartition("/")[2] for marker in markers]


def view_statements(database: str) -> dict[str, str]:
    """Return the SQL equivalents of `reporting.kpi_views`, since a catalog can only persist views defined in SQL."""

    def revenue_by_dimension_sql(dimension: str) -> str:
        join_key = PRIMARY_KEYS[dimension]
        return f"""(SELECT {join_key}, count(*) AS sales, count(ingreso) AS priced, sum(ingreso) AS revenue
                    FROM {database}.fact_facturacion GROUP BY {join_key}) JOIN {database}.{dimension} USING ({join_key})"""

    def avg_quote_amount_sql(status: str) -> str:
        amount = f"if(estado = '{status}', importe_presupuesto, NULL)"
        return _rounded_ratio_sql(f"sum({amount})", f"count({amount})")

    revenue = "CAST(sum(revenue) AS DECIMAL(28, 2))"
    avg_ticket = _rounded_ratio_sql("sum(revenue)", "sum(priced)")
    accepted = QUOTE_STATUSES.accepted
    rejected = QUOTE_STATUSES.rejected
    delay = "dias_hasta_facturacion"
    return {
        "vw_facturacion_total": f"SELECT sum(ingreso) AS facturacion_total FROM {database}.fact_facturacion",
        "vw_facturacion_mensual": f"""
            SELECT anio, mes, nombre_mes, {revenue} AS facturacion,
                   rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS revenue_rank
            FROM {revenue_by_dimension_sql("dim_fecha")} GROUP BY anio, mes, nombre_mes ORDER BY anio, mes""",
        "vw_ingreso_medio_paciente": f"""
            SELECT nombre_paciente, revenue AS total_ingresos, sales AS num_cobros,
                   {_rounded_ratio_sql("revenue", "priced")} AS ingreso_medio
            FROM {revenue_by_dimension_sql("dim_paciente")}""",
        "vw_ingreso_medio_cita": f"""
            SELECT {_rounded_ratio_sql("sum(ingreso)", "count(ingreso)")} AS ingreso_medio_por_cita
            FROM {database}.fact_facturacion""",
        "vw_ventas_tratamiento": f"""
            WITH sold AS (
                SELECT tratamiento_limpio, sum(sales) AS num_ventas, {revenue} AS ingresos, {avg_ticket} AS ticket_medio
                FROM {revenue_by_dimension_sql("dim_tratamiento_fact")} GROUP BY tratamiento_limpio)
            SELECT tratamiento_limpio, num_ventas, ingresos, {_rounded_ratio_sql("100 * ingresos", "overall")} AS pct_ingresos,
                   ticket_medio
            FROM (SELECT *, (SELECT sum(ingresos) FROM sold) AS overall FROM sold) ORDER BY ingresos DESC NULLS LAST""",
        "vw_tasa_aceptacion": f"""
            SELECT count(*) AS total_presupuestos, count_if(estado = '{accepted}') AS aceptados,
                   count_if(estado = '{rejected}') AS rechazados,
                   {_rounded_ratio_sql("100 * aceptados", "total_presupuestos")} AS tasa_aceptacion,
                   {avg_quote_amount_sql(accepted)} AS precio_medio_aceptados, {avg_quote_amount_sql(rejected)} AS precio_medio_rechazados
            FROM {database}.presupuestos_gold""",
        "vw_estado_citas": f"""
            WITH counted AS (SELECT estado, count(*) AS total FROM {database}.citas_gold GROUP BY estado)
            SELECT estado, total, {_rounded_ratio_sql("100 * total", "overall")} AS porcentaje
            FROM (SELECT *, (SELECT sum(total) FROM counted) AS overall FROM counted)""",
        "vw_pacientes_nuevos": f"""
            SELECT year(first_visit) AS anio, month(first_visit) AS mes, count(*) AS nuevos_pacientes
            FROM (SELECT min(fecha_cita) AS first_visit FROM {database}.citas_gold GROUP BY paciente)
            GROUP BY ALL ORDER BY anio NULLS LAST, mes""",
        "vw_dias_facturacion": f"""
            SELECT {_rounded_ratio_sql(f"sum({delay})", f"count({delay})", places=1)} AS media_dias, avg({delay}) AS media_exacta,
                   median({delay}) AS mediana_dias, min({delay}) AS min_dias, max({delay}) AS max_dias,
                   count_if({delay} = 0) AS facturados_mismo_dia,
                   {_rounded_ratio_sql("100 * facturados_mismo_dia", "count(*)")} AS pct_mismo_dia,
                   count_if({delay} > 30) AS facturados_con_retraso
            FROM {database}.facturas_gold""",
        "vw_ticket_medio_profesional": f"""
            SELECT nombre_completo, {avg_ticket} AS ticket_medio FROM {revenue_by_dimension_sql("dim_profesional")} GROUP BY ALL""",
        "vw_facturacion_profesional": f"""
            SELECT nombre_completo AS profesional, sum(sales) AS num_cobros, {revenue} AS facturacion,
                   {avg_ticket} AS ticket_medio
            FROM {revenue_by_dimension_sql("dim_profesional")} GROUP BY nombre_completo ORDER BY facturacion DESC NULLS LAST""",
    }


def _rounded_ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Build the SQL for `rounded_ratio`, truncating to `places + 1` decimals first to avoid double rounding."""
    scale = 10 ** (places + 1)
    truncated = (
        f"(CAST({numerator} AS DECIMAL(32, 2)) * {scale}) DIV nullif({denominator}, 0)"
    )
    return (
        f"CAST(CAST({truncated} AS DECIMAL(20, 0)) / {scale} AS DECIMAL(18, {places}))"
    )
