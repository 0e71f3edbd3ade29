"""Full refresh of the warehouse.

A refresh builds all fourteen tables in a new version folder and publishes them atomically once their key
constraints pass. Readers never see a mix of two refreshes, and a failed or interrupted one changes nothing.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.functions.numbers import MoneyFormat, money_sum
from chairside.kpis.months import year_and_month
from chairside.layouts import INT, MONEY, SILVER_TABLE_SPECS, build_schema
from chairside.operators.aggregates import with_labels, union_all
from chairside.plans import catalog
from chairside.plans.silver import SilverStore
from chairside.quality import audits, constraints
from chairside.session import run_concurrently
from chairside.sources.tables import (
    read_checked_table,
    read_folder,
    read_folders,
    store,
)
from chairside.sources.versions import VersionStore
from chairside.warehouse.model import (
    DIMENSIONS,
    FACTS,
    GOLD_TABLES,
    LAYERS,
    REFERENCED_DIMENSIONS,
    PRIMARY_KEYS,
    Tables,
    get_refresh_builders,
)

# Audit report published with the tables: silver values that are too long or become null during cleaning.
UNREADABLE_VALUES = "unreadable_values"

# The column whose sum serves as a table's control total.
CONTROL_AMOUNTS = {
    "facturas_gold": "importe",
    "cobros_gold": "total_cobro",
    "fact_facturacion": "ingreso",
    "fact_cobros": "ingreso",
}


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str, quote_format: MoneyFormat
) -> Tables:
    """Refresh the warehouse at `output` from a folder of silver Parquet tables, and return its tables."""
    validated_dfs = run_concurrently(
        spark,
        *[
            partial(read_checked_table, spark, data_dir, spec)
            for spec in SILVER_TABLE_SPECS
        ],
    )
    return _refresh(
        spark,
        {spec.name: df for spec, df in zip(SILVER_TABLE_SPECS, validated_dfs)},
        output,
        quote_format,
    )


def build_warehouse_from_exports(
    spark: SparkSession, landing: str, output: str, quote_format: MoneyFormat
) -> Tables:
    """Load the CSV exports in `landing` into `<output>/silver`, then refresh the warehouse at `output`."""
    silver_store = SilverStore(spark, f"{output}/silver")
    silver_store.replace_from(landing)
    return _refresh(spark, silver_store.tables(), output, quote_format)


def open_warehouse(spark: SparkSession, path: str) -> Tables:
    """Read the latest published tables. Fact tables include their partition columns `anio` and `mes`."""
    folder = VersionStore(spark, path).latest()
    tables = {
        name: read_folder(spark, f"{folder}/{name}")
        for name in (*GOLD_TABLES, *DIMENSIONS)
    }
    return tables | {name: _read_fact(spark, folder, name) for name in FACTS}


def publish_warehouse_catalog(spark: SparkSession, path: str, database: str) -> None:
    """Register the warehouse at `path` and its KPI views permanently in `database`; refreshes keep them current."""
    catalog.publish_catalog(spark, path, open_warehouse(spark, path), database)


def key_violations(tables: Tables) -> DataFrame:
    """Return the values that violate any of the star schema's five primary and eight foreign keys."""
    violations = []
    for dimension, key in PRIMARY_KEYS.items():
        pk_violations = constraints.check_primary_key(tables[dimension], key)
        violations.append(
            with_labels(pk_violations, table_name=dimension, column_name=key)
        )
    facts = union_all(with_labels(tables[name], table_name=name) for name in FACTS)
    for dimension in REFERENCED_DIMENSIONS:
        key = PRIMARY_KEYS[dimension]
        orphans = constraints.check_foreign_key(
            facts, key, tables[dimension].select(key), by=["table_name"]
        )
        fk_violations = orphans.select(
            "table_name", F.col("value").cast("string").alias("key_value"), "row_count"
        )
        violations.append(with_labels(fk_violations, column_name=key))
    return union_all(violations)


def control_totals(tables: Tables) -> DataFrame:
    """Return each table's `row_count` and, for tables in `CONTROL_AMOUNTS`, its total `amount`."""
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            money_sum(CONTROL_AMOUNTS.get(name, F.lit(None).cast(MONEY))).alias(
                "amount"
            ),
        )
        for name, table in tables.items()
    )


def _refresh(
    spark: SparkSession, silver_tables: Tables, output: str, quote_format: MoneyFormat
) -> Tables:
    builders = get_refresh_builders(quote_format)
    built_tables = {}
    with VersionStore(spark, output).write() as folder:

        def build_table(name: str) -> DataFrame:
            table = builders[name]({**silver_tables, **built_tables})
            return (
                _write_fact(table, folder, name)
                if name in FACTS
                else store(table, f"{folder}/{name}")
            )

        def build_star_schema() -> None:
            for layer in LAYERS:
                built_tables.update(
                    zip(
                        layer,
                        run_concurrently(
                            spark, *[partial(build_table, name) for name in layer]
                        ),
                    )
                )
            constraints.require_no_violations(
                key_violations(built_tables), "The keys of the star"
            )

        def report_unreadable_values() -> None:
            store(
                audits.check_types_and_lengths(silver_tables, quote_format),
                f"{folder}/{UNREADABLE_VALUES}",
            )

        run_concurrently(spark, build_star_schema, report_unreadable_values)
    for database in catalog.list_published_databases(spark, output):
        if spark.catalog.databaseExists(database):
            catalog.publish_catalog(spark, output, built_tables, database)
    return built_tables


def _write_fact(fact_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a fact table partitioned by year and month, and read it back.

    Rebalancing gives each month few, evenly sized files and splits a month that is too large for one task.
    """
    with_partition_cols = fact_df.select("*", *year_and_month("fecha"))
    with_partition_cols.hint("rebalance", "anio", "mes").write.partitionBy(
        "anio", "mes"
    ).parquet(f"{folder}/{name}")
    return _read_fact(fact_df.sparkSession, folder, name)


def _read_fact(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a fact table with its declared schema, since an empty partitioned table has no file to infer one from."""
    schema = StructType([*FACTS[name], *build_schema(anio=INT, mes=INT)])
    return read_folders(spark, schema, [f"{folder}/{name}"])
