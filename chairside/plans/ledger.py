"""Incrementally load the ledger star schema. Constraints are checked and reported, but not enforced."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.layouts import BIGINT, LEGACY_TABLE_SPECS, QUOTATIONS, TEXT, build_schema
from chairside.ledger import model
from chairside.ledger.store import LedgerStar, Load, in_batches
from chairside.operators.aggregates import with_labels, union_all
from chairside.operators.joins import lookup_join
from chairside.quality import audits
from chairside.quality.constraints import check_foreign_key
from chairside.session import run_concurrently
from chairside.sources.tables import StoredTable, read_checked_table, replace_table
from chairside.warehouse.model import Tables

INPUT_FINDINGS_SCHEMA = build_schema(
    problem=TEXT,
    table_name=TEXT,
    row_id=TEXT,
    column_name=TEXT,
    status=TEXT,
    row_count=BIGINT,
)


def load_ledger_star(
    spark: SparkSession, data_dir: str, output: str, *loads: Load
) -> DataFrame:
    """Merge `loads` in order into the star schema at `output`; return each table's `row_count` and `orphan_rows`.

    Alongside the six tables, this maintains `quarantine`, `input_findings` for all data loaded so far, and
    `foreign_key_violations` for the whole schema. Orphan rows are retained, since their parent may arrive in a later
    batch. Loading is idempotent: overlapping, repeated or retried loads give the same result as a single load.
    """
    input_specs = (*LEGACY_TABLE_SPECS, QUOTATIONS)
    input_dfs = run_concurrently(
        spark,
        *[partial(read_checked_table, spark, data_dir, spec) for spec in input_specs],
    )
    tables = {spec.name: df for spec, df in zip(input_specs, input_dfs)}

    star = LedgerStar(spark, output)

    def merge_in_order(spec: model.MergeTableSpec) -> None:
        for load in loads:
            star.merge(spec, tables, load)

    merge_tasks = [partial(merge_in_order, spec) for spec in model.STAR_TABLES]
    run_concurrently(
        spark,
        partial(_audit_inputs, input_findings(spark, output), tables, *loads),
        *merge_tasks,
    )

    star_tables = {spec.name: star.table(spec).read() for spec in model.STAR_TABLES}
    child_df = union_all(
        with_labels(star_tables[spec.name], table_name=spec.name)
        for spec in (model.DIM_APPOINTMENT, model.FACT_LEDGER)
    ).select("table_name", *model.FOREIGN_KEYS)
    violations_df = replace_table(
        _foreign_key_violations(child_df, star_tables),
        f"{output}/foreign_key_violations",
    )

    row_count_dfs = [
        with_labels(df.agg(F.count("*").alias("rows")), table_name=name)
        for name, df in star_tables.items()
    ]
    return (
        union_all([*row_count_dfs, _find_orphan_rows(child_df, violations_df)])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if(F.isnull("rows")).alias("orphan_rows"),
        )
    )


def input_findings(spark: SparkSession, output: str) -> StoredTable:
    """The missing values, repeated ids and unknown statuses in the input rows loaded into the star at `output`."""
    return StoredTable(spark, f"{output}/input_findings", INPUT_FINDINGS_SCHEMA)


def _audit_inputs(findings: StoredTable, tables: Tables, *loads: Load) -> None:
    """Audit all batches loaded so far together, since duplicate IDs can span batches."""
    legacy_tables = {spec.name: tables[spec.name] for spec in LEGACY_TABLE_SPECS}
    loaded_batches = findings.deliveries().union(
        *[load.numbers_in(*legacy_tables.values()) for load in loads]
    )
    loaded_batches |= {QUOTATIONS.name for load in loads if load.quotes}
    loaded_tables = {
        name: df.filter(in_batches(loaded_batches))
        for name, df in legacy_tables.items()
    }
    loaded_tables[QUOTATIONS.name] = tables[QUOTATIONS.name].filter(
        F.lit(QUOTATIONS.name in loaded_batches)
    )
    key_violations_df = audits.check_primary_keys(
        loaded_tables, only=["legacy_invoices", "legacy_appointments", "quotations"]
    )
    finding_dfs = [
        with_labels(
            audits.check_required_values(loaded_tables), problem="missing value"
        ),
        with_labels(
            key_violations_df.withColumnRenamed("key_value", "row_id"),
            problem="blank or repeated id",
        ),
        with_labels(
            audits.check_allowed_statuses(loaded_tables), problem="unknown status"
        ),
    ]
    findings.replace(union_all(finding_dfs).fillna({"row_count": 1}), loaded_batches)


def _foreign_key_violations(child_df: DataFrame, star_tables: Tables) -> DataFrame:
    violation_dfs = []
    for column, parent in model.FOREIGN_KEYS.items():
        missing_keys_df = check_foreign_key(
            child_df,
            column,
            star_tables[parent.name].select(*parent.key),
            by=["table_name"],
        )
        violation_dfs.append(
            with_labels(
                missing_keys_df.withColumn("value", F.col("value").cast("string")),
                column_name=column,
            )
        )
    return union_all(violation_dfs)


def _find_orphan_rows(child_df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Return the `table_name` of each row with at least one foreign key violation."""
    flagged_df = child_df
    for column in model.FOREIGN_KEYS:
        column_violations_df = violations_df.filter(F.col("column_name") == column)
        missing_keys_df = column_violations_df.select(
            F.col("value").try_cast(child_df.schema[column].dataType).alias(column)
        ).distinct()
        flagged_df = lookup_join(
            flagged_df,
            missing_keys_df.withColumn(f"no_{column}", F.lit(True)),
            [column],
            base=child_df,
        )
    return flagged_df.filter(
        F.coalesce(*[f"no_{column}" for column in model.FOREIGN_KEYS])
    ).select("table_name")
