"""Dashboard tables: the KPI scorecard and the revenue cube."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chairside.functions.clinic import staff_key, extract_treatment_name
from chairside.functions.dates import month_start
from chairside.functions.numbers import money_sum
from chairside.kpis.acquisition import first_visits
from chairside.kpis.appointments import appointment_loss
from chairside.kpis.billing import billing_delay_range
from chairside.kpis.quotes import quote_acceptance
from chairside.kpis.totals import Totals, build_staff_lookup, totals
from chairside.kpis.treatments import top_treatments_share
from chairside.operators.aggregates import combine_single_rows
from chairside.operators.joins import lookup_join
from chairside.operators.reuse import materialize
from chairside.session import shuffle_partitions

# Cube dimensions and the bit each sets in a row's `level` (grouping ID) when it is rolled up.
CUBE_LEVELS = {"month_start": 4, "professional": 2, "treatment": 1}
_GRAND_TOTAL = sum(CUBE_LEVELS.values())

# Patients above this share of invoice rows, such as the walk-in record, are hot keys and are spread across tasks to
# avoid skew. Fewer than a thousand patients can exceed the threshold, regardless of data volume.
HOT_KEY_SHARE = 0.001

# Tasks for non-hot keys hold two sorts at once, so the partition count grows when rows per task would exceed this.
ROWS_PER_TASK = 250_000


def kpi_scorecard(
    billed: Totals, invoices: DataFrame, quotes: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Build a single-row scorecard from totals and gold tables, with one KPI for each of the six business areas."""
    return combine_single_rows(
        billed.overall().select(F.col("revenue").alias("total_revenue")),
        top_treatments_share(billed.by_treatment(), k=2).toDF("top_two_pct"),
        quote_acceptance(quotes).select(
            F.col("tasa_aceptacion").alias("acceptance_pct")
        ),
        appointment_loss(appointments).select("lost_pct"),
        first_visits(appointments).agg(F.count("first_visit").alias("new_patients")),
        billing_delay_range(invoices).select(
            F.col("media_redondeada").alias("mean_delay_days")
        ),
    )


def revenue_cube(
    invoices: DataFrame, professionals: DataFrame, hot_key_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Aggregate sales, revenue and exact distinct patients by month, professional and treatment, with all subtotals.

    `level` is the grouping ID, which distinguishes a rolled-up dimension from a null value. Each patient is counted in
    only one cell per subtotal, so patient counts are additive and only the aggregated cells are exploded across levels,
    not the patient rows. `hot_key_share` affects only the query plan.
    """
    normalized = invoices.select(
        "id_paciente",
        month_start("fecha_factura").alias("month_start"),
        staff_key("profesional").alias("staff_key"),
        extract_treatment_name("tratamiento").alias("treatment"),
        "importe",
    )
    joined = lookup_join(
        normalized,
        build_staff_lookup(professionals).toDF("staff_key", "professional"),
        ["staff_key"],
    )
    key_counts = materialize(
        invoices.filter(F.isnotnull("id_paciente")).groupBy("id_paciente").count()
    )
    row_count = key_counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = key_counts.filter(F.col("count") > hot_key_share * row_count).collect()
    is_hot_key = F.isnull("id_paciente") | F.col("id_paciente").isin(
        [row.id_paciente for row in hot_keys]
    )

    # Regular keys share one shuffle by patient across all windows. Hot keys are pre-aggregated and shuffled per window.
    hot_totals = totals(
        joined.filter(is_hot_key), "importe", "id_paciente", *CUBE_LEVELS
    ).drop("priced")
    regular_rows = joined.filter(~is_hot_key).select(
        "id_paciente", *CUBE_LEVELS, F.col("importe").alias("revenue")
    )
    num_partitions = max(
        shuffle_partitions(invoices.sparkSession), row_count // ROWS_PER_TASK + 1
    )
    regular_rows = regular_rows.repartition(num_partitions, "id_paciente")
    flagged = _mark_first_cells(hot_totals).unionByName(
        _mark_first_cells(regular_rows).withColumn("sales", F.lit(1))
    )

    count_exprs = [
        F.count(F.when(F.col(f"first_{level}"), F.col("id_paciente")))
        for level in range(_GRAND_TOTAL)
    ]
    # Counting distinct patients per month from two columns uses less memory than a third sort of all rows.
    count_exprs[_grouping_id("month_start")] = F.lit(0)
    monthly_counts = normalized.groupBy("month_start").agg(
        F.count_distinct("id_paciente").alias("patients")
    )
    sum_exprs = (F.sum("sales").alias("sales"), money_sum("revenue").alias("revenue"))
    cells = flagged.groupBy(*CUBE_LEVELS).agg(
        *sum_exprs, F.array(*count_exprs).alias("patients")
    )

    exploded = (
        cells.withColumn("level", F.explode(F.lit(list(range(_GRAND_TOTAL + 1)))))
        .withColumn("patients", F.get("patients", "level"))
        .unionByName(
            monthly_counts.withColumn("level", F.lit(_grouping_id("month_start"))),
            allowMissingColumns=True,
        )
    )
    dims = [
        F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_LEVELS.items()
    ]
    cube = exploded.groupBy("level", *dims).agg(
        *sum_exprs, F.sum("patients").alias("patients")
    )
    total = key_counts.agg(F.count("*")).scalar()
    return cube.withColumn(
        "patients",
        F.when(F.col("level") == _GRAND_TOTAL, total).otherwise(F.col("patients")),
    )


def _grouping_id(*kept: str) -> int:
    """Return the grouping ID that rolls up all dimensions except `kept`."""
    return _GRAND_TOTAL - sum(CUBE_LEVELS[name] for name in kept)


def _mark_first_cells(rows: DataFrame) -> DataFrame:
    """Add `first_<level>` columns that flag each patient's first row within each subtotal.

    Two sort orders cover the six levels that group by professional or treatment. Each window is also partitioned by a
    dimension to avoid skew from the walk-in record.
    """
    by_treatment = Window.partitionBy("id_paciente", "treatment").orderBy("month_start")
    by_professional = Window.partitionBy("id_paciente", "professional").orderBy(
        "treatment", "month_start"
    )
    new_treatment = F.row_number().over(by_treatment) == 1
    new_professional = F.row_number().over(by_professional) == 1
    new_pair = new_professional | _differs_from_previous("treatment", by_professional)
    # This window is not in month order, but there are few enough months to collect. The struct preserves nulls.
    month = F.struct("month_start")
    seen_months = F.collect_set(month).over(
        by_professional.rowsBetween(Window.unboundedPreceding, -1)
    )

    treatment_flags = {
        _grouping_id("treatment"): new_treatment,
        _grouping_id("treatment", "month_start"): new_treatment
        | _differs_from_previous("month_start", by_treatment),
    }
    professional_flags = {
        _grouping_id("professional"): new_professional,
        _grouping_id("professional", "month_start"): ~F.array_contains(
            seen_months, month
        ),
        _grouping_id("professional", "treatment"): new_pair,
        _grouping_id(*CUBE_LEVELS): new_pair
        | _differs_from_previous("month_start", by_professional),
    }
    for flags in (treatment_flags, professional_flags):
        rows = rows.withColumns(
            {f"first_{level}": flag for level, flag in flags.items()}
        )
    return rows


def _differs_from_previous(name: str, window: WindowSpec) -> Column:
    return ~F.lag(name).over(window).eqNullSafe(F.col(name))
