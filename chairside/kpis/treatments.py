"""Treatment sales and revenue KPIs. Every function takes totals grouped by `tratamiento_limpio`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.numbers import percentage
from chairside.kpis.totals import MEASURES, average_ticket
from chairside.layouts import MONEY_TOTAL
from chairside.operators.aggregates import grand_totals
from chairside.operators.numbering import with_running_totals


def treatment_sales(treatment_totals: DataFrame) -> DataFrame:
    """Return sales count, revenue, revenue share and average ticket per treatment, highest revenue first."""
    overall = grand_totals(treatment_totals, *MEASURES)
    return treatment_totals.select(
        "tratamiento_limpio",
        F.col("sales").alias("num_ventas"),
        F.col("revenue").alias("ingresos"),
        percentage("revenue", overall["revenue"]).alias("pct_ingresos"),
        average_ticket().alias("ticket_medio"),
    ).orderBy(F.desc_nulls_last("ingresos"))


def best_selling_treatments(treatment_totals: DataFrame) -> DataFrame:
    """Return sales count and revenue per treatment, highest revenue first."""
    return treatment_totals.select(
        "tratamiento_limpio",
        F.col("sales").alias("num_ventas"),
        F.col("revenue").alias("ingresos"),
    ).orderBy(F.desc_nulls_last("ingresos"), "tratamiento_limpio")


def ticket_by_treatment(treatment_totals: DataFrame) -> DataFrame:
    """Return sales count and average ticket per treatment, highest average ticket first."""
    return treatment_totals.select(
        "tratamiento_limpio",
        F.col("sales").alias("num_ventas"),
        average_ticket().alias("ticket_medio"),
    ).orderBy(F.desc_nulls_last("ticket_medio"), "tratamiento_limpio")


def treatment_rankings(treatment_totals: DataFrame) -> DataFrame:
    """Rank treatments by sales count in both descending and ascending order.

    Ranks are computed over distinct sales counts, so n invoice rows produce at most sqrt(2n) rows to rank.
    """
    tie_count = F.col("tied")
    ranks = (
        treatment_totals.groupBy("sales")
        .agg(F.count("*").alias("tied"))
        .select(
            "sales",
            *[
                (F.sum(tie_count).over(Window.orderBy(sort_order)) - tie_count + 1)
                .cast("int")
                .alias(name)
                for name, sort_order in (
                    ("most_sold_rank", F.desc("sales")),
                    ("least_sold_rank", F.asc("sales")),
                )
            ],
        )
    )
    return treatment_totals.join(F.broadcast(ranks), "sales", "left").select(
        F.col("tratamiento_limpio").alias("treatment"),
        "sales",
        "most_sold_rank",
        "least_sold_rank",
    )


def revenue_concentration(treatment_totals: DataFrame) -> DataFrame:
    """Return the cumulative revenue and revenue share of the top k treatments, for every k."""
    revenues = treatment_totals.filter(F.isnotnull("revenue")).select(
        F.col("tratamiento_limpio").alias("treatment"), "revenue"
    )
    with_grand_total = revenues.withColumn(
        "whole", grand_totals(revenues, "revenue")["revenue"]
    )
    sort_order = [F.desc("revenue"), F.asc("treatment")]
    return with_running_totals(
        with_grand_total, sort_order, k=F.lit(1), top_revenue=F.col("revenue")
    ).select(
        F.col("k").cast("int"),
        "treatment",
        "revenue",
        F.col("top_revenue").cast(MONEY_TOTAL),
        percentage("top_revenue", "whole").alias("top_share_pct"),
    )


def top_treatments_share(treatment_totals: DataFrame, k: int) -> DataFrame:
    """Return the combined revenue share of the top `k` treatments as a single row."""
    revenues = treatment_totals.select("revenue")
    top_k_total = (
        revenues.orderBy(F.desc_nulls_last("revenue"))
        .limit(k)
        .agg(F.sum("revenue").alias("revenue"))
    )
    return top_k_total.select(
        percentage("revenue", grand_totals(revenues, "revenue")["revenue"]).alias(
            "share_pct"
        )
    )
