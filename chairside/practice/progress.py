"""Treatment completion rates and durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.numbers import percentage, rounded_ratio
from chairside.functions.text import folded
from chairside.operators.reuse import select_without_pushdown

# Maps each output column to the lowercase status it counts.
COUNTED_STATUSES = {
    "finished": "finalizado",
    "in_progress": "en curso",
    "cancelled": "cancelado",
}


def treatment_progress(treatments: DataFrame) -> DataFrame:
    """Compute the completion rate and days to completion per treatment code from gold treatments.

    A finished treatment counts as `timed` if it has both dates and does not end before it starts. The exact median
    stores one count per distinct duration in days, so its memory use is bounded by the date range.
    """
    status = folded("estado_tratamiento")
    elapsed_days = F.datediff("fecha_fin", "fecha_inicio")
    duration = F.when(
        (status == COUNTED_STATUSES["finished"]) & (elapsed_days >= 0), elapsed_days
    )
    status_counts = {
        name: F.count_if(F.col("status") == status_value)
        for name, status_value in COUNTED_STATUSES.items()
    }
    return (
        select_without_pushdown(
            treatments, "id_tratamiento", status.alias("status"), duration.alias("days")
        )
        .groupBy("id_tratamiento")
        .agg(
            F.count("*").alias("treatments"),
            *[count.alias(name) for name, count in status_counts.items()],
            percentage(status_counts["finished"], F.count("*")).alias("completion_pct"),
            F.count("days").alias("timed"),
            rounded_ratio(F.sum("days"), F.count("days")).alias("mean_days"),
            F.median("days").cast("decimal(18,1)").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )
