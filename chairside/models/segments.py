"""Patient segmentation by age, frequency and spend, for loyalty and marketing campaigns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import patient_key
from chairside.kpis.totals import totals
from chairside.operators.reuse import materialize
from chairside.session import run_concurrently
from chairside.warehouse.dimensions import known_ages

# Grid cell width as a fraction of each feature's scale. Patients in a cell become one weighted training point. The
# scale is the smaller of the standard deviation and interdecile range, so an outlier cannot make the grid too coarse.
CELL_WIDTH = 1 / 16

# k-means converges to local optima, so run it once per seed and keep the lowest-cost result.
SEEDS = (1, 2, 3, 4)

_FEATURES = ("z_age", "z_sales", "z_revenue")


def patient_segments(
    invoices: DataFrame, patients: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Assign a k-means `segment` to each patient with a known age and positive revenue in the gold tables.

    The features are age and the logarithms of sales and revenue, each standardised.
    """
    patient_totals = totals(
        invoices, "importe", "id_paciente", patient_id=patient_key("id_paciente")
    )
    customers = patient_totals.filter(F.col("revenue") > 0).join(
        known_ages(patients), "id_paciente"
    )
    points = _standardise(
        materialize(customers.select("patient_id", "age", "sales", "revenue"))
    )

    distances = F.array(
        *[
            sum(
                (F.col(name) - coordinate) ** 2
                for name, coordinate in zip(_FEATURES, centre)
            )
            for centre in _find_centres(points, num_segments)
        ]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumn("segment", nearest_index.cast("int")).drop(*_FEATURES)


def _standardise(customers: DataFrame) -> DataFrame:
    raw = dict(zip(_FEATURES, (F.col("age"), F.log("sales"), F.log("revenue"))))
    moments = customers.agg(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in raw.values()]
    ).first()
    return customers.withColumns(
        {
            name: (raw[name] - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(raw, moments)
        }
    )


def _find_centres(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return cluster centres in ascending order, so segment numbers do not depend on which seed is selected."""
    deciles = points.agg(
        *[F.percentile_approx(name, [0.1, 0.9]) for name in _FEATURES]
    ).first()
    if not deciles[0]:
        return [[0.0] * len(_FEATURES)]
    scales = [min(high - low, 1.0) or 1.0 for low, high in deciles]
    cells = _weighted_cells(points, scales)

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="weight",
            maxIter=100,
            tol=2e-3 * min(scales),
        ).fit(cells)
        return model.summary.trainingCost, sorted(
            centre.tolist() for centre in model.clusterCenters()
        )

    return min(
        run_concurrently(points.sparkSession, *[partial(fit, seed) for seed in SEEDS])
    )[1]


def _weighted_cells(points: DataFrame, scales: list[float]) -> DataFrame:
    cell_key = [
        F.rint(F.col(name) / (CELL_WIDTH * scale))
        for name, scale in zip(_FEATURES, scales)
    ]
    cells = points.groupBy(*cell_key).agg(
        array_to_vector(F.array(*[F.avg(name) for name in _FEATURES])).alias(
            "features"
        ),
        F.count("*").alias("weight"),
    )
    return materialize(cells.select("features", "weight"))
