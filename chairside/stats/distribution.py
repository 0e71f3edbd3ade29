"""Summary statistics, histograms and Gaussian kernel density estimates for numeric columns."""

import math
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chairside.functions.numbers import count_sum, rounded_ratio
from chairside.layouts import MONEY
from chairside.operators.aggregates import union_all, value_counts
from chairside.operators.quantiles import exact_quantiles
from chairside.operators.reuse import materialize
from chairside.session import shuffle_partitions

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Beyond this many bandwidths the kernel underflows to exactly 0.0, so truncating it does not affect the sums.
KERNEL_CUTOFF = 39

# Binning values at this resolution changes the density by less than 0.2%.
CELLS_PER_BANDWIDTH = 64

# Densities below this are rounding noise and are reported as 0.
DENSITY_FLOOR = 1e-15


class Distribution:
    """The distribution of non-null values in an integer or decimal column.

    The input is scanned once to count each distinct value. All statistics are exact and are computed from
    those counts, which are never collected to the driver.
    """

    def __init__(self, df: DataFrame, column: str, counted: bool = False) -> None:
        self.column = column
        self.counts = (
            df
            if counted
            else materialize(value_counts(df.filter(F.isnotnull(column)), column))
        )

    @classmethod
    def of_each(cls, df: DataFrame, *columns: str) -> list["Distribution"]:
        """Build distributions for several columns of the same type in a single scan."""
        values = df.unpivot([], list(columns), "name", "amount").filter(
            F.isnotnull("amount")
        )
        counts = materialize(value_counts(values, "amount", by=["name"]))
        return [
            cls(counts.filter(F.col("name") == name).drop("name"), name, counted=True)
            for name in columns
        ]

    def describe(self) -> DataFrame:
        """Return one row of summary statistics.

        Includes count, mean, sample standard deviation and variance, minimum, maximum, interpolated quartiles,
        and the mean and median rounded to cents.
        """
        quartiles = exact_quantiles(self.counts, **QUARTILES)
        summary = self._moments().withColumn(
            "quartiles", quartiles.select(F.struct("*")).scalar()
        )
        return summary.select(
            F.lit(self.column).alias("column_name"),
            "n",
            (F.col("total").cast("double") / F.col("n")).alias("mean"),
            F.sqrt("variance").alias("stddev"),
            "variance",
            F.col("minimum").cast("double"),
            *[
                F.col("quartiles")[name].cast("double").alias(name)
                for name in quartiles.columns
            ],
            F.col("maximum").cast("double"),
            rounded_ratio("total", "n").alias("mean_marker"),
            F.col("quartiles.median").cast(MONEY).alias("median_marker"),
        )

    def histogram(self, bins: int = 50) -> DataFrame:
        """Return equal-width bins from minimum to maximum, including empty bins, normalized to unit area.

        Binning uses exact arithmetic and inclusive lower edges. A constant column yields one bin with null density.
        """
        n, low, high = self.counts.agg(
            count_sum("frequency"), F.min("value"), F.max("value")
        ).first()
        if low == high:
            bins = min(n, 1)
            low = low or 0
            width = 0.0
            bin_no = F.lit(1)
        else:
            width = float(high - low) / bins
            bin_no = F.least(
                F.call_function("div", (F.col("value") - low) * bins, F.lit(high - low))
                + 1,
                F.lit(bins),
            )

        binned = self.counts.select(bin_no.alias("id"), "frequency")
        all_bins = self.counts.sparkSession.range(1, bins + 1, numPartitions=1)
        frequencies = (
            union_all([binned, all_bins])
            .groupBy("id")
            .agg(count_sum("frequency").alias("frequency"))
        )
        return frequencies.select(
            F.col("id").cast("int").alias("bin_no"),
            (float(low) + (F.col("id") - 1) * width).alias("lower_edge"),
            (float(low) + F.col("id") * width).alias("upper_edge"),
            "frequency",
            F.try_divide("frequency", F.lit(n * width)).alias("density"),
        )

    def density(self, num_points: int = 500) -> DataFrame:
        """Estimate the kernel density on a uniform grid from min to max; empty with fewer than two distinct values."""
        grid = _Grid.over(self._moments().first(), num_points)
        offset = (F.col("value") - grid.minimum).cast("double")
        return grid.density(self.counts.select(offset.alias("offset"), "frequency"))

    def _moments(self) -> DataFrame:
        value = F.col("value")
        frequency = F.col("frequency")
        n = count_sum(frequency)
        total = F.sum(value * frequency)
        deviations = self.counts.withColumn(
            "deviation", (value - self.counts.agg(total / n).scalar()).cast("double")
        )
        return deviations.agg(
            n.alias("n"),
            total.alias("total"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.try_divide(F.sum(frequency * F.col("deviation") ** 2), n - 1).alias(
                "variance"
            ),
        )


def approx_density(df: DataFrame, column: str, num_points: int = 500) -> DataFrame:
    """Approximate `Distribution.density` to within 1% of its peak, for high-cardinality columns.

    Nearby values are binned and averaged before the shuffle, so the shuffle size depends on the bandwidth
    rather than on the number of distinct values.
    """
    values = df.filter(F.isnotnull(column))
    moments = values.agg(
        F.count("*").alias("n"),
        F.min(column).alias("minimum"),
        F.max(column).alias("maximum"),
        F.var_samp(column).alias("variance"),
    )
    grid = _Grid.over(moments.first(), num_points)
    offset = F.col(column).cast("double") - float(grid.minimum)
    binned = values.groupBy(F.floor(offset * (CELLS_PER_BANDWIDTH / grid.bandwidth)))
    return grid.density(
        binned.agg(F.avg(offset).alias("offset"), F.count("*").alias("frequency"))
    )


def approx_quartiles(
    df: DataFrame, column: str, by: str, rank_error: float = 0.001
) -> DataFrame:
    """Return each group's exact count, min and max, with approximate quartiles from a fixed-size mergeable sketch."""
    percentiles = F.percentile_approx(
        column, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    groups = df.filter(F.isnotnull(column)).groupBy(by)
    summary = groups.agg(
        F.count("*").alias("n"),
        F.min(column).alias("minimum"),
        F.max(column).alias("maximum"),
        percentiles.alias("quartiles"),
    )
    # Clamp to the exact range: the sketch stores doubles, so very large values can round to just outside it.
    quartiles = [
        F.least(F.greatest(F.col("quartiles")[index], "minimum"), "maximum").alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return summary.select(by, "n", "minimum", *quartiles, "maximum")


@dataclass(frozen=True)
class _Grid:
    """A uniform evaluation grid from the minimum to the maximum of `n` values."""

    points: int
    n: int = 1
    minimum: Decimal = Decimal(0)
    maximum: Decimal = Decimal(1)
    variance: float = 1.0

    @classmethod
    def over(cls, moments: Row, num_points: int) -> "_Grid":
        if not moments.variance:
            return cls(points=0)
        return cls(
            num_points, moments.n, moments.minimum, moments.maximum, moments.variance
        )

    @cached_property
    def bandwidth(self) -> float:
        """The kernel bandwidth according to Scott's rule."""
        return math.sqrt(self.variance) * self.n**-0.2

    def density(self, values: DataFrame) -> DataFrame:
        """Evaluate the kernel density at each grid point, given each value's `offset` from the min and `frequency`."""
        step = float(self.maximum - self.minimum) / max(self.points - 1, 1)
        cutoff_radius = KERNEL_CUTOFF * self.bandwidth
        offset, point = F.col("offset"), F.col("id")
        first_point = F.greatest(F.ceil((offset - cutoff_radius) / step), F.lit(0))
        last_point = F.least(
            F.floor((offset + cutoff_radius) / step), F.lit(self.points - 1)
        )
        distance = (point * step - offset) / self.bandwidth
        # The input is small but compute-heavy, so repartition it for full parallelism.
        kernels = (
            values.repartition(shuffle_partitions(values.sparkSession), "offset")
            .withColumn(
                "id",
                F.explode(
                    F.when(
                        first_point <= last_point, F.sequence(first_point, last_point)
                    )
                ),
            )
            .select(
                "id",
                (F.col("frequency") * F.exp(distance * distance / -2)).alias("kernel"),
            )
        )
        all_points = values.sparkSession.range(self.points, numPartitions=1)
        kernel_sums = (
            union_all([kernels, all_points])
            .groupBy("id")
            .agg(F.sum("kernel").alias("kernel"))
        )

        density = F.col("kernel") / (self.n * self.bandwidth * math.sqrt(2 * math.pi))
        x = F.when(point == self.points - 1, float(self.maximum)).otherwise(
            float(self.minimum) + point * step
        )
        return kernel_sums.select(
            (point + 1).cast("int").alias("point_no"),
            x.alias("x"),
            F.when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
        )
