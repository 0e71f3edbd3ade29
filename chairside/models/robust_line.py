"""Least absolute deviations (LAD) regression, which is robust to outliers.

Follows Park and Klabjan, "An aggregate and iterative disaggregate algorithm with proven optimality in machine
learning" (2016). Each pass groups the points into cells that no previous candidate line crosses. The cell
centroids give the exact error of those lines and a lower bound for any other line, so fitting the centroids
yields both the next candidate and a bound on the optimality gap. It converges in a few passes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.numbers import log_scale_bucket
from chairside.operators.reuse import materialize

# Bucket x around its median and residuals around zero. The number of cells is bounded by the buckets rather than
# the row count: about 20,000 for ages and invoice amounts.
X_RESOLUTION = 64
RESIDUAL_RESOLUTION = 8
RESIDUAL_UNIT = 0.01

MAX_PASSES = 50


class Line(NamedTuple):
    slope: float
    intercept: float


def fit_robust_line(
    df: DataFrame, x: str, y: str, tolerance: float = 1e-5
) -> DataFrame:
    """Fit a LAD line and return one row with the complete-row count `n`, `slope`, `intercept` and `mae`.

    The mean absolute error is within a relative `tolerance` of the optimum. All columns except `n` are null
    if there are fewer than two distinct x values.
    """
    pairs = df.select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    ).dropna()
    points = materialize(pairs.groupBy("x", "y").agg(F.count("*").alias("weight")))
    stats = points.agg(
        (F.min("x") < F.max("x")).alias("x_varies"),
        F.percentile_approx("x", 0.5).alias("x"),
        F.percentile_approx("y", 0.5).alias("y"),
    ).first()
    line = (
        _search_best_line(points, stats.x, Line(0.0, stats.y), tolerance)
        if stats.x_varies
        else (None, None)
    )

    slope, intercept = (F.lit(value).cast("double") for value in line)
    weight = F.col("weight")
    return points.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        (
            F.sum(weight * F.abs(F.col("y") - intercept - slope * F.col("x")))
            / F.sum(weight)
        ).alias("mae"),
    )


def _search_best_line(
    points: DataFrame, x_centre: float, initial_line: Line, tolerance: float
) -> Line:
    candidates = [initial_line]
    for _ in range(MAX_PASSES):
        cells = _Cells.summarise(points, x_centre, candidates)
        best = min(candidates, key=cells.error)
        candidate = cells.fit(best.slope)
        if cells.error(best) <= cells.error(candidate) * (1 + tolerance) + tolerance:
            return best
        candidates.append(candidate)
    raise RuntimeError(f"The line did not settle within {MAX_PASSES} passes")


class _Cells(NamedTuple):
    """The centroid and total weight of each cell."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    @classmethod
    def summarise(
        cls, points: DataFrame, x_centre: float, candidates: list[Line]
    ) -> "_Cells":
        x = F.col("x")
        y = F.col("y")
        weight = F.col("weight")
        residuals = [y - line.intercept - line.slope * x for line in candidates]
        cells = points.groupBy(
            log_scale_bucket(x - x_centre, X_RESOLUTION),
            log_scale_bucket(residuals[-1] / RESIDUAL_UNIT, RESIDUAL_RESOLUTION),
            *[F.signum(residual).cast("int") for residual in residuals[:-1]],
        ).agg(
            (F.sum(weight * x) / F.sum(weight)).alias("x"),
            (F.sum(weight * y) / F.sum(weight)).alias("y"),
            F.sum(weight).alias("weight"),
        )
        return cls(
            *[
                column.to_numpy()
                for column in cells.select(*cls._fields).toArrow().columns
            ]
        )

    def error(self, line: Line) -> float:
        return float(
            np.average(
                np.abs(self.y - line.intercept - line.slope * self.x),
                weights=self.weight,
            )
        )

    def fit(self, initial_slope: float) -> Line:
        return self._best_with(
            _minimise_convex(
                lambda slope: self.error(self._best_with(slope)), initial_slope
            )
        )

    def _best_with(self, slope: float) -> Line:
        """Return the best line for a fixed slope. Its intercept is the weighted median of `y - slope * x`."""
        residuals = self.y - slope * self.x
        order = np.argsort(residuals)
        median_index = np.searchsorted(
            np.cumsum(self.weight[order]), self.weight.sum() / 2
        )
        return Line(slope, float(residuals[order[median_index]]))


def _minimise_convex(
    objective: Callable[[float], float], start: float, iterations: int = 70
) -> float:
    """Bracket the minimum by doubling the search radius, then refine it with ternary search."""
    radius = 1.0
    while any(
        objective(start + sign * radius) < objective(start + sign * radius / 2)
        for sign in (-1, 1)
    ):
        radius *= 2
    low, high = start - radius, start + radius
    for _ in range(iterations):
        third = (high - low) / 3
        if objective(low + third) < objective(high - third):
            high -= third
        else:
            low += third
    return (low + high) / 2
