"""Simple linear regression steps: impute, split, fit, predict and evaluate."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.numbers import count_sum
from chairside.operators.aggregates import expand_copies, value_counts
from chairside.operators.quantiles import exact_quantiles

TEST_FRACTION = 0.2
SEED = 42

_HASH_RANGE = 2**32


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in `column` with its exact median over all rows, and flag those rows as `imputed`."""
    return impute(df, column, median_from_counts(value_counts(df, column)))


def median_from_counts(counts_df: DataFrame) -> float | None:
    """Return the exact median from a table of each distinct `value` and its `frequency`, or None if all are null."""
    return exact_quantiles(counts_df, median=0.5).first().median


def impute(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Fill nulls in `column` with `value`, and flag those rows as `imputed`."""
    filled = F.coalesce(F.col(column).cast("double"), F.lit(value).cast("double"))
    return df.withColumns({"imputed": F.isnull(column), column: filled})


def split_by_key(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_test` based on the MD5 of "<seed>:<key>", so rows with the same key fall in the same split.

    The first eight hex digits determine the split, so any tool can reproduce it. Null keys hash as empty strings.
    """
    digest = F.md5(F.concat_ws("", F.lit(f"{seed}:"), key))
    return df.withColumn(
        "is_test",
        F.substring(digest, 1, 8) <= f"{math.ceil(test_share * _HASH_RANGE) - 1:08x}",
    )


def split_rows(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_test` based on a per-row hash that does not depend on row order or partitioning.

    Duplicate rows are numbered before hashing; otherwise a large group of them would all fall in the same split.
    """
    numbered_df = expand_copies(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "_copies"
    )
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *numbered_df.columns), F.lit(_HASH_RANGE))
    return numbered_df.withColumn("is_test", row_hash < test_share * _HASH_RANGE).drop(
        "copy_no"
    )


def fit_linear(train_df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with `train_rows` and the least-squares `slope` and `intercept` (both null unless x varies)."""
    x_varies = F.min(x) < F.max(x)
    return train_df.agg(
        F.count("*").alias("train_rows"),
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
    )


def fit_linear_to_totals(
    totals_df: DataFrame, x: str, origin: float = 0.0
) -> DataFrame:
    """Compute `fit_linear` from pre-aggregated groups, each with one x, a count (`rows`) and a sum of y (`total`).

    x is centred on `origin`. A central value, such as the median of x, avoids catastrophic cancellation.
    """
    count = F.col("rows")
    sum_y = F.col("total").cast("double")
    offset = F.col(x) - origin
    mean_offset = F.sum(count * offset) / F.sum(count)
    mean_y = F.sum(sum_y) / F.sum(count)
    ss_xx = F.sum(count * offset * offset) - mean_offset * F.sum(count * offset)
    slope = F.when(
        F.min(x) < F.max(x),
        F.try_divide(F.sum(offset * sum_y) - mean_offset * F.sum(sum_y), ss_xx),
    )
    return totals_df.filter(count > 0).agg(
        count_sum("rows").alias("train_rows"),
        slope.alias("slope"),
        (mean_y - slope * (origin + mean_offset)).alias("intercept"),
    )


def predict_linear(df: DataFrame, model_df: DataFrame, x: str) -> DataFrame:
    """Add a `prediction` column using the coefficients from `fit_linear`."""
    coefficients = model_df.select(F.struct("slope", "intercept")).scalar()
    return df.withColumn(
        "prediction", coefficients["intercept"] + coefficients["slope"] * F.col(x)
    )


def regression_metrics(predictions_df: DataFrame, y: str) -> DataFrame:
    """Return one row with `test_rows`, `r2`, `mae`, `mse` and `rmse` for `prediction`. R2 is null if y is constant."""
    residual = F.col(y).cast("double") - F.col("prediction")
    mse = F.avg(residual * residual)
    return predictions_df.agg(
        F.count("*").alias("test_rows"),
        F.when(F.min(y) < F.max(y), 1 - F.try_divide(mse, F.var_pop(y))).alias("r2"),
        F.avg(F.abs(residual)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )
