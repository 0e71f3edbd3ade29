from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from chairside.kpis.queries import approx_active_patients
from chairside.kpis.sql import EXACT_ACTIVE_PATIENTS
from chairside.stats import queries, regression
from chairside.stats.distribution import Distribution, approx_density
from chairside.stats.profile import preview
from chairside.stats.sql import AGE_OBSERVATIONS, AMOUNTS_PER_TREATMENT, REVENUE_DENSITY
from tests.support import assert_same_rows, create_df, sort_rows, rows_of, run_sql


def create_amounts_df(spark, *values):
    return create_df(
        spark, "amount decimal(18,2)", [(value and Decimal(value),) for value in values]
    )


def test_single_value_has_null_stddev_one_bin_and_empty_density(spark):
    distribution = Distribution(create_amounts_df(spark, "12.50", None), "amount")
    summary = distribution.describe().first()
    assert (summary.n, summary.median, summary.stddev) == (1, 12.5, None)
    assert rows_of(distribution.histogram()) == [(1, 12.5, 12.5, 1, None)]
    assert distribution.density().isEmpty()


def test_constant_values_have_empty_density(spark):
    constant_df = create_amounts_df(spark, *["0.10"] * 7)
    assert Distribution(constant_df, "amount").density().isEmpty()
    assert approx_density(constant_df, "amount").isEmpty()


def test_values_on_bin_edges_are_binned_exactly(spark):
    bin_edges_df = create_amounts_df(
        spark, *[str(Decimal("0.07") * step) for step in range(51)]
    )
    bins = sorted(Distribution(bin_edges_df, "amount").histogram().collect())
    assert [row.frequency for row in bins] == [1] * 49 + [2]
    assert sum(
        row.density * (row.upper_edge - row.lower_edge) for row in bins
    ) == pytest.approx(1)


def test_markers_round_half_away_from_zero(spark):
    summary = (
        Distribution(create_amounts_df(spark, "-1.00", "-1.01"), "amount")
        .describe()
        .first()
    )
    assert summary.mean_marker == summary.median_marker == Decimal("-1.01")


def test_preview_returns_first_rows_in_sort_order(spark):
    rows = preview(
        create_amounts_df(spark, None, "3", "1", "2"), ["amount"], rows=2
    ).collect()
    assert [row.amount for row in rows] == [1, 2]


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir):
    exact = np.array(sort_rows(run_sql(data_dir, REVENUE_DENSITY)[1])).reshape(-1, 3)
    actual = np.array(rows_of(queries.approx_revenue_density(spark, data_dir))).reshape(
        -1, 3
    )
    assert actual[:, :2] == pytest.approx(exact[:, :2])
    assert actual[:, 2] == pytest.approx(
        exact[:, 2], abs=0.01 * exact[:, 2].max(initial=0)
    )


def test_approx_quartile_rank_error_is_within_one_percent(spark, data_dir):
    amounts_by_treatment = dict(run_sql(data_dir, AMOUNTS_PER_TREATMENT)[1])
    rows = queries.approx_revenue_quartiles(spark, data_dir).collect()
    assert sorted(row.treatment for row in rows) == sorted(amounts_by_treatment)
    for row in rows:
        values = amounts_by_treatment[row.treatment]
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            min(values),
            max(values),
        )
        assert row.minimum <= row.q25 <= row.median <= row.q75 <= row.maximum
        for probability, estimate in (
            (0.25, row.q25),
            (0.5, row.median),
            (0.75, row.q75),
        ):
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * row.n + 1
            )
            assert (
                sum(value > estimate for value in values)
                <= (1.01 - probability) * row.n + 1
            )


def test_approx_patient_counts_are_within_five_percent(spark, data_dir):
    exact = sort_rows(run_sql(data_dir, EXACT_ACTIVE_PATIENTS)[1])
    expected = [
        (*period, pytest.approx(count, rel=0.05, abs=2 if count else 0))
        for *period, count in exact
    ]
    assert rows_of(approx_active_patients(spark, data_dir)) == expected


def test_split_by_key_is_reproducible_with_standard_md5(spark):
    # The MD5 of "42:7" starts with 0x5402721f, which is 32.8% of the 32-bit hash range.
    df = create_df(spark, "key string", [("7",)])
    assert [
        regression.split_by_key(df, "key", fraction).first().is_test
        for fraction in (0.328, 0.329)
    ] == [False, True]


def test_split_rows_is_order_independent_and_splits_duplicates(spark):
    df = spark.range(9000).select(F.greatest("id", F.lit(6000)).alias("value"))
    split = rows_of(regression.split_rows(df))
    assert split == rows_of(
        regression.split_rows(df.orderBy(F.desc("value")).repartition(3))
    )
    assert np.mean(
        [is_test for value, is_test in split if value == 6000]
    ) == pytest.approx(0.2, abs=0.02)


def test_constant_feature_gives_null_coefficients_and_constant_target_gives_null_r2(
    spark,
):
    points_df = create_df(
        spark,
        "x double, y double, prediction double",
        [(0.1, 0.3, 0.3), (0.1, 0.3, 2.3)] * 3,
    )
    assert tuple(regression.fit_linear(points_df, "x", "prediction").first()) == (
        6,
        None,
        None,
    )
    assert tuple(
        regression.regression_metrics(points_df, "y").first()
    ) == pytest.approx((6, None, 1, 2, 2**0.5))


def test_holdout_predictions_use_model_fitted_on_training_rows(spark, filled_dir):
    rows = queries.predict_revenue_from_age(spark, filled_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], run_sql(filled_dir, AGE_OBSERVATIONS)[1]
    )

    train, test = (
        [row for row in rows if row.is_test == is_test] for is_test in (False, True)
    )
    assert len(test) == pytest.approx(
        0.2 * len(rows), abs=0.01 * len(rows) + 2 * len(rows) ** 0.5
    )
    coefficients = np.polyfit(
        [row.edad for row in train], [float(row.ingreso) for row in train], 1
    )
    assert [row.prediction for row in test] == pytest.approx(
        np.polyval(coefficients, [row.edad for row in test])
    )
    assert {row.prediction for row in train} == {None}
