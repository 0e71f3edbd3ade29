"""Tests that compare each model with a brute-force optimum or a simple holdout baseline and check for data leakage."""

import random
import shutil
from datetime import date, timedelta
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest

from chairside.functions import sql
from chairside.models import queries
from chairside.models import sql as expected
from chairside.models.classifier import fit_logistic_model
from chairside.models.demand import forecast_daily_appointments
from chairside.models.robust_line import fit_robust_line
from chairside.models.segments import patient_segments
from chairside.sources.tables import read_published
from tests.support import assert_same_rows, create_df, run_sql

IS_RECENT = f">= {expected.SCORE_FROM_DATE}"


def roc_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores, dtype=float).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def copy_with_replaced_columns(data_dir, folder, table, replacements):
    """Copy the input tables to `folder` and return its path, replacing columns of `table` with SQL expressions."""
    folder.mkdir()
    for name in {"appointments", "invoices", "patients", "quotations"} - {table}:
        shutil.copyfile(f"{data_dir}/{name}.parquet", folder / f"{name}.parquet")
    relation = duckdb.sql(
        f"SELECT * REPLACE ({replacements}) FROM '{data_dir}/{table}.parquet'"
    )
    relation.write_parquet(f"{folder}/{table}.parquet")
    return str(folder)


def least_absolute_error(x, y):
    """Return the minimum MAE of a linear fit. An optimal line passes through two of the points, so try every pair."""
    return min(
        np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    )


@pytest.mark.parametrize(
    "ages", [range(4, 90), [1000, 1001], [20, 21, 22, 40, 2_000_000_000]]
)
@pytest.mark.parametrize(
    "prices", [[45.5], [-20, 45.5, 45.5, 45.5, 60, 310.25, 90_000]]
)
def test_robust_fit_matches_brute_force_mae(spark, ages, prices):
    rng = random.Random(3)
    x = np.array([rng.choice(ages) for _ in range(150)], float)
    y = np.array(
        [rng.choice(prices) + min(age, 2000) * rng.choice([0, 0.5, 0.5]) for age in x]
    )
    fit = fit_robust_line(
        create_df(spark, "x double, y double", [*zip(x, y), (None, 1.0)]), "x", "y"
    ).first()

    assert fit.n == 150
    assert fit.mae == pytest.approx(np.abs(y - fit.intercept - fit.slope * x).mean())
    assert fit.mae <= least_absolute_error(x, y) * 1.0001 + 0.0001


def test_robust_fit_on_sample_is_no_worse_than_slope_grid_search(spark, sample_dir):
    x, y = np.array(run_sql(sample_dir, expected.AGES_AND_AMOUNTS)[1], float).T
    fit = queries.robust_revenue_vs_age(spark, sample_dir).first()
    errors = [
        np.abs(y - slope * x - np.median(y - slope * x)).mean()
        for slope in np.linspace(-2, 2, 2001)
    ]
    assert fit.n == len(x)
    assert fit.mae <= min(errors) * 1.0001


def test_robust_fit_returns_nulls_for_constant_feature(spark):
    fit_df = fit_robust_line(
        create_df(spark, "x int, y int", [(30, 1), (30, 5)]), "x", "y"
    )
    assert tuple(fit_df.first()) == (2, None, None, None)


def best_k_means_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == index].mean(axis=0)
                    for index in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segments_cover_patients_with_age_and_revenue(spark, data_dir):
    rows = queries.patient_segments(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_sql(data_dir, expected.PATIENTS_TO_SEGMENT)[1]
    )
    assert {row.segment for row in rows} <= {0, 1, 2, 3}


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_segments_are_compact_and_stable(spark, request, folder):
    assert_clusters_compact_and_stable(
        queries.patient_segments(spark, request.getfixturevalue(folder)).collect()
    )


def test_single_outlier_does_not_collapse_segments(spark):
    ages = [
        (f"{patient_id:05d}", age)
        for patient_id, age in enumerate([*range(120), 2_000_000_000])
    ]
    invoices_df = create_df(
        spark,
        "id_paciente long, importe decimal(18,2)",
        [(patient_id, 50) for patient_id in range(121)],
    )
    assert_clusters_compact_and_stable(
        patient_segments(
            invoices_df, create_df(spark, "id_paciente string, edad int", ages)
        ).collect()
    )


def assert_clusters_compact_and_stable(rows):
    features = np.array(
        [(row.age, np.log(row.sales), np.log(float(row.revenue))) for row in rows]
    )
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    points = (features - features.mean(axis=0)) / scale
    segments = np.array([row[4] for row in rows])
    centroids = np.array([points[segments == index].mean(axis=0) for index in range(4)])

    assert set(segments) == {0, 1, 2, 3}
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 1.25 * best_k_means_cost(
        points, 4
    )


def test_risk_model_scores_every_recent_appointment(spark, data_dir):
    rows = queries.lost_appointment_risk(spark, data_dir).collect()
    _, baseline = run_sql(data_dir, expected.RISK_BY_VISIT_TYPE)
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in baseline])
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_model_auc_is_no_worse_than_visit_type_baseline(
    spark, sample_dir, tmp_path
):
    rows = queries.lost_appointment_risk(spark, sample_dir, str(tmp_path)).collect()
    *_, labels, visit_type_rates, overall_rates = zip(
        *run_sql(sample_dir, expected.RISK_BY_VISIT_TYPE)[1]
    )
    model_auc = roc_auc([row.lost for row in rows], [row.risk for row in rows])

    assert model_auc >= roc_auc(labels, visit_type_rates)
    assert np.mean([row.risk for row in rows]) == pytest.approx(
        overall_rates[0], abs=0.03
    )
    assert read_published(
        spark, str(tmp_path), "quality"
    ).first().roc_auc == pytest.approx(model_auc, abs=1e-3)


def test_risk_model_ignores_same_day_and_future_outcomes(spark, small_dir, tmp_path):
    attended_since_cutoff = f"{sql.parse_appointment_date('cita')} >= DATE '2027-10-04' AND estado = 'attended'"
    replacements = f"if({attended_since_cutoff}, 'no_show', estado) AS estado"
    modified_dir = copy_with_replaced_columns(
        small_dir, tmp_path / "changed", "appointments", replacements
    )
    original_rows, modified_rows = (
        queries.lost_appointment_risk(spark, folder)
        .where("visit_date <= '2027-10-04'")
        .drop("lost")
        .collect()
        for folder in (small_dir, modified_dir)
    )
    assert_same_rows(modified_rows, original_rows)


def test_acceptance_model_scores_every_recent_quote(spark, data_dir):
    rows = queries.quote_acceptance_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_sql(data_dir, expected.QUOTES_TO_SCORE)[1]
    )
    assert all(0 <= row.probability <= 1 for row in rows)


def test_acceptance_model_is_comparable_to_amount_baseline_and_ignores_recent_outcomes(
    spark, sample_dir, tmp_path
):
    scores_df = queries.quote_acceptance_model(spark, sample_dir)
    decided_quotes = scores_df.where("status <> 'pending'").collect()
    labels = [row.status == "accepted" for row in decided_quotes]
    baseline_scores = [
        -np.inf if row.amount is None else -float(row.amount) for row in decided_quotes
    ]
    assert (
        roc_auc(labels, [row.probability for row in decided_quotes])
        >= roc_auc(labels, baseline_scores) - 0.03
    )

    is_recent_and_accepted = (
        f"{sql.day('fecha_inicio')} {IS_RECENT} AND estado_presupuesto = 'accepted'"
    )
    replacements = f"if({is_recent_and_accepted}, 'rejected', estado_presupuesto) AS estado_presupuesto, 'x' AS estado"
    modified_dir = copy_with_replaced_columns(
        sample_dir, tmp_path / "changed", "quotations", replacements
    )
    modified_scores_df = queries.quote_acceptance_model(spark, modified_dir)
    assert_same_rows(
        modified_scores_df.drop("status").collect(), scores_df.drop("status").collect()
    )


def test_classifier_handles_single_class_training_data(spark):
    train_df = create_df(
        spark, "kind string, lost boolean", [("a", False), (None, False), ("b", False)]
    )
    scored_df = fit_logistic_model(train_df, "lost", ["kind"]).score(train_df, "risk")
    assert {row.risk for row in scored_df.collect()} == {0.125}


def test_revenue_model_rmse_is_comparable_to_treatment_mean_baseline(
    spark, filled_dir, tmp_path
):
    _, baseline = run_sql(filled_dir, expected.AMOUNT_BY_TREATMENT_MEAN)
    rows = queries.revenue_driver_model(spark, filled_dir, str(tmp_path)).collect()
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean([(float(row[3]) - row[4]) ** 2 for row in predictions]))
        for predictions in (rows, baseline)
    )

    assert_same_rows([row[:4] for row in rows], [row[:4] for row in baseline])
    assert model_rmse <= 1.05 * baseline_rmse
    assert read_published(
        spark, str(tmp_path), "quality"
    ).first().rmse == pytest.approx(model_rmse)


def test_holdout_amounts_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    replacements = (
        f"if({sql.day('fecha_factura')} {IS_RECENT}, -importe, importe) AS importe"
    )
    modified_dir = copy_with_replaced_columns(
        small_dir, tmp_path / "changed", "invoices", replacements
    )
    original_df, modified_df = (
        queries.revenue_driver_model(spark, folder).drop("actual")
        for folder in (small_dir, modified_dir)
    )
    assert_same_rows(modified_df.collect(), original_df.collect())


def test_revenue_model_predicts_null_without_training_data(spark, small_dir):
    rows = queries.revenue_driver_model(
        spark, small_dir, score_from=date(2000, 1, 1)
    ).collect()
    assert {row.prediction for row in rows} == {None}


def test_forecast_mae_is_comparable_to_weekday_mean_baseline(spark, data_dir):
    demand = dict(run_sql(data_dir, expected.DAILY_DEMAND)[1])
    days = [queries.FORECAST_FROM + timedelta(offset) for offset in range(-56, 28)]
    counts = np.array([demand.get(day, 0) for day in days])
    weekday_means = np.tile(counts[:56].reshape(8, 7).mean(axis=0), 4)
    dates, actual, forecast = zip(
        *sorted(queries.forecast_daily_appointments(spark, data_dir).collect())
    )

    assert (list(dates), list(actual)) == (days[56:], list(counts[56:]))
    assert min(forecast) >= 0
    assert (
        np.abs(counts[56:] - forecast).mean()
        <= 1.5 * np.abs(counts[56:] - weekday_means).mean() + 0.5
    )


def test_forecast_learns_yearly_seasonality_from_history_only(spark):
    start = date(2027, 8, 1)
    days = [start + timedelta(offset) for offset in range(-1000, 0)]
    history = [(day,) for day in days for _ in range(5 if day.month == 8 else 10)]
    forecast_from_history, forecast_with_future = (
        forecast_daily_appointments(create_df(spark, "fecha_cita date", rows), start)
        .drop("actual")
        .collect()
        for rows in (history, history + [(start,)] * 500 + [(None,)])
    )
    assert_same_rows(forecast_with_future, forecast_from_history)
    assert [row.forecast for row in forecast_from_history] == pytest.approx(
        [5] * 28, abs=0.5
    )


def test_forecast_uses_history_older_than_four_years(spark):
    start = date(2027, 8, 1)
    days = [start + timedelta(offset) for offset in range(-3000, 0)]

    def forecast_first_day(dip_years):
        rows = [
            (day,)
            for day in days
            for _ in range(1 if day.month == 8 and day.year in dip_years else 2)
        ]
        return (
            forecast_daily_appointments(
                create_df(spark, "fecha_cita date", rows), start
            )
            .first()
            .forecast
        )

    assert (
        forecast_first_day({2020, 2021, 2022, 2026}) < forecast_first_day({2026}) - 0.3
    )
