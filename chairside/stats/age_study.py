"""Analyze the relationship between patient age and invoice amount."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.operators.aggregates import combine_single_rows
from chairside.operators.reuse import materialize
from chairside.session import run_concurrently
from chairside.sources.tables import store
from chairside.sources.versions import VersionStore
from chairside.stats import regression
from chairside.stats.distribution import Distribution
from chairside.stats.profile import preview, profile_columns
from chairside.warehouse.facts import with_patient_age


def age_observations(
    invoices: DataFrame, patients: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return gold invoice rows with a non-null amount (`ingreso`), patient age (`edad`) and `is_test` from `split_fn`.

    Missing ages are imputed with the median over invoice rows, which gives frequent patients more weight.
    """
    return _select_complete_rows(
        regression.impute_median(
            materialize(_with_age(invoices, patients, split_fn)), "edad"
        )
    )


def predict_revenue_from_age(invoices: DataFrame, patients: DataFrame) -> DataFrame:
    """Fit a linear model on the training rows and return all observations, with a `prediction` for `is_test` rows."""
    observations = age_observations(invoices, patients, regression.split_rows)
    model = regression.fit_linear(
        observations.filter(~F.col("is_test")), "edad", "ingreso"
    )
    scored = regression.predict_linear(observations, model, "edad")
    return scored.withColumn(
        "prediction", F.when(F.col("is_test"), F.col("prediction"))
    )


def run_age_study(
    invoices: DataFrame, patients: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Explore revenue, regress it on age, and publish all results atomically at `output`.

    The result tables are `preview`, `profile`, `summary`, `histogram`, `density`, `line`, `predictions` and
    `evaluation`. The train/test split keeps all line items of an invoice together.
    """
    spark = invoices.sparkSession
    with VersionStore(spark, output).write() as folder:
        exploration_results, regression_results = run_concurrently(
            spark,
            lambda: _run_exploration(invoices, folder),
            lambda: _run_regression(invoices, patients, folder),
        )
    return exploration_results | regression_results


def _with_age(
    invoices: DataFrame, patients: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    enriched = with_patient_age(
        split_fn(invoices.select("id_factura", "id_paciente", "importe")), patients
    )
    return enriched.withColumnsRenamed({"age": "edad", "importe": "ingreso"})


def _select_complete_rows(imputed: DataFrame) -> DataFrame:
    complete = imputed.dropna(subset=["edad", "ingreso"])
    return complete.select(
        "id_factura", "id_paciente", "edad", "imputed", "ingreso", "is_test"
    )


def _run_exploration(invoices: DataFrame, folder: str) -> dict[str, DataFrame]:
    invoice_lines = invoices.withColumnsRenamed(
        {"fecha_factura": "fecha", "importe": "ingreso"}
    ).select(
        "id_factura",
        "id_paciente",
        "profesional",
        "tratamiento",
        "fecha",
        "ingreso",
        "importe_iva",
        "metodo_pago",
    )
    revenue = Distribution(invoice_lines, "ingreso")
    steps = {
        "preview": lambda: preview(invoice_lines, ["fecha", "id_factura"]),
        "profile": lambda: profile_columns(invoice_lines),
        "summary": revenue.describe,
        "histogram": revenue.histogram,
        "density": revenue.density,
    }
    jobs = [
        lambda name=name: store(steps[name](), f"{folder}/{name}") for name in steps
    ]
    return dict(zip(steps, run_concurrently(invoices.sparkSession, *jobs)))


def _run_regression(
    invoices: DataFrame, patients: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Fit and evaluate the model. The median and fit use per-age aggregates, so only test rows are written."""
    observations = _with_age(
        invoices, patients, partial(regression.split_by_key, key="id_factura")
    )
    agg_exprs = (
        F.count("*").alias("frequency"),
        F.count("ingreso").alias("rows"),
        F.sum("ingreso").alias("total"),
    )
    totals = materialize(observations.groupBy("edad", "is_test").agg(*agg_exprs))
    median = regression.median_from_counts(
        totals.groupBy("edad").sum("frequency").toDF("value", "frequency")
    )

    train_totals = regression.impute(totals, "edad", median).filter(
        ~F.col("is_test") & F.isnotnull("edad")
    )
    model = store(
        regression.fit_linear_to_totals(
            train_totals, "edad", origin=float(median or 0)
        ),
        f"{folder}/line",
    )
    test_rows = _select_complete_rows(
        regression.impute(observations.filter("is_test"), "edad", median)
    ).drop("is_test")
    predictions = store(
        regression.predict_linear(test_rows, model, "edad"), f"{folder}/predictions"
    )
    evaluation = combine_single_rows(
        model, regression.regression_metrics(predictions, "ingreso")
    ).select(
        "train_rows", "test_rows", "slope", "intercept", "r2", "mae", "mse", "rmse"
    )
    return {
        "line": model,
        "predictions": predictions,
        "evaluation": store(evaluation, f"{folder}/evaluation"),
    }
