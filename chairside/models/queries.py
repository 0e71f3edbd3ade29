"""Entry points for running each model on a directory of silver tables.

The predictive models publish two tables under `output`: `scores` and their holdout metrics, `quality`.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.numbers import MoneyFormat
from chairside.models import acceptance, attendance, demand, segments
from chairside.models.classifier import classification_metrics
from chairside.models.invoice_amount import predict_invoice_amounts
from chairside.models.robust_line import fit_robust_line
from chairside.session import scratch_folder
from chairside.sources.tables import store
from chairside.sources.versions import VersionStore
from chairside.stats.regression import regression_metrics
from chairside.warehouse.cleaning import clean_appointments_without_ids
from chairside.warehouse.facts import with_patient_age
from chairside.warehouse.model import LiveTables

logger = logging.getLogger(__name__)

# By default, score the last six months of the standard calendar and forecast its last four weeks.
SCORE_FROM = date(2027, 7, 1)
FORECAST_FROM = date(2027, 12, 4)


def _publish(
    scores: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str | None
) -> DataFrame:
    spark = scores.sparkSession
    with VersionStore(
        spark, output or scratch_folder(spark, "model")
    ).write() as version_dir:
        stored_scores = store(scores, f"{version_dir}/scores")
        metrics = store(evaluate(stored_scores), f"{version_dir}/quality")
    logger.info("Held-out quality of %s: %s", version_dir, metrics.first().asDict())
    return stored_scores


def robust_revenue_vs_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of revenue on age that minimises mean absolute error."""
    tables = LiveTables(spark, data_dir)
    return fit_robust_line(
        with_patient_age(tables["invoices"], tables["pacientes_gold"]), "age", "importe"
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four segments by age, frequency and spend."""
    tables = LiveTables(spark, data_dir)
    return segments.patient_segments(tables["facturas_gold"], tables["pacientes_gold"])


def revenue_driver_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict the amounts of recent invoice rows from treatment, age and payment method."""
    tables = LiveTables(spark, data_dir)
    scores = predict_invoice_amounts(
        tables["facturas_gold"], tables["pacientes_gold"], score_from
    )
    return _publish(scores, lambda df: regression_metrics(df, "actual"), output)


def lost_appointment_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Score recent appointments for cancellation or no-show risk."""
    tables = LiveTables(spark, data_dir)
    appointments = clean_appointments_without_ids(tables["appointments"])
    scores = attendance.lost_appointment_risk(
        appointments, tables["pacientes_gold"], score_from
    )
    return _publish(
        scores, lambda df: classification_metrics(df, "lost", "risk"), output
    )


def quote_acceptance_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict the acceptance probability of recent quotes."""
    quotations = LiveTables(spark, data_dir)["quotations"]
    scores = acceptance.quote_acceptance_model(
        quotations, MoneyFormat.EUROPEAN, score_from
    )

    def evaluate(df: DataFrame) -> DataFrame:
        return classification_metrics(
            df.withColumn("accepted", acceptance.was_accepted()),
            "accepted",
            "probability",
        )

    return _publish(scores, evaluate, output)


def forecast_daily_appointments(
    spark: SparkSession, data_dir: str, score_from: date = FORECAST_FROM
) -> DataFrame:
    """Forecast four weeks of daily demand from earlier days and return it alongside the actuals."""
    appointments = clean_appointments_without_ids(
        LiveTables(spark, data_dir)["appointments"]
    )
    return demand.forecast_daily_appointments(appointments, score_from)
