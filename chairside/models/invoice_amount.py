"""Predict invoice amounts from the treatment, adjusted for age and payment method."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.clinic import age_band, extract_treatment_name
from chairside.functions.text import folded
from chairside.operators.joins import lookup_join
from chairside.operators.reuse import materialize, select_without_pushdown
from chairside.warehouse.facts import with_patient_age

AGE_EDGES = (10, 20, 30, 40, 50, 60, 70, 80)
FACTORS = ("age_band", "method")

# Each factor has a prior of 1, weighted as this many average invoices, so rare groups stay close to 1.
PRIOR_INVOICES = 200


def predict_invoice_amounts(
    invoices: DataFrame, patients: DataFrame, score_from: date
) -> DataFrame:
    """Predict the amount of each gold invoice row from `score_from` onward, training on earlier rows.

    The prediction is the treatment's mean amount, or the overall mean for an unknown treatment, times a
    factor for the patient's age band and one for the payment method. Training aggregates the invoices
    once and fits all parameters on the result.
    """
    parsed_df = select_without_pushdown(
        invoices.filter(F.isnotnull("importe")),
        "id_factura",
        "id_paciente",
        F.col("fecha_factura").alias("invoice_date"),
        extract_treatment_name("tratamiento").alias("treatment"),
        folded("metodo_pago").alias("method"),
        F.col("importe").alias("actual"),
    )
    features_df = with_patient_age(parsed_df, patients).withColumn(
        "age_band", age_band("age", AGE_EDGES)
    )
    is_train = F.col("invoice_date") < score_from
    group_totals = materialize(
        features_df.filter(is_train)
        .groupBy("treatment", *FACTORS)
        .agg(F.count("*").alias("rows"), F.sum("actual").cast("double").alias("billed"))
    )

    mean = F.sum("billed") / F.sum("rows")
    overall_mean = group_totals.agg(mean).first()[0]
    treatment_means = group_totals.groupBy("treatment").agg(mean.alias("mean"))
    fitted_df = materialize(
        lookup_join(group_totals, treatment_means, ["treatment"]).filter(
            F.col("mean") > 0
        )
    )

    # Each factor is the group's billed total divided by the total expected from treatment means, shrunk towards 1.
    prior = PRIOR_INVOICES * abs(overall_mean or 0.0)
    factor = (F.sum("billed") + prior) / (F.sum(F.col("rows") * F.col("mean")) + prior)
    scored_df = lookup_join(
        features_df.filter(~is_train), treatment_means, ["treatment"]
    )
    prediction = F.coalesce("mean", F.lit(overall_mean))
    for feature in FACTORS:
        scored_df = lookup_join(
            scored_df,
            fitted_df.groupBy(feature).agg(factor.alias(f"{feature}_factor")),
            [feature],
        )
        prediction *= F.coalesce(f"{feature}_factor", F.lit(1.0))
    return scored_df.select(
        "id_factura",
        "invoice_date",
        "treatment",
        "actual",
        prediction.alias("prediction"),
    )
