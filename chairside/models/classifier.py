"""Logistic regression on pre-aggregated rows, with holdout evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.numbers import count_sum
from chairside.operators.reuse import materialize

HASHED_FEATURES = 2**14

# Ridge penalty in units of training rows. It shrinks rare-category coefficients and weakens as the data grows.
RIDGE_PRIOR_ROWS = 4.0

# Scores that match to this many decimal places are treated as ties in the ROC curve.
SCORE_DECIMALS = 5


@dataclass(frozen=True)
class LogisticModel:
    """A fitted classifier. Falls back to the smoothed positive rate if the training data lacks either class."""

    positive_share: float
    stages: PipelineModel | None = None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as the non-null column `output_col`."""
        if self.stages is None:
            return df.withColumn(output_col, F.lit(self.positive_share))
        return self.stages.transform(df).select(
            *df.columns, vector_to_array("_probabilities")[1].alias(output_col)
        )


def fit_logistic_model(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    weight: Column | None = None,
) -> LogisticModel:
    """Fit a classifier for the boolean `label_col`. `weight` is the number of observations each row represents.

    String features are categorical and may be null or unseen. They are hashed, so no vocabulary is collected.
    Rows are first grouped by features and label, so the optimiser only iterates over the weighted groups.
    """
    observation_count = F.count("*") if weight is None else F.sum(weight)
    grouped = train_df.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("_label")
    )
    counts_df = materialize(grouped.agg(observation_count.alias("_rows")))
    row_count, positive_count = counts_df.agg(
        count_sum("_rows"), count_sum(F.col("_rows") * F.col("_label"))
    ).first()
    positive_share = (positive_count + 0.5) / (row_count + 1)
    if positive_count in (0, row_count):
        return LogisticModel(positive_share)

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_rows",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
        regParam=RIDGE_PRIOR_ROWS / row_count,
        standardization=False,
        tol=1e-5,
    )
    return LogisticModel(
        positive_share, Pipeline(stages=[hasher, regression]).fit(counts_df)
    )


def classification_metrics(
    scored_df: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Summarise labelled rows in one row: count, observed and predicted positive rates, Brier score and ROC AUC.

    Scores are bucketed at fixed precision, which bounds the size of the global window needed for the AUC.
    """
    label = F.col(label_col)
    predicted = F.col(score_col)
    score_buckets = (
        scored_df.filter(label.isNotNull())
        .groupBy(F.floor(predicted * 10**SCORE_DECIMALS).alias("level"))
        .agg(
            F.count_if(label).alias("positives"),
            F.count_if(~label).alias("negatives"),
            F.sum(predicted).alias("predicted"),
            F.sum((predicted - label.cast("double")) ** 2).alias("squared_error"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return score_buckets.withColumn("beaten", negatives_below).agg(
        F.coalesce(row_count, F.lit(0)).alias("test_rows"),
        (F.sum(positives) / row_count).alias("observed_share"),
        (F.sum("predicted") / row_count).alias("predicted_share"),
        (F.sum("squared_error") / row_count).alias("brier_score"),
        F.try_divide(F.sum(positives * F.col("beaten")), pair_count).alias("roc_auc"),
    )
