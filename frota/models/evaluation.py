"""Metrics for evaluating models on held-out data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PROBABILITY_BINS = 1000


def evaluate_regression(
    predictions: DataFrame,
    train_df: DataFrame,
    label_column: str,
    prediction_column: str,
) -> DataFrame:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    median = train_df.select(F.percentile_approx(label_column, 0.5)).scalar()
    return predictions.withColumn("median", median).agg(
        F.count("*").alias("checked_rows"),
        F.avg(F.abs(F.col(prediction_column) - F.col(label_column))).alias(
            "mean_error"
        ),
        F.avg(F.abs(F.col("median") - F.col(label_column))).alias("median_guess_error"),
    )


def evaluate_classifier(
    predictions: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Compute accuracy at a 0.5 threshold and ROC AUC from a histogram of probabilities."""
    bins = (
        predictions.filter(F.col(label_column).isNotNull())
        .groupBy(F.floor(F.col(probability_column) * _PROBABILITY_BINS).alias("bin"))
        .agg(
            F.count_if(label_column).alias("positive"),
            F.count_if(~F.col(label_column)).alias("negative"),
        )
    )
    positives = F.col("positive").cast("double")
    negatives = F.col("negative").cast("double")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    num_correct = F.when(F.col("bin") >= _PROBABILITY_BINS / 2, positives).otherwise(
        negatives
    )
    num_pairs = F.sum(positives) * F.sum(negatives)
    return bins.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(F.sum(positives + negatives)).cast("bigint").alias("checked_rows"),
        (F.sum(num_correct) / F.sum(positives + negatives)).alias("accuracy"),
        F.try_divide(F.sum(positives * F.col("outranked")), num_pairs).alias("auc"),
    )
