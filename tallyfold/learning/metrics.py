"""Classification metrics, each one aggregation over a probability ``score`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from tallyfold.functions.numbers import ratio

DEFAULT_THRESHOLD = 0.5
# Clip probabilities so that one wrong prediction of exactly 0 or 1 cannot make log loss infinite.
MIN_PROBABILITY = 1e-15


def predicted_class(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is above the threshold, otherwise 0."""
    return (col("score") > threshold).cast("int")


def confusion_matrix(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision and recall for each group."""

    def count_outcomes(predicted: int, label: int) -> Column:
        return count_if(
            (predicted_class(threshold) == predicted) & (col("label") == label)
        )

    tp = count_outcomes(1, 1)
    fp = count_outcomes(1, 0)
    fn = count_outcomes(0, 1)
    tn = count_outcomes(0, 0)
    return scored_df.groupBy(*group_cols).agg(
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ratio(tp + tn, count("*")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision_rate"),
        ratio(tp, tp + fn).alias("recall_rate"),
    )


def calibration(
    scored_df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute each group's mean score and observed ``positive_rate`` in equal-width score bins."""
    score_bin = least(floor(col("score") * num_bins), lit(num_bins - 1)).cast("int")
    return scored_df.groupBy(*group_cols, score_bin.alias("band")).agg(
        count("*").alias("records"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_rate"),
    )


def probability_losses(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean ``log_loss`` and ``brier_score`` (mean squared error) for each group."""
    score = col("score")
    true_class_prob = when(col("label") == 1, score).otherwise(1 - score)
    return scored_df.groupBy(*group_cols).agg(
        avg(-log(greatest(true_class_prob, lit(MIN_PROBABILITY)))).alias("log_loss"),
        avg(F.pow(score - col("label"), 2)).alias("brier_score"),
    )
