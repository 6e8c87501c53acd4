"""Queries that evaluate and stack external classifiers using their holdout scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyfold.domain.passengers import LABEL, PASSENGER_ID, has_label
from tallyfold.domain.scores import MODEL, has_valid_score, filter_labelled_scores
from tallyfold.learning.comparison import compare_model_pairs
from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.logistic import fit_to_convergence
from tallyfold.learning.metrics import calibration, confusion_matrix, probability_losses
from tallyfold.learning.roc import (
    average_precision,
    best_threshold,
    compact_roc_curve,
    roc_auc,
    roc_curve,
)
from tallyfold.plans.fallbacks import empty_if_no_training_data
from tallyfold.sources.tables import read_table
from tallyfold.storage.folders import materialize

STACKED_MODELS = ("linear", "forest", "boosted")


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = filter_labelled_scores(read_table(spark, data_dir, "holdout_scores"))
    return scores.select(MODEL, PASSENGER_ID, "score", "label")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each classifier."""
    return roc_auc(_read_scores(spark, data_dir), [MODEL], record=PASSENGER_ID)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each classifier's ROC curve."""
    return roc_curve(_read_scores(spark, data_dir), [MODEL], record=PASSENGER_ID)


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each classifier's ROC curve to at most 1,000 points for plotting."""
    return compact_roc_curve(
        _read_scores(spark, data_dir), [MODEL], record=PASSENGER_ID
    )


def best_score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes Youden's J (TPR - FPR) for each classifier."""
    return best_threshold(_read_scores(spark, data_dir), [MODEL], record=PASSENGER_ID)


def compare_classifier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each classifier pair for a significant AUC difference on the passengers both scored."""
    return compare_model_pairs(_read_scores(spark, data_dir), MODEL, PASSENGER_ID)


def average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each classifier's precision-recall curve."""
    return average_precision(
        _read_scores(spark, data_dir), [MODEL], record=PASSENGER_ID
    )


def probability_loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and Brier score per classifier. Unlike ROC, both penalize overconfidence."""
    return probability_losses(_read_scores(spark, data_dir).distinct(), [MODEL])


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy, precision and recall at a threshold of 0.5."""
    return confusion_matrix(_read_scores(spark, data_dir).distinct(), [MODEL])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted probabilities to observed survival rates in ten bins."""
    bins = calibration(_read_scores(spark, data_dir).distinct(), [MODEL])
    return bins.toDF(MODEL, "band", "passenger_count", "mean_score", "survival_rate")


@empty_if_no_training_data("passenger_id bigint, probability double")
def stack_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack three classifiers with logistic regression to get one probability per passenger."""

    def max_for_model(model_name: str, column: str) -> Column:
        return F.max(when(col(MODEL) == model_name, col(column)))

    pivoted_scores = (
        read_table(spark, data_dir, "holdout_scores")
        .filter(has_valid_score() & col(MODEL).isin(*STACKED_MODELS))
        .groupBy(PASSENGER_ID)
        .agg(
            max_for_model("linear", LABEL).alias(LABEL),
            *(max_for_model(name, "score").alias(name) for name in STACKED_MODELS),
        )
    )
    features_df = materialize(
        pivoted_scores.dropna(subset=list(STACKED_MODELS)), "stacked-scores"
    )
    spec = FeatureSpec(numerics=STACKED_MODELS)
    model = fit_to_convergence(features_df.filter(has_label()), spec, LABEL)
    return model.score(features_df).select(PASSENGER_ID, "probability")
