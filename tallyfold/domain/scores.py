"""Validate and filter external classifiers' scores for held-out passengers.

A score can be delivered more than once; rows with the same model and passenger are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyfold.domain.passengers import LABEL, has_label

MODEL = "model_name"


def has_valid_score() -> Column:
    """Check that ``score`` is in [0, 1]. Spark orders NaN above 1, so NaN is rejected."""
    return col("score").between(0.0, 1.0)


def filter_labelled_scores(scores_df: DataFrame) -> DataFrame:
    """Filter to labelled rows with a valid score and rename the outcome column to ``label``."""
    return scores_df.filter(has_valid_score() & has_label()).withColumnRenamed(
        LABEL, "label"
    )
