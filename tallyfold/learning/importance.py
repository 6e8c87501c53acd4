"""Drop-column feature importance, measured by refitting a classifier without each feature."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    when,
    zip_with,
)

from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.features import fit_encoding
from tallyfold.learning.logistic import (
    PRECISE_SOLVER_CONFIG,
    logistic_regression,
    require_both_labels,
)
from tallyfold.learning.penalty import Penalty
from tallyfold.learning.roc import roc_auc
from tallyfold.learning.vectors import FEATURES, dot, materialize_vectors
from tallyfold.operators.execution import run_concurrently
from tallyfold.storage.folders import materialize

BASELINE_NAME = "none"


def leave_one_feature_out(
    df: DataFrame, spec: FeatureSpec, label_col: str, penalty: Penalty
) -> DataFrame:
    """Refit without each feature and return ``rows``, ``log_loss`` and ``auc`` per ``left_out``.

    The baseline, ``none``, uses all features. Rows are encoded once, and a feature is left out by
    setting its slots to 0.
    """
    require_both_labels(df, label_col)
    encoding = fit_encoding(df, spec)
    encoded_df = encoding.with_entries(df).select(
        col(label_col).alias("label"), FEATURES
    )
    encoded_df = materialize(encoded_df, "entries")
    bounds = [*encoding.starts, *range(encoding.starts[-1] + 1, encoding.width + 1)]
    slot_ranges = {BASELINE_NAME: (0, 0)} | dict(
        zip(spec.columns, zip(bounds, bounds[1:]))
    )

    def score_without_feature(name: str) -> DataFrame:
        (start, end), vector = slot_ranges[name], col(FEATURES)
        masked_values = zip_with(
            vector.indices,
            vector.values,
            lambda slot, value: when(slot.between(start, end - 1), 0.0).otherwise(
                value
            ),
        )
        train_df = materialize_vectors(
            encoded_df.withColumn(FEATURES, vector.withField("values", masked_values))
        )
        model = logistic_regression("label", penalty, PRECISE_SOLVER_CONFIG).fit(
            train_df
        )
        margin = dot(model.coefficients.toArray(), len(spec.columns)) + model.intercept
        return train_df.select(
            lit(name).alias("left_out"), "label", margin.alias("score")
        )

    scored_dfs = run_concurrently(df.sparkSession, score_without_feature, slot_ranges)
    scored_df = functools.reduce(DataFrame.union, scored_dfs)
    neg_margin = col("score") * (1 - 2 * col("label"))
    loss = avg(greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin))))
    losses_df = scored_df.groupBy("left_out").agg(
        count("*").alias("rows"), loss.alias("log_loss")
    )
    return losses_df.join(
        roc_auc(scored_df, ["left_out"]).select("left_out", "auc"), "left_out"
    )
