"""Refine the weights of a converged MLlib model to higher precision.

MLlib stops at a gradient of 1e-8 regardless of its tolerance, so the seventh digit of a weight
depends on row order. Anderson acceleration (Anderson, 1965) removes this error by extrapolating
from the gradients at a few nearby points. Each gradient takes one aggregation, whose cost is
linear in the row count and the vector size.
"""

import sys

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tallyfold.functions.numbers import sigmoid
from tallyfold.learning.penalty import Penalty
from tallyfold.learning.vectors import FEATURES, dot

MAX_PASSES = 24
CONVERGENCE_TOLERANCE = 1e-12


def _summed_gradient(
    df: DataFrame, label_col: str, weights: np.ndarray, num_inputs: int
) -> np.ndarray:
    """Compute the gradient of the summed log loss. The last weight is the intercept."""
    error = sigmoid(dot(weights, num_inputs) + float(weights[-1])) - col(label_col)
    # MLlib's weighted vector sum requires positive weights, so errors are summed per label.
    abs_error = greatest(F.abs(error), lit(sys.float_info.min)).alias("size")
    sums = Summarizer.sum(col(FEATURES), col("size")), F.sum("size")
    sums_by_label = (
        df.select(label_col, FEATURES, abs_error)
        .groupBy(label_col)
        .agg(*sums)
        .collect()
    )
    return sum(
        (1 - 2 * y) * np.append(vector.toArray(), total)
        for y, vector, total in sums_by_label
    )


def refine_weights(
    train_df: DataFrame,
    label_col: str,
    num_inputs: int,
    penalty: Penalty,
    weights: np.ndarray,
) -> np.ndarray:
    """Return weights at least as close to the optimum as ``weights``, with the intercept last.

    Each feature vector must have at most ``num_inputs`` entries, one per input column.
    """
    row_count, feature_sd = train_df.agg(
        count("*"), Summarizer.std(col(FEATURES))
    ).first()
    sd = np.append(feature_sd.toArray(), 0.0)
    step_sizes = np.append(
        np.divide(1, sd**2, np.zeros_like(sd), where=sd > 0)[:-1], 1.0
    )
    ridge = penalty.reg * (1 - penalty.l1_ratio) * sd**2
    lasso = penalty.reg * penalty.l1_ratio * sd

    def compute_proximal_residual(point: np.ndarray) -> np.ndarray:
        gradient = (
            _summed_gradient(train_df, label_col, point, num_inputs) / row_count
            + ridge * point
        )
        updated = point - step_sizes * gradient
        return (
            np.sign(updated) * np.maximum(np.abs(updated) - step_sizes * lasso, 0)
            - point
        )

    iterates = [weights]
    residuals = [compute_proximal_residual(weights)]
    while (
        len(iterates) < MAX_PASSES
        and np.abs(residuals[-1]).max() > CONVERGENCE_TOLERANCE
    ):
        iterate_diffs = np.diff(iterates, axis=0)
        residual_diffs = np.diff(residuals, axis=0)
        mixing_coeffs = np.linalg.lstsq(residual_diffs.T, residuals[-1])[0]
        iterates.append(
            iterates[-1]
            + residuals[-1]
            - mixing_coeffs @ (iterate_diffs + residual_diffs)
        )
        residuals.append(compute_proximal_residual(iterates[-1]))
    return iterates[np.abs(residuals).max(axis=1).argmin()]
