"""Binary logistic regression on encoded features, using MLlib."""

from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.learning.encoder_stage import FeatureEncoder
from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.features import fit_encoding
from tallyfold.learning.last_digits import refine_weights
from tallyfold.learning.penalty import NO_PENALTY, Penalty
from tallyfold.learning.term_model import TermModel


class SolverConfig(NamedTuple):
    """Solver stopping criteria: the maximum number of iterations and the convergence tolerance."""

    iterations: int
    tolerance: float = 1e-6


FAST_SOLVER_CONFIG = SolverConfig(10)
PRECISE_SOLVER_CONFIG = SolverConfig(1_000, 1e-12)


class NothingToLearn(ValueError):
    """Raised when the training data is insufficient to fit a classifier."""


def require_both_labels(df: DataFrame, label_col: str) -> None:
    """Raise ``NothingToLearn`` unless the labels 0 and 1 both occur."""
    if tuple(df.agg(F.min(label_col), F.max(label_col)).first()) != (0, 1):
        raise NothingToLearn(
            f"training needs rows with {label_col} 0 and rows with {label_col} 1"
        )


def logistic_regression(
    label_col: str,
    penalty: Penalty = NO_PENALTY,
    solver_config: SolverConfig = FAST_SOLVER_CONFIG,
) -> LogisticRegression:
    """Build an MLlib estimator that reads the ``features`` column."""
    return LogisticRegression(
        family="binomial",
        labelCol=label_col,
        maxIter=solver_config.iterations,
        tol=solver_config.tolerance,
        regParam=penalty.reg,
        elasticNetParam=penalty.l1_ratio,
    )


def fit_classifier(
    df: DataFrame, spec: FeatureSpec, label_col: str, penalty: Penalty = NO_PENALTY
) -> PipelineModel:
    """Fit an MLlib pipeline of feature encoding and logistic regression (up to ten iterations)."""
    input_cols = {
        label_col,
        *spec.columns,
        *(key for fill in spec.fills for key in fill.keys),
    }
    stages = [FeatureEncoder(spec), logistic_regression(label_col, penalty)]
    return Pipeline(stages=stages).fit(df.select(*sorted(input_cols)))


def loss_history(pipeline: PipelineModel) -> list[float]:
    """Return the objective of a freshly fitted pipeline at the start and after each iteration."""
    return pipeline.stages[-1].summary.objectiveHistory


def fit_to_convergence(
    df: DataFrame, spec: FeatureSpec, label_col: str, penalty: Penalty = NO_PENALTY
) -> TermModel:
    """Fit the feature encoding and the model that minimises the penalised mean log loss."""
    require_both_labels(df, label_col)
    encoding = fit_encoding(df, spec)
    train_df = encoding.vectors(df, label_col)
    model = logistic_regression(label_col, penalty, PRECISE_SOLVER_CONFIG).fit(train_df)
    weights = np.append(model.coefficients.toArray(), model.intercept)
    weights = refine_weights(train_df, label_col, len(spec.columns), penalty, weights)
    return TermModel.from_weights(encoding, weights[-1], weights[:-1])
