"""Select a regularisation penalty by cross-validation.

MLlib's ``CrossValidator`` fits the feature encoding, fits a model and sorts the held-out scores
once per parameter setting and fold, and only reports averages. Here two passes fit the encodings
of all folds, each fold's vectors are materialized once, the models are fitted concurrently, and
one job evaluates them all.
"""

import functools
import itertools
from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.features import Encoding, fit_encodings
from tallyfold.learning.logistic import (
    FAST_SOLVER_CONFIG,
    SolverConfig,
    logistic_regression,
)
from tallyfold.learning.penalty import NO_PENALTY, PENALTY_GRID, Penalty
from tallyfold.learning.roc import roc_auc
from tallyfold.learning.splits import NUM_FOLDS, assign_fold
from tallyfold.learning.term_model import TermModel
from tallyfold.learning.vectors import dot
from tallyfold.operators.execution import run_concurrently, run_steps_concurrently


class FoldResult(NamedTuple):
    """One penalty's result on one held-out fold. ``auc`` is None unless the fold has both labels."""

    penalty: Penalty
    fold: int
    test_rows: int
    auc: float | None


class TuningResult(NamedTuple):
    """Mean held-out ROC AUC per penalty, the best penalty (first on ties) and its refitted model."""

    mean_areas: dict[Penalty, float | None]
    best: Penalty
    model: TermModel


def _normalize_penalty(penalty: Penalty) -> Penalty:
    """Map zero-strength penalties to ``NO_PENALTY`` to share fits; their L1 ratio has no effect."""
    return penalty if penalty.reg else NO_PENALTY


def _prepare_folds(
    df: DataFrame, spec: FeatureSpec, id_col: str, num_folds: int
) -> tuple[DataFrame, list[Encoding]]:
    """Add ``fold``, and fit one encoding with each fold held out plus a final one on all rows."""
    folds_df = df.withColumn("fold", assign_fold(col(id_col), num_folds))
    return folds_df, fit_encodings(
        folds_df, spec, [col("fold") != fold for fold in range(num_folds + 1)]
    )


def _evaluate_folds(
    folds_df: DataFrame,
    encodings: list[Encoding],
    label_col: str,
    grid: Sequence[Penalty],
    solver_config: SolverConfig,
) -> list[FoldResult]:
    spark = folds_df.sparkSession
    penalties = sorted(set(map(_normalize_penalty, grid)))
    fold_sizes = [encodings[-1].rows - encoding.rows for encoding in encodings[:-1]]

    def score_fold(fold: int) -> DataFrame:
        encoded_df = encodings[fold].vectors(folds_df, "fold", label_col)
        train_df = encoded_df.filter(col("fold") != fold)
        test_df = encoded_df.filter(col("fold") == fold)
        models = run_concurrently(
            spark,
            lambda penalty: logistic_regression(label_col, penalty, solver_config).fit(
                train_df
            ),
            penalties,
        )
        max_entries = len(encodings[fold].spec.columns)
        scores = posexplode(
            array(*(dot(m.coefficients.toArray(), max_entries) for m in models))
        )
        return test_df.select(
            "fold", col(label_col).alias("label"), scores.alias("model", "score")
        )

    aucs = {}
    if valid_folds := [
        fold for fold, size in enumerate(fold_sizes) if size and encodings[fold].rows
    ]:
        scored_dfs = run_concurrently(spark, score_fold, valid_folds)
        scored_df = functools.reduce(DataFrame.union, scored_dfs)
        for row in roc_auc(scored_df, ["fold", "model"]).collect():
            aucs[row.fold, penalties[row.model]] = row.auc
    return [
        FoldResult(penalty, fold, size, aucs.get((fold, _normalize_penalty(penalty))))
        for penalty in grid
        for fold, size in enumerate(fold_sizes)
    ]


def cross_validate(
    df: DataFrame,
    spec: FeatureSpec,
    label_col: str,
    id_col: str,
    grid: Sequence[Penalty] = PENALTY_GRID,
    solver_config: SolverConfig = FAST_SOLVER_CONFIG,
    num_folds: int = NUM_FOLDS,
) -> list[FoldResult]:
    """Return the held-out ROC AUC of every penalty on every fold, in grid order."""
    return _evaluate_folds(
        *_prepare_folds(df, spec, id_col, num_folds), label_col, grid, solver_config
    )


def tune(
    df: DataFrame,
    spec: FeatureSpec,
    label_col: str,
    id_col: str,
    grid: Sequence[Penalty] = PENALTY_GRID,
    solver_config: SolverConfig = FAST_SOLVER_CONFIG,
    num_folds: int = NUM_FOLDS,
) -> TuningResult:
    """Cross-validate a grid, then refit the same estimator on all rows with the best penalty."""
    folds_df, encodings = _prepare_folds(df, spec, id_col, num_folds)
    results, train_df = run_steps_concurrently(
        df.sparkSession,
        lambda: _evaluate_folds(folds_df, encodings, label_col, grid, solver_config),
        lambda: encodings[-1].vectors(folds_df, label_col),
    )
    mean_aucs = {}
    for penalty, fold_results in itertools.groupby(
        results, lambda result: result.penalty
    ):
        aucs = [result.auc for result in fold_results if result.auc is not None]
        mean_aucs[penalty] = fmean(aucs) if aucs else None
    best_penalty = max(mean_aucs, key=lambda penalty: mean_aucs[penalty] or 0.0)
    lr_model = logistic_regression(label_col, best_penalty, solver_config).fit(train_df)
    model = TermModel.from_weights(
        encodings[-1], lr_model.intercept, lr_model.coefficients.toArray()
    )
    return TuningResult(mean_aucs, best_penalty, model)
