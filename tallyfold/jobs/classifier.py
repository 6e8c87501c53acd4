"""Tune, evaluate and save a binary classifier for any table and feature spec."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, isnotnull, isnull, when

from tallyfold.functions.numbers import finite_or_null
from tallyfold.jobs.roc_files import write_roc_file
from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.logistic import FAST_SOLVER_CONFIG, SolverConfig, NothingToLearn
from tallyfold.learning.penalty import PENALTY_GRID, Penalty
from tallyfold.learning.roc import roc_auc
from tallyfold.learning.splits import TRAIN, VALIDATION, assign_split
from tallyfold.learning.term_model import TermModel
from tallyfold.learning.tuning import tune
from tallyfold.operators.execution import run_steps_concurrently
from tallyfold.sources.tables import create_summary_df
from tallyfold.storage.folders import materialize, write_table

log = logging.getLogger(__name__)

TRAINING_REPORT_SCHEMA = (
    "setting int, reg double, l1_ratio double, usable_rows bigint, mean_auc double, "
    "is_best boolean, train_auc double, validation_auc double"
)


class TrainingResult(NamedTuple):
    """A report with one row per penalty setting, and the number of quarantined rows."""

    report: DataFrame
    unusable: int


def score_splits(model: TermModel, split_df: DataFrame, label_col: str) -> DataFrame:
    """Score the rows and materialize ``side``, ``label`` and ``score`` for evaluation."""
    scored_df = (
        model.score(split_df)
        .select("side", label_col, "probability")
        .toDF("side", "label", "score")
    )
    return materialize(scored_df, "scores")


def _validate_and_count_rows(
    split_df: DataFrame, spec: FeatureSpec, label_col: str
) -> tuple[int, int]:
    """Return the usable and unusable row counts, and log missing values in the training split.

    Raises if the training split is empty or the usable rows do not include both labels.
    """
    feature_cols = {
        name: finite_or_null(col(name)) if name in spec.numerics else name
        for name in spec.columns
    }
    null_counts = array(
        *(count_if(isnull(column)) for column in feature_cols.values())
    ).alias("gaps")
    usable_label = when(isnotnull("side"), col(label_col)).alias("label")
    groups = (
        split_df.groupBy("side", usable_label)
        .agg(count("*").alias("size"), null_counts)
        .collect()
    )
    train_groups = [group for group in groups if group.side == TRAIN]
    if not train_groups or not {0, 1} <= {group.label for group in groups}:
        raise NothingToLearn(
            f"training needs rows with {label_col} 0 and rows with {label_col} 1"
        )
    train_count = sum(group.size for group in train_groups)
    for name, missing_counts in zip(
        feature_cols, zip(*(group.gaps for group in train_groups))
    ):
        log.info(
            "%s is missing in %d of %d training rows",
            name,
            sum(missing_counts),
            train_count,
        )
    unusable_count = sum(group.size for group in groups if group.side is None)
    return sum(group.size for group in groups) - unusable_count, unusable_count


def train_classifier(
    df: DataFrame,
    spec: FeatureSpec,
    label_col: str,
    id_col: str,
    model_path: str,
    roc_path: str | None = None,
    *,
    grid: Sequence[Penalty] = PENALTY_GRID,
    effort: SolverConfig = FAST_SOLVER_CONFIG,
    usable: Column | None = None,
) -> TrainingResult:
    """Tune on an 80% training split, refit the best setting on it, and evaluate on the rest.

    Rows must have an integer ID and a label of 0 or 1, and satisfy ``usable``. All other rows are
    quarantined in ``<model_path>-unusable``. The quarantined rows, the model and the validation
    ROC curve (if ``roc_path`` is set) each overwrite existing output.
    """
    if not spec.columns or {"side", "fold"} & {label_col, id_col, *spec.columns}:
        raise ValueError(
            "a classifier needs features, and no input may be named side or fold"
        )
    spark = df.sparkSession
    quarantine_path = f"{model_path.rstrip('/')}-unusable"
    has_id_and_label = isnotnull(id_col) & col(label_col).isin(0, 1)
    is_usable = has_id_and_label if usable is None else has_id_and_label & usable
    split_df = df.withColumn("side", when(is_usable, assign_split(col(id_col))))
    usable_count, unusable_count = _validate_and_count_rows(split_df, spec, label_col)
    log.info("setting %d rows aside in %s", unusable_count, quarantine_path)

    train_df = split_df.filter(col("side") == TRAIN)
    mean_aucs, best_penalty, model = tune(
        train_df, spec, label_col, id_col, grid, effort
    )
    scored_df = score_splits(model, split_df.filter(isnotnull("side")), label_col)
    steps = [
        lambda: dict(roc_auc(scored_df, ["side"]).select("side", "auc").collect()),
        lambda: model.save(model_path),
        lambda: write_table(
            split_df.filter(isnull("side")).drop("side"), quarantine_path
        ),
    ]
    if roc_path:
        steps.append(lambda: write_roc_file(scored_df, VALIDATION, roc_path))
    auc_by_split, *_ = run_steps_concurrently(spark, *steps)
    log.info(
        "mean ROC areas are %s; chose %s, which reaches %s",
        mean_aucs,
        best_penalty,
        auc_by_split,
    )

    report_rows = []
    for setting_no, (penalty, mean_auc) in enumerate(mean_aucs.items(), 1):
        refit_aucs = [
            auc_by_split.get(split) if penalty == best_penalty else None
            for split in (TRAIN, VALIDATION)
        ]
        report_rows.append(
            (
                setting_no,
                *penalty,
                usable_count,
                mean_auc,
                penalty == best_penalty,
                *refit_aucs,
            )
        )
    return TrainingResult(
        create_summary_df(spark, report_rows, TRAINING_REPORT_SCHEMA), unusable_count
    )
