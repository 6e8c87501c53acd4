"""DeLong's test for comparing classifiers' ROC AUCs on the same records (DeLong et al., 1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    posexplode,
    sqrt,
    var_samp,
    when,
)

from tallyfold.functions.numbers import ratio
from tallyfold.learning.roc import roc_points
from tallyfold.storage.folders import materialize

PAIR_KEYS = ["model_a", "model_b"]


def _with_concordant_counts(paired_df: DataFrame) -> DataFrame:
    """Add ``wins_a`` and ``wins_b``: each record's concordant pair count under each model.

    A pair of records with opposite labels is concordant if ranked correctly. Ties count as half.
    """
    exploded_scores = posexplode(array("score_a", "score_b")).alias("side", "score")
    points_df = roc_points(
        paired_df.select(*PAIR_KEYS, "label", exploded_scores), [*PAIR_KEYS, "side"]
    )
    counts_by_label = "array(tp - hits / 2, negatives - fp + misses / 2) wins"
    counts_df = materialize(
        points_df.selectExpr(*PAIR_KEYS, "side", "threshold", counts_by_label),
        "placements",
    )
    for model_index, suffix in enumerate("ab"):
        model_counts_df = (
            counts_df.filter(col("side") == model_index)
            .drop("side")
            .toDF(*PAIR_KEYS, f"score_{suffix}", "wins")
        )
        paired_df = paired_df.join(
            model_counts_df, [*PAIR_KEYS, f"score_{suffix}"], "left"
        )
        paired_df = paired_df.withColumn(f"wins_{suffix}", get("wins", "label")).drop(
            "wins"
        )
    return paired_df


def compare_model_pairs(scored_df: DataFrame, model_col: str, id_col: str) -> DataFrame:
    """Compute each model pair's ROC AUCs on shared records and the z-score of the difference.

    ``scored_df`` must also have ``score`` and ``label``; duplicate rows are dropped. Placement
    values are derived from the distributed ROC curve, which avoids a cross join of records.
    """
    distinct_df = scored_df.select(model_col, id_col, "label", "score").distinct()
    a_df, b_df = (
        distinct_df.toDF(f"model_{suffix}", "record", "label", f"score_{suffix}")
        for suffix in "ab"
    )
    paired_df = (
        a_df.join(b_df, ["record", "label"]).filter("model_a < model_b").drop("record")
    )
    label_counts = [count_if(col("label") == label) for label in (0, 1)]

    def when_label(label: int, value: Column) -> Column:
        return when(col("label") == label, value)

    def variance_component(label: int) -> Column:
        sample_variance = var_samp(when_label(label, col("wins_a") - col("wins_b")))
        return ratio(
            sample_variance, label_counts[label] * F.pow(label_counts[1 - label], 2)
        )

    aucs = (
        ratio(avg(when_label(1, col(f"wins_{suffix}"))), label_counts[0]).alias(
            f"auc_{suffix}"
        )
        for suffix in "ab"
    )
    return (
        _with_concordant_counts(materialize(paired_df, "paired-scores"))
        .groupBy(*PAIR_KEYS)
        .agg(
            label_counts[1].alias("positives"),
            label_counts[0].alias("negatives"),
            *aucs,
            sqrt(variance_component(0) + variance_component(1)).alias("std_error"),
        )
        .withColumn("z", ratio(col("auc_a") - col("auc_b"), col("std_error")))
    )
