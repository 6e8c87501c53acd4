"""Read and write ROC curves as CSV files with the header ``FPR,TPR``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.learning.roc import roc_curve
from tallyfold.operators.ranking import with_sorted_row_index
from tallyfold.sources.csv_files import read_csv, write_csv
from tallyfold.storage.folders import materialize


def write_roc_file(scored_df: DataFrame, split: str, path: str) -> None:
    """Write the ROC curve for one split of the scored rows, ordered from (0, 0) to (1, 1)."""
    curve_df = roc_curve(scored_df.filter(col("side") == split), ["side"])
    # A global sort samples its input first, so materialize the curve to avoid computing it twice.
    points_df = materialize(curve_df.select("fpr", "tpr"), "roc-curve")
    write_csv(points_df.orderBy("fpr", "tpr").toDF("FPR", "TPR"), path)


def read_roc_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ROC curve without its two synthetic endpoints, numbering the points from 1.

    Both rates are non-decreasing along the curve, so sorting restores the point order regardless
    of line order. The synthetic (1, 1) duplicates the last real point.
    """
    points_df = read_csv(spark, path, "fpr double, tpr double").distinct()
    observed_df = points_df.filter((col("fpr") > 0) | (col("tpr") > 0))
    indexed_df = with_sorted_row_index(
        observed_df, [], [col("fpr"), col("tpr")], "position"
    )
    return indexed_df.select((col("position") + 1).alias("point_no"), "fpr", "tpr")
