"""Impute missing values in numeric columns. Null, NaN and infinite values count as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from tallyfold.functions.numbers import finite_or_null, ratio
from tallyfold.operators.joins import broadcast_if_small, join_null_safe
from tallyfold.storage.folders import materialize


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_filled``, imputed with the overall mean, and a ``<column>_missing`` flag."""
    new_columns = {}
    for column in columns:
        value = finite_or_null(col(column))
        # Spark merges these scalar subqueries into a single scan.
        new_columns[f"{column}_filled"] = coalesce(value, df.agg(avg(value)).scalar())
        new_columns[f"{column}_missing"] = value.isNull()
    return df.withColumns(new_columns)


def impute_group_mean(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Add ``<column>_filled``, imputed with the group mean or, failing that, the overall mean.

    ``filled_from`` records the source of each value.
    """
    value = finite_or_null(col(column))
    sums = df.groupBy(*keys).agg(
        F.sum(value).alias("_sum"), count(value).alias("_count")
    )
    group_stats = materialize(sums, "group-means")
    group_mean = ratio(col("_sum"), col("_count"))
    overall_mean = group_stats.agg(ratio(F.sum("_sum"), F.sum("_count"))).scalar()
    source = when(value.isNotNull(), "own").when(col("_count") > 0, "group")
    return join_null_safe(df, broadcast_if_small(group_stats), keys, "left").select(
        *df.columns,
        coalesce(value, group_mean, overall_mean).alias(f"{column}_filled"),
        source.otherwise("overall").alias("filled_from"),
    )
