"""Pivots and group percentages over a small, known set of labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from tallyfold.functions.numbers import percent


def pivot_fill(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    labels: Sequence[str],
    value_col: str,
    agg_func: Callable[[Column], Column] = avg,
) -> DataFrame:
    """Pivot to one column per label, filling nulls with 0. Groups with no listed label are dropped.

    Conditional aggregation needs one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    agg_exprs = (
        coalesce(agg_func(when(col(pivot_col) == label, col(value_col))), lit(0)).alias(
            label
        )
        for label in labels
    )
    return df.filter(col(pivot_col).isin(*labels)).groupBy(*keys).agg(*agg_exprs)


def with_group_percentage(
    totals: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``pct``, each row's ``amount`` as a percentage of its group total.

    This uses a window, so it is intended for aggregated data with few rows per group.
    """
    return totals.withColumn(
        "pct", percent(amount, F.sum(amount).over(Window.partitionBy(*keys)))
    )
