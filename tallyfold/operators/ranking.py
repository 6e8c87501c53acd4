"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyfold.operators.joins import join_lookup
from tallyfold.storage.folders import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so a skewed group
    shuffles at most ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_row_index_from_runs(
    df: DataFrame, keys: Sequence[str], run_id: Column, output_col: str
) -> DataFrame:
    """Add a 0-based row index per group to data that is already in sorted runs.

    A run is a contiguous, ordered sequence of one group's rows within a partition.
    ``run_id`` identifies and orders a group's runs. The window operates only on run lengths,
    not on individual rows.
    """
    id_columns = {"_run": run_id, "_serial": monotonically_increasing_id()}
    # The IDs change when a partition is recomputed, so materialize them before using them twice.
    with_ids = materialize(df.withColumns(id_columns), "runs")
    cumulative_window = Window.partitionBy(*keys).orderBy("_run")
    offset = (
        F.sum("length").over(cumulative_window) - col("length") - col("first_serial")
    )
    offsets = (
        with_ids.groupBy(*keys, "_run")
        .agg(count("*").alias("length"), F.min("_serial").alias("first_serial"))
        .select(*keys, "_run", offset.alias("_offset"))
    )
    row_index = (col("_serial") + col("_offset")).alias(output_col)
    return join_lookup(with_ids, offsets, [*keys, "_run"]).select(
        *df.columns, row_index
    )


def with_sorted_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 0-based row index per group using a range-partitioned sort."""
    return with_row_index_from_runs(
        df.orderBy(*keys, *order_by), keys, spark_partition_id(), output_col
    )
