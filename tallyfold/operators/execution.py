"""Helpers for controlling physical plans, caching and job concurrency."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, spark_partition_id, struct

from tallyfold.storage.folders import get_file_size

# Below this on-disk size, parsing the text is faster than shuffling it.
MIN_BYTES_PER_TASK = 400_000


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Increase parallelism for a table with few input splits and expensive per-row processing.

    Large tables already have enough splits and are never shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_splits > 2 * num_cores:
        return df
    input_bytes = sum(get_file_size(spark, uri) for uri in df.inputFiles())
    num_tasks = min(num_cores, input_bytes // MIN_BYTES_PER_TASK)
    if 2 < num_tasks <= 2 * num_splits:
        # One split reads a whole Parquet row group, which can leave the other splits empty.
        num_splits = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df


def compute_once(rows: DataFrame, /, **values: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each once per row however often it is used.

    Predicate pushdown inlines a projected expression into every filter, including inferred
    ones. A generator prevents this, as Spark does not push filters on its output below it.
    """
    passthrough_cols = (name for name in rows.columns if name not in values)
    return rows.withColumns(values).select(
        *passthrough_cols, inline(array(struct(*values)))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within a ``with`` block, keeping lineage so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, func: Callable, items: Collection) -> list:
    """Apply ``func`` to each item in its own thread. Spark jobs inherit the caller's job group."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Concurrently run a few independent steps that submit Spark jobs, and return their results."""
    return run_concurrently(spark, lambda step: step(), steps)
