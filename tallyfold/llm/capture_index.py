"""Build a globally ordered index of web captures with an external merge sort.

Each task sorts its partition into a run, which is materialized to shared storage. The runs are
then range-partitioned into partitions of bounded size, and one task per range merges its slices of
all the runs with a loser tree. The sort key ends with a capture's archive file and offset, so even
the captures of a heavily skewed URL are spread over many partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyfold.llm.urls import url_key
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.ranking import with_row_index_from_runs
from tallyfold.storage.folders import materialize

SORT_COLUMNS = ("url_key", "captured_at", "page_id", "file", "offset")


def loser_tree_merge[Key](runs: Sequence[Iterable[Key]]) -> Iterator[Key]:
    """Perform a k-way merge of sorted runs, with one comparison per tree level for each key.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    the comparisons on the path from its leaf to the root are repeated.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + num_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _to_sort_keys(column: pa.ChunkedArray) -> list[tuple]:
    """Convert a column to Python sort keys that match Spark's ordering, with nulls first."""
    values = column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    return [() if value is None else (value,) for value in values.to_pylist()]


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        # A shuffle does not guarantee row order, so restore the stored order of the runs first.
        table = pa.Table.from_batches(input_batches).sort_by("serial")
        keys = list(
            zip(
                *(_to_sort_keys(table[name]) for name in SORT_COLUMNS),
                range(len(table)),
            )
        )
        run_bounds = [
            0,
            *(np.flatnonzero(np.diff(table["run"].to_numpy())) + 1),
            len(table),
        ]
        merged_keys = loser_tree_merge(
            [keys[start:end] for start, end in pairwise(run_bounds)]
        )
        yield from table.take([key[-1] for key in merged_keys]).to_batches(10_000)


def build_capture_index(
    records_df: DataFrame, *, range_rows: int = 100_000
) -> DataFrame:
    """Index the records from ``read_warc``, adding ``url_key``, ``ordinal`` and ``capture_no``.

    ``ordinal`` is a zero-based global row number ordered by URL key and capture time, nulls first,
    with ties broken by page id, file and offset. ``capture_no`` is a one-based row number within
    each URL key. Duplicate captures are numbered separately, payloads are dropped, existing columns
    with the added names are replaced, and empty input gives empty output.
    """
    keyed_df = records_df.drop("payload", "ordinal", "capture_no")
    keyed_df = keyed_df.withColumn("url_key", url_key(col("url")))
    non_key_struct = struct(
        *(name for name in keyed_df.columns if name not in SORT_COLUMNS)
    ).alias("others")
    position_cols = {
        "run": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    runs_df = (
        keyed_df.select(*SORT_COLUMNS, non_key_struct)
        .sortWithinPartitions(*SORT_COLUMNS)
        .withColumns(position_cols)
    )
    runs_df = materialize(runs_df, "capture-runs")

    parallelism = records_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = runs_df.repartitionByRange(
        max(parallelism, math.ceil(runs_df.count() / range_rows)), *SORT_COLUMNS
    )
    merged_df = partitioned_df.mapInArrow(_merge_range, runs_df.schema).drop(
        *position_cols
    )
    index_df = with_row_index_from_runs(merged_df, [], spark_partition_id(), "ordinal")

    url_stats_df = index_df.groupBy("url_key").agg(
        F.min("ordinal").alias("first"), count("*").alias("n")
    )
    index_df = join_lookup(
        index_df, url_stats_df.filter("n > 1").drop("n"), ["url_key"]
    )
    capture_no = col("ordinal") - coalesce("first", "ordinal") + 1
    return index_df.select(
        *SORT_COLUMNS, "others.*", "ordinal", capture_no.alias("capture_no")
    )
