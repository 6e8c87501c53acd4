"""Test that Python tasks receive texts in bounded batches and run cleanup on completion."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, rpad

from tallyfold.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, map_texts

ROWS, TEXT_BYTES = 12, BATCH_BYTES // 2


@pytest.fixture
def unconfigured(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield spark
    spark.conf.unset(BATCH_BYTES_SETTING)


def collect_batch_sizes(spark):
    def count_batch_rows(texts):
        return pa.array([len(texts)] * len(texts))

    text_col = rpad(col("id").cast("string"), TEXT_BYTES, "a")
    batch_size_col = map_texts(
        text_col, count_batch_rows, pa.int64(), slice_bytes=1 << 30
    )
    return [
        size
        for (size,) in spark.range(ROWS, numPartitions=1)
        .select(batch_size_col)
        .collect()
    ]


def test_long_texts_arrive_in_small_batches(unconfigured):
    batch_sizes = collect_batch_sizes(unconfigured)
    assert len(batch_sizes) == ROWS and max(batch_sizes) <= 3


def test_respects_session_batch_size_config(unconfigured):
    unconfigured.conf.set(BATCH_BYTES_SETTING, 1 << 30)
    assert collect_batch_sizes(unconfigured) == [ROWS] * ROWS


def test_finish_callback_runs_once_per_task(spark):
    finish_calls = spark.sparkContext.accumulator(0)
    identity_col = map_texts(
        col("id"), lambda texts: texts, pa.string(), finish=lambda: finish_calls.add(1)
    )
    assert len(spark.range(30, numPartitions=3).select(identity_col).collect()) == 30
    assert finish_calls.value == 3
