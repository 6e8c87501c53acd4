"""Deduplication for streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, whereas an
    aggregation combines duplicates map-side. The current timestamp is constant within a batch,
    even on replay, so a row is new if its minimum and maximum batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
