"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tallyfold.functions.numbers import finite_or_null
from tallyfold.storage.folders import materialize

# A theta sketch of 2^14 entries is exact up to that many distinct words, and has a standard
# error of 0.8% beyond that.
VOCABULARY_SKETCH_BITS = 14


def _partition_bucket(df: DataFrame) -> Column:
    """Assign input partitions to buckets so that no task merges a sketch from every partition."""
    num_buckets = df.sparkSession.sparkContext.defaultParallelism
    return (spark_partition_id() % num_buckets).alias("lane")


def estimate_vocabulary_sizes(
    df: DataFrame, keys: Sequence[str], words: Column
) -> DataFrame:
    """Return each group's exact ``records`` count and approximate ``distinct_words`` count.

    A theta sketch depends only on the set of words, not on their order or duplicates.
    """
    return (
        df.select(
            *keys,
            _partition_bucket(df),
            posexplode_outer(words).alias("position", "word"),
        )
        .groupBy(*keys, "lane")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("records"),
            theta_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("records"),
            theta_union_agg("sketch", VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
        .select(
            *keys, "records", theta_sketch_estimate("sketch").alias("distinct_words")
        )
    )


def estimate_frequent_words(
    df: DataFrame, words: Column, min_share: float
) -> DataFrame:
    """Find all words with at least ``min_share`` of ``all_occurrences``, and none below half that.

    Each bucket's frequent-items sketch overcounts by at most 0.1 * ``min_share``, and returns
    enough words that any omitted word has a share of at most 0.35 * ``min_share``. Estimates are
    summed across buckets, and the threshold allows for both errors.
    """
    max_tracked = 35 / min_share
    top_k = 4 / min_share
    threshold = 0.625 * min_share
    top_words = expr(
        f"approx_top_k(word, {math.ceil(top_k)}, {math.ceil(max_tracked)})"
    )
    bucket_sketches = materialize(
        df.select(_partition_bucket(df), explode(words).alias("word"))
        .groupBy("lane")
        .agg(top_words.alias("top"), count("*").alias("words")),
        "word-sketches",
    )
    return (
        bucket_sketches.select(inline("top").alias("keyword", "estimate"))
        .groupBy("keyword")
        .agg(F.sum("estimate").alias("occurrences"))
        .withColumn("all_occurrences", bucket_sketches.agg(F.sum("words")).scalar())
        .filter(col("occurrences") >= col("all_occurrences") * threshold)
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of each column's finite values, with rank error up to 1/``accuracy``."""
    probabilities = [pct / 100 for pct in percentiles]
    summaries = (
        struct(
            count(finite_or_null(col(column))).alias("value_count"),
            percentile_approx(
                finite_or_null(col(column)), probabilities, accuracy
            ).alias("estimates"),
        ).alias(column)
        for column in columns
    )
    pct = get(lit(list(percentiles)), col("position")).alias("pct")
    return (
        df.groupBy(*keys)
        .agg(*summaries)
        .unpivot(list(keys), list(columns), "column_name", "summary")
        .select("*", posexplode("summary.estimates").alias("position", "estimate"))
        .select(*keys, "column_name", pct, "summary.value_count", "estimate")
    )
