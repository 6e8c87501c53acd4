"""Keyword counts per group, each computed in one aggregation with a map-side combine."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    split,
    when,
)

from tallyfold.functions.keyed_lines import line_key
from tallyfold.functions.numbers import percent
from tallyfold.operators.joins import broadcast_if_small, join_null_safe
from tallyfold.storage.folders import materialize

TOTAL = "total"


def explode_keywords(df: DataFrame, keys: Sequence[str], words: Column) -> DataFrame:
    """Explode each record into one row per word, plus a ``total`` row flagged by ``is_total``."""
    with_total = concat(array(lit(TOTAL)), coalesce(words, array()))
    exploded = df.select(*keys, posexplode(with_total).alias("position", "keyword"))
    return exploded.select(*keys, "keyword", (col("position") == 0).alias("is_total"))


def keyword_counts(df: DataFrame, keys: Sequence[str], words: Column) -> DataFrame:
    """Count each group's records and the occurrences of each of its words."""
    return (
        explode_keywords(df, keys, words)
        .groupBy(*keys, "keyword", "is_total")
        .agg(count("*").alias("occurrences"))
    )


def count_keyed_lines(lines: DataFrame) -> DataFrame:
    """Count the keywords in ``line_text`` per line key, following the count file format.

    Lines are split on single spaces, empty tokens are counted, and each line adds one ``total``.
    The format has no flag for that row, so the literal word "total" is included in its count.
    """
    line = col("line_text")
    keyed_lines = lines.filter(line != "").select(
        line_key(line).alias("class_level"), "line_text"
    )
    keyword = when(col("position") == 0, TOTAL).otherwise(col("piece"))
    return (
        keyed_lines.select(
            "class_level", posexplode(split(line, " ")).alias("position", "piece")
        )
        .groupBy("class_level", keyword.alias("keyword"))
        .agg(count("*").alias("occurrences"))
    )


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``occurrences`` per key."""
    return counts.groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"))


def align_counts(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Sum several count tables by key into one column per table, with 0 for missing keys.

    Aggregating their union once avoids per-table aggregations and a full outer join.
    """
    tagged_tables = (
        table.select(*keys, "occurrences", lit(name).alias("table"))
        for name, table in tables.items()
    )
    sums = (
        F.sum(when(col("table") == name, col("occurrences")).otherwise(0)).alias(name)
        for name in tables
    )
    return functools.reduce(DataFrame.union, tagged_tables).groupBy(*keys).agg(*sums)


def compute_keyword_coverage(
    df: DataFrame, keys: Sequence[str], words: Column
) -> DataFrame:
    """Compute the count (``holders``) and ``pct`` of each group's ``records`` containing each word."""
    counts = materialize(keyword_counts(df, keys, array_distinct(words)), "coverage")
    group_sizes = counts.filter("is_total").select(
        *keys, col("occurrences").alias("records")
    )
    doc_frequencies = counts.filter(~col("is_total")).select(
        *keys, "keyword", col("occurrences").alias("holders")
    )
    return join_null_safe(
        doc_frequencies, broadcast_if_small(group_sizes), keys
    ).withColumn("pct", percent(col("holders"), col("records")))
