"""Keyword line queries: vocabulary size, co-occurrence and class similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, explode, get, size, sort_array

from tallyfold.domain.keyword_lines import with_class_and_words, with_words
from tallyfold.operators.cooccurrence import mine_frequent_itemsets, compute_pair_lift
from tallyfold.operators.counting import compute_keyword_coverage
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.similarity import find_nearest_anchors
from tallyfold.operators.sketches import (
    estimate_frequent_words,
    estimate_vocabulary_sizes,
)
from tallyfold.sources.tables import read_table

FREQUENT_SET_SHARE = 0.05
RULE_CONFIDENCE = 0.8
FREQUENT_KEYWORD_SHARE = 0.001
SUGGESTIONS = 3


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_words(read_table(spark, data_dir, "keyword_lines"))


def _read_class_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_class_and_words(read_table(spark, data_dir, "keyword_lines"))


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and approximate distinct keyword count for each class."""
    vocabulary_sizes = estimate_vocabulary_sizes(
        _read_class_records(spark, data_dir), ["classname"], col("words")
    )
    return vocabulary_sizes.toDF("classname", "line_count", "distinct_keywords")


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for keywords that account for at least 0.1% of all occurrences."""
    return estimate_frequent_words(
        _read_records(spark, data_dir), col("words"), FREQUENT_KEYWORD_SHARE
    )


def frequent_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent keyword itemsets that occur in at least 5% of lines."""
    model = mine_frequent_itemsets(
        _read_records(spark, data_dir), col("words"), FREQUENT_SET_SHARE
    )
    return model.freqItemsets.select(
        array_join(sort_array("items"), " ").alias("keywords"),
        size("items").alias("set_size"),
        col("freq").alias("line_count"),
    )


def keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with at least 80% confidence from the frequent keyword itemsets."""
    model = mine_frequent_itemsets(
        _read_records(spark, data_dir), col("words"), FREQUENT_SET_SHARE
    )
    return model.setMinConfidence(RULE_CONFIDENCE).associationRules.select(
        array_join(sort_array("antecedent"), " ").alias("keywords"),
        get("consequent", 0).alias("implied_keyword"),
        "confidence",
        "lift",
    )


def keyword_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for each pair of keywords that co-occur in a line."""
    pairs = compute_pair_lift(_read_records(spark, data_dir), col("words"))
    return pairs.toDF("keyword_a", "keyword_b", "pair_lines", "lift")


def keyword_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of lines containing each keyword, per power source."""
    class_sources = broadcast_if_small(read_table(spark, data_dir, "class_sources"))
    records = _read_class_records(spark, data_dir).join(
        class_sources, "classname", "left"
    )
    coverage = compute_keyword_coverage(records, ["power_source"], col("words"))
    return coverage.toDF("power_source", "keyword", "line_count", "source_lines", "pct")


def nearest_listed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest power sources for each unlisted class based on the most similar listed classes."""
    class_sources = read_table(spark, data_dir, "class_sources")
    counts = (
        _read_class_records(spark, data_dir)
        .select("classname", explode("words").alias("keyword"))
        .groupBy("classname", "keyword")
        .agg(count("*").alias("occurrences"))
    )
    return find_nearest_anchors(counts, "classname", class_sources, SUGGESTIONS).select(
        "classname",
        "place",
        col("anchor.classname").alias("listed_class"),
        "anchor.power_source",
        "similarity",
    )
