"""Word co-occurrence within records: pair counts, lift and frequent itemsets."""

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tallyfold.operators.counting import keyword_counts
from tallyfold.operators.execution import compute_once
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.storage.folders import materialize

BLOCK_WORDS = 64


def count_word_pairs(
    df: DataFrame, words: Column, block_size: int = BLOCK_WORDS
) -> DataFrame:
    """Count the ``records`` containing each pair of distinct words, with ``word_a`` < ``word_b``.

    The number of pairs is quadratic in record length, so the work is split across tasks. Each
    record's sorted words are sliced into blocks, and each block pair is a bounded unit of work.
    One shuffle both merges identical block pairs, so duplicate records are exploded only once,
    and distributes a long record's block pairs across the cluster.
    """

    def slice_block(start_col: str) -> Column:
        return F.slice("words", col(start_col), block_size)

    def explode_block_starts(first_start: Column) -> Column:
        return explode(sequence(first_start, size("words"), lit(block_size)))

    block_pairs = (
        compute_once(df, words=sort_array(array_distinct(words)))
        .filter(size("words") > 1)
        .withColumn("left_start", explode_block_starts(lit(1)))
        .withColumn("right_start", explode_block_starts(col("left_start")))
        .groupBy(
            slice_block("left_start").alias("left"),
            when(
                col("right_start") > col("left_start"), slice_block("right_start")
            ).alias("right"),
        )
        .agg(count("*").alias("copies"))
    )
    later_words = coalesce("right", F.slice("left", col("position") + 2, block_size))
    return (
        block_pairs.select("*", posexplode("left").alias("position", "word_a"))
        .select("word_a", explode(later_words).alias("word_b"), "copies")
        .groupBy("word_a", "word_b")
        .agg(F.sum("copies").alias("records"))
    )


def compute_pair_lift(df: DataFrame, words: Column) -> DataFrame:
    """Return ``count_word_pairs`` with ``lift``, the ratio of observed to expected co-occurrence."""
    word_counts = materialize(
        keyword_counts(df, [], array_distinct(words)), "word-counts"
    )
    total_records = word_counts.filter("is_total").select("occurrences").scalar()
    doc_frequencies = broadcast_if_small(
        word_counts.filter(~col("is_total")).drop("is_total")
    )
    frequency_product = col("holders_a").cast("double") * col("holders_b")
    lift = col("records").cast("double") * total_records / frequency_product
    return (
        count_word_pairs(df, words)
        .join(doc_frequencies.toDF("word_a", "holders_a"), "word_a")
        .join(doc_frequencies.toDF("word_b", "holders_b"), "word_b")
        .select("word_a", "word_b", "records", lift.alias("lift"))
    )


def mine_frequent_itemsets(
    df: DataFrame, words: Column, min_support: float
) -> FPGrowthModel:
    """Fit an FP-growth model to find all word sets with a support of at least ``min_support``."""
    fp_growth = FPGrowth(
        # MLlib takes ceil(support * record count), and in floating point 0.07 * 100 exceeds 7.
        minSupport=min_support * (1 - 1e-14),
        numPartitions=df.sparkSession.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(df.select(array_distinct(words).alias("items")))
