"""Queries over count files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, when

from tallyfold.domain.powers import RANGE_KEYWORDS
from tallyfold.domain.reports import (
    IMPLEMENT,
    filter_attack_counts,
    sum_attack_counts,
    class_ranking,
    keyword_contrast,
    keyword_mix,
    keyword_rate_by_level,
    with_class_and_level,
)
from tallyfold.functions.numbers import percent
from tallyfold.jobs.keyword_files import load_counts
from tallyfold.learning.clustering import cluster
from tallyfold.operators.counting import TOTAL
from tallyfold.operators.ranking import top_n_per_group
from tallyfold.operators.reshaping import pivot_fill
from tallyfold.sources.count_files import (
    is_count_line,
    parse_count_lines,
    read_count_files,
)
from tallyfold.sources.lines import write_lines
from tallyfold.sources.tables import read_table
from tallyfold.storage.folders import materialize, make_scratch_folder

PIVOT_KEYWORDS = (TOTAL, IMPLEMENT, "weapon", *RANGE_KEYWORDS)
TOP_KEYWORDS = 10
FIGHTING_STYLES = 5


def _read_counts(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] | None = None
) -> DataFrame:
    return parse_count_lines(read_table(spark, data_dir, "count_lines"), keywords)


def _read_counts_from_files(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] | None = None
) -> DataFrame:
    path = f"{make_scratch_folder(spark, 'report')}/counts"
    write_lines(read_table(spark, data_dir, "count_lines"), path)
    return read_count_files(spark, path, keywords)


def load_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load count lines into a typed table with decoded keys, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "count_lines")
    return load_counts(lines, f"{make_scratch_folder(spark, 'load-counts')}/malformed")


def count_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, percentage and first line number of malformed lines per count file."""
    malformed_line_no = when(~is_count_line(col("line_text")), col("line_no"))
    return (
        read_table(spark, data_dir, "count_lines")
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count(malformed_line_no).alias("malformed_lines"),
            F.min(malformed_line_no).alias("first_malformed"),
        )
        .withColumn("pct", percent(col("malformed_lines"), col("line_count")))
    )


def class_power_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight core classes by number of attack powers, and include their power sources."""
    counts = _read_counts_from_files(spark, data_dir, [TOTAL])
    return class_ranking(counts, read_table(spark, data_dir, "class_sources"))


def defender_range_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the attack powers of the five defender classes by range keyword."""
    return keyword_mix(_read_counts_from_files(spark, data_dir, RANGE_KEYWORDS))


def implement_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of implement powers per attack level for classes that also use weapons."""
    return keyword_rate_by_level(
        _read_counts_from_files(spark, data_dir, [IMPLEMENT, TOTAL])
    )


def class_keyword_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each main class's keyword frequencies with other classes of the same power source."""
    class_sources = read_table(spark, data_dir, "class_sources")
    return keyword_contrast(_read_counts_from_files(spark, data_dir), class_sources)


def attack_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each class's keyword counts across attack levels."""
    return sum_attack_counts(_read_counts(spark, data_dir))


def class_level_keyword_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per class and level, with a mean count column for each main keyword."""
    counts = with_class_and_level(_read_counts(spark, data_dir, PIVOT_KEYWORDS))
    return pivot_fill(
        counts, ["classname", "level"], "keyword", PIVOT_KEYWORDS, "occurrences"
    )


def top_keywords_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent attack keywords per class."""
    totals = sum_attack_counts(_read_counts(spark, data_dir)).filter(
        ~col("keyword").isin(TOTAL, "")
    )
    order_by = [desc("occurrences"), asc("keyword")]
    top_keywords = top_n_per_group(totals, ["classname"], order_by, TOP_KEYWORDS)
    return top_keywords.select("classname", "place", "keyword", "occurrences")


def cluster_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all classes into five fighting styles by their range keyword shares."""
    counts = filter_attack_counts(_read_counts(spark, data_dir, RANGE_KEYWORDS))
    totals = pivot_fill(
        counts, ["classname"], "keyword", RANGE_KEYWORDS, "occurrences", F.sum
    )
    range_total = sum(map(col, RANGE_KEYWORDS))
    shares = totals.filter(range_total > 0).withColumns(
        {keyword: col(keyword) / range_total for keyword in RANGE_KEYWORDS}
    )
    return cluster(materialize(shares, "range-shares"), RANGE_KEYWORDS, FIGHTING_STYLES)
