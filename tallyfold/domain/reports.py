"""Attack power reports built from counts (``class_level``, ``keyword``, ``occurrences``)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, row_number

from tallyfold.domain.keyword_lines import decode_keys
from tallyfold.domain.powers import RANGE_KEYWORDS, UTILITY_LEVELS, is_attack_level
from tallyfold.functions.numbers import percent
from tallyfold.operators.counting import TOTAL, sum_counts
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.reshaping import pivot_fill, with_group_percentage
from tallyfold.storage.folders import materialize

# Default classes for each report.
CORE_CLASSES = (
    "Fighter",
    "Cleric",
    "Rogue",
    "Wizard",
    "Ranger",
    "Paladin",
    "Warlock",
    "Warlord",
)
DEFENDER_CLASSES = ("Fighter", "Warden", "Swordmage", "Battlemind", "Paladin")
IMPLEMENT_CLASSES = ("Swordmage", "Avenger", "Bard", "Paladin", "Druid")

IMPLEMENT = "implement"


class ReportSettings(NamedTuple):
    """Level, class and keyword filters for the three standard reports."""

    exclude_levels: Sequence[int] = UTILITY_LEVELS
    ranked_classes: Sequence[str] = CORE_CLASSES
    mix_classes: Sequence[str] = DEFENDER_CLASSES
    mix_keywords: Sequence[str] = RANGE_KEYWORDS
    rate_classes: Sequence[str] = IMPLEMENT_CLASSES
    rate_keyword: str = IMPLEMENT

    @property
    def keywords(self) -> list[str]:
        """All keywords required by the reports."""
        return [TOTAL, self.rate_keyword, *self.mix_keywords]


def with_class_and_level(counts_df: DataFrame) -> DataFrame:
    """Add ``classname`` and ``level`` columns decoded from ``class_level``."""
    return decode_keys(counts_df, col("class_level"))


def filter_attack_counts(
    counts_df: DataFrame, exclude_levels: Sequence[int] = UTILITY_LEVELS
) -> DataFrame:
    """Decode the keys and drop the utility levels."""
    return with_class_and_level(counts_df).filter(is_attack_level(exclude_levels))


def sum_attack_counts(
    counts_df: DataFrame, exclude_levels: Sequence[int] = UTILITY_LEVELS
) -> DataFrame:
    """Sum each class's keyword counts over the attack levels."""
    return sum_counts(
        filter_attack_counts(counts_df, exclude_levels), ["classname", "keyword"]
    )


def class_ranking(
    counts_df: DataFrame,
    sources_df: DataFrame,
    classes: Sequence[str] = CORE_CLASSES,
    exclude_levels: Sequence[int] = UTILITY_LEVELS,
) -> DataFrame:
    """Rank classes by attack power count and include each class's power source."""
    sort_order = [desc("attack_powers"), asc("classname")]
    class_filter = col("classname").isin(*classes)
    return (
        sum_attack_counts(counts_df, exclude_levels)
        .filter(class_filter & (col("keyword") == TOTAL))
        .join(sources_df.filter(class_filter), "classname", "left")
        .select("classname", "power_source", col("occurrences").alias("attack_powers"))
        .orderBy(*sort_order)
        # There is at most one row per class. An explicit limit lets Spark rank without a shuffle.
        .limit(len(classes))
        .withColumn("place", row_number().over(Window.orderBy(*sort_order)))
        .orderBy("place")
    )


def keyword_mix(
    counts_df: DataFrame,
    classes: Sequence[str] = DEFENDER_CLASSES,
    keywords: Sequence[str] = RANGE_KEYWORDS,
    exclude_levels: Sequence[int] = UTILITY_LEVELS,
) -> DataFrame:
    """Compute each class's percentage distribution of the selected keywords in attack powers."""
    is_selected = col("classname").isin(*classes) & col("keyword").isin(*keywords)
    totals_df = sum_attack_counts(counts_df, exclude_levels).filter(is_selected)
    return with_group_percentage(totals_df, ["classname"], col("occurrences"))


def keyword_rate_by_level(
    counts_df: DataFrame,
    classes: Sequence[str] = IMPLEMENT_CLASSES,
    keyword: str = IMPLEMENT,
    exclude_levels: Sequence[int] = UTILITY_LEVELS,
) -> DataFrame:
    """Compute a keyword's occurrences per 100 powers, ordered by class and attack level."""
    filtered_df = filter_attack_counts(counts_df, exclude_levels).filter(
        col("classname").isin(*classes)
    )
    group_keys = ["classname", "level"]
    count_col = f"{keyword}_count"
    total_col = f"{TOTAL}_count"
    return (
        pivot_fill(
            filtered_df, group_keys, "keyword", [keyword, TOTAL], "occurrences", F.sum
        )
        .toDF(*group_keys, count_col, total_col)
        .withColumn("pct", percent(col(count_col), col(total_col)))
        .orderBy(*group_keys)
    )


def keyword_contrast(
    counts_df: DataFrame,
    sources_df: DataFrame,
    classes: Sequence[str] | None = None,
    keywords: Sequence[str] | None = None,
    exclude_levels: Sequence[int] = UTILITY_LEVELS,
) -> DataFrame:
    """Compare each class's observed and expected keyword counts within its power source.

    ``expected`` is the keyword's total for the power source, weighted by the class's share of
    powers. Classes that have no powers or source, or are not in ``classes``, are excluded from
    both the output and the peer totals.
    """
    if classes is not None:
        sources_df = sources_df.filter(col("classname").isin(*classes))
    totals_df = sum_attack_counts(counts_df, exclude_levels).join(
        sources_df, "classname"
    )
    totals_df = materialize(totals_df.filter(col("occurrences") > 0), "class-totals")
    keyword = col("keyword")
    filtered_df = totals_df.filter(
        ~keyword.isin(TOTAL, "") if keywords is None else keyword.isin(*keywords)
    )
    share = col("occurrences") / F.sum("occurrences").over(
        Window.partitionBy("power_source")
    )
    shares_df = totals_df.filter(keyword == TOTAL).select(
        "classname", "power_source", share.alias("part")
    )
    filtered_df = filtered_df.join(shares_df, "classname", "semi")
    pooled_df = filtered_df.groupBy("power_source", "keyword").agg(
        F.sum("occurrences").alias("pooled")
    )
    observed = coalesce("occurrences", lit(0))
    expected = col("pooled") * col("part")
    join_keys = ["classname", "keyword", "power_source"]
    return (
        join_lookup(pooled_df, shares_df, ["power_source"], "inner")
        .join(filtered_df, join_keys, "left")
        .select(
            *join_keys,
            observed.alias("occurrences"),
            (col("pooled") - observed).alias("peer_occurrences"),
            expected.alias("expected"),
            (observed / expected).alias("ratio"),
        )
    )


def build_all_reports(
    counts_df: DataFrame,
    sources_df: DataFrame,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Union the three reports as ``report``, ``classname``, ``detail``, ``amount`` and ``pct``."""

    def align_schema(
        name: str, df: DataFrame, detail_col: str, amount_col: str, pct: Column
    ) -> DataFrame:
        return df.select(
            lit(name).alias("report"),
            "classname",
            col(detail_col).cast("string").alias("detail"),
            col(amount_col).alias("amount"),
            pct.cast("double").alias("pct"),
        )

    (
        exclude_levels,
        ranked_classes,
        mix_classes,
        mix_keywords,
        rate_classes,
        rate_keyword,
    ) = settings
    # Filter, aggregate and materialize the counts once so all three reports can reuse them.
    filtered_df = filter_attack_counts(counts_df, exclude_levels).filter(
        col("classname").isin(*ranked_classes, *mix_classes, *rate_classes)
    )
    counts_df = materialize(
        sum_counts(filtered_df, ["class_level", "keyword"]), "report-counts"
    )
    ranking_df = class_ranking(counts_df, sources_df, ranked_classes, exclude_levels)
    mix_df = keyword_mix(counts_df, mix_classes, mix_keywords, exclude_levels)
    rate_df = keyword_rate_by_level(
        counts_df, rate_classes, rate_keyword, exclude_levels
    )
    pct = col("pct")
    return (
        align_schema("ranking", ranking_df, "power_source", "attack_powers", lit(None))
        .union(align_schema("range_mix", mix_df, "keyword", "occurrences", pct))
        .union(
            align_schema(
                f"{rate_keyword}_rate", rate_df, "level", f"`{rate_keyword}_count`", pct
            )
        )
    )
