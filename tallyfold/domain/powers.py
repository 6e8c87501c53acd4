"""Parse power levels and extract keywords and other fields from HTML descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    desc,
    explode,
    isnotnull,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from tallyfold.functions.html_parsing import Selector
from tallyfold.functions.keyed_lines import encode_key, format_keyed_line
from tallyfold.functions.numbers import not_in, parse_integer
from tallyfold.functions.text import normalize_terms, split_words, collapse_whitespace
from tallyfold.operators.counting import keyword_counts
from tallyfold.operators.html import with_element_text, with_element_texts
from tallyfold.operators.ranking import top_n_per_group

DESCRIPTION = "description_raw"
# The first stat paragraph lists a power's keywords; links in the publication note name its books.
STAT_PARAGRAPH = Selector("p", "powerstat")
PUBLICATION_NOTE = Selector("p", "publishedIn")
LINK = Selector("a")

# Utility power levels; all other levels contain attack powers.
UTILITY_LEVELS = (2, 6, 10, 12, 16, 20, 22, 26, 30)
# Keywords that describe a power's range.
RANGE_KEYWORDS = ("melee", "ranged", "burst", "blast", "personal")

COUNT_KEYS = ("classname", "level", "keyword", "is_total")


def parse_level() -> Column:
    """Parse ``level_raw`` as an integer, returning null for invalid values."""
    return parse_integer(col("level_raw"), padded=True)


def is_attack_level(exclude_levels: Sequence[int] = UTILITY_LEVELS) -> Column:
    """Check that ``level`` is not in ``exclude_levels`` (the utility levels by default)."""
    return not_in(col("level"), exclude_levels)


def with_valid_level(powers_df: DataFrame) -> DataFrame:
    """Add the parsed ``level`` and drop powers whose level is invalid."""
    return powers_df.withColumn("level", parse_level()).filter(col("level").isNotNull())


def attack_powers(powers_df: DataFrame) -> DataFrame:
    """Add the parsed ``level`` and filter to powers with a valid attack level."""
    return with_valid_level(powers_df).filter(is_attack_level())


def with_keyword_block(powers_df: DataFrame) -> DataFrame:
    """Add ``block``, the raw text of the keyword paragraph, or null if there is none."""
    return with_element_text(powers_df, DESCRIPTION, {"block": STAT_PARAGRAPH})


def with_keywords(powers_df: DataFrame) -> DataFrame:
    """Add ``keywords``: the keyword paragraph lowercased and single-spaced, with commas removed."""
    keywords = collapse_whitespace(normalize_terms(col("block")))
    return with_keyword_block(powers_df).withColumn("keywords", keywords).drop("block")


def keyword_list() -> Column:
    """Split ``keywords`` into an array of words."""
    return split_words(col("keywords"), " ")


def count_power_keywords(
    powers_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count powers and keyword occurrences per class and valid level."""
    group_keys = ["classname", "level", *extra_keys]
    return keyword_counts(
        with_keywords(with_valid_level(powers_df)), group_keys, keyword_list()
    )


def build_dump_key() -> Column:
    """Build a power's keyword line key, or null if it lacks a class or a valid level."""
    return encode_key(col("classname"), parse_level())


def build_keyed_lines(powers_df: DataFrame) -> DataFrame:
    """Build each power's keyword line as ``line_text``.

    Rows with a null key skip HTML parsing and produce a null line. The line format drops one
    leading space from the keyword text and preserves a trailing one.
    """
    terms = regexp_replace(normalize_terms(col("block")), r"\A ", "")
    line = format_keyed_line(col("key"), collapse_whitespace(terms, trim=False))
    keyed_df = powers_df.withColumn("key", build_dump_key())
    keyed_df = keyed_df.withColumn(
        DESCRIPTION, when(isnotnull("key"), col(DESCRIPTION))
    )
    return with_keyword_block(keyed_df).select("power_id", line.alias("line_text"))


def extract_stat_paragraphs(powers_df: DataFrame) -> DataFrame:
    """Explode stat paragraphs into a zero-based ``paragraph_no`` and raw ``paragraph`` text."""
    paragraphs = posexplode("paragraphs").alias("paragraph_no", "paragraph")
    parsed_df = with_element_texts(powers_df, DESCRIPTION, "paragraphs", STAT_PARAGRAPH)
    return parsed_df.select(*powers_df.columns, paragraphs)


def extract_sourcebooks(powers_df: DataFrame) -> DataFrame:
    """Return one row per power and distinct ``book`` it was published in."""
    titles = array_remove(
        transform("links", lambda link: collapse_whitespace(link)), ""
    )
    parsed_df = with_element_texts(
        powers_df, DESCRIPTION, "links", LINK, within=PUBLICATION_NOTE
    )
    return parsed_df.select(
        *powers_df.columns, explode(array_distinct(titles)).alias("book")
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each power's latest revision by ``scraped_at``, then by highest ``revision_id``."""
    sort_order = [desc("scraped_at"), desc("revision_id")]
    return top_n_per_group(revisions, ["power_id"], sort_order, 1).drop("place")
