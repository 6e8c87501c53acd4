"""The keyword line format: a ``<class>_<level>`` key followed by space-delimited keywords.

Encoding a class and level as a composite key is lossy, so these keys are only used in files
exchanged with other tools. Within a job, class and level remain separate columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    when,
)

from tallyfold.functions.text import split_words

# A key is a sequence of name characters ending in an underscore, followed by digits. Keys that
# do not match fall back to UNKNOWN_CLASS and UNKNOWN_LEVEL.
KEY_PATTERN = r"(?<![A-Za-z'_-])[A-Za-z'_-]{2,}+(?<=_)[0-9]++"
UNKNOWN_CLASS = "dunno"
UNKNOWN_LEVEL = -1


def encode_key(classname: Column, level: Column) -> Column:
    """Encode a class and level as a composite key, replacing whitespace with underscores."""
    return concat(regexp_replace(classname, r"\s", "_"), lit("_"), level.cast("string"))


def match_key(key: Column) -> Column:
    """Return the first substring matching ``KEY_PATTERN``, or an empty string if there is none."""
    return regexp_extract(key, KEY_PATTERN, 0)


def decode_match(match: Column) -> tuple[Column, Column]:
    """Decode a ``match_key`` result into class and level, replacing underscores with spaces."""
    digits = substring_index(match, "_", -1)
    level = when(match != "", digits.try_cast("int"))
    name = replace(left(match, length(match) - length(digits) - 1), lit("_"), lit(" "))
    return (
        when(level.isNotNull(), name).otherwise(UNKNOWN_CLASS),
        coalesce(level, lit(UNKNOWN_LEVEL)),
    )


def format_keyed_line(key: Column, keywords: Column) -> Column:
    """Concatenate a key and its keywords. Null keywords count as empty; a null key returns null."""
    return concat(key, lit(" "), coalesce(keywords, lit("")))


def line_key(line: Column) -> Column:
    """Return the text before a line's first space, which may be empty."""
    return substring_index(line, " ", 1)


def line_keywords(line: Column) -> Column:
    """Return the non-empty tokens after the key, preserving order and duplicates."""
    return split_words(substr(line, length(line_key(line)) + 1), " ")
