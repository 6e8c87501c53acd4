"""Text normalization. Whitespace means ASCII whitespace, so non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    instr,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def collapse_whitespace(text: Column, trim: bool = True) -> Column:
    """Collapse consecutive whitespace to a single space, and trim both ends if ``trim`` is set."""
    # Skip single spaces, by far the most common case, to avoid no-op replacements.
    collapsed = regexp_replace(text, r"\s(?:\s++|(?<! ))", " ")
    return F.trim(collapsed) if trim else collapsed


def normalize_terms(text: Column) -> Column:
    """Lowercase and remove commas, so ``A,b`` becomes ``ab``. Other punctuation is preserved."""
    return replace(lower(text), lit(","), lit(""))


def split_words(text: Column, separator: str = r"\s") -> Column:
    """Split on the ``separator`` regex into non-empty tokens, preserving order and duplicates."""
    return array_remove(split(text, separator), "")


def strip_inline_markup(html: Column) -> Column:
    """Replace bare ``br`` tags with spaces and remove bare lowercase ``b`` and ``i`` tags."""
    return regexp_replace(regexp_replace(html, "<[bB][rR] */?>", " "), "</?[bi]>", "")


def split_label(text: Column) -> tuple[Column, Column]:
    """Split ``Label: text`` on the first colon. The label is null if there is no colon."""
    colon_pos = instr(text, ":")
    label = when(colon_pos > 0, F.trim(substring_index(text, ":", 1)))
    return label, F.trim(substr(text, colon_pos + 1))
