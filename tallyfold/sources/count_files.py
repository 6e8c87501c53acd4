"""Read and write count files: headerless lines of the form ``'key','keyword',count``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
)

from tallyfold.operators.execution import compute_once
from tallyfold.sources.lines import read_lines, write_lines

# Other tools may leave apostrophes unescaped and put spaces after the commas.
LENIENT_LINE_PATTERN = r"(?s)\A'(.*?)', *'(.*)', *([0-9]{1,12})\z"
# This module escapes apostrophes by doubling them, so any key and keyword round-trip exactly.
STRICT_LINE_PATTERN = r"\A'((?:[^']++|'')*+)','((?:[^']++|'')*+)',([0-9]{1,18})\z"
# For files in either format: try the strict pattern, then fall back to the lenient one.
COMBINED_LINE_PATTERN = f"{STRICT_LINE_PATTERN}|{LENIENT_LINE_PATTERN}"


def _might_contain_keywords(line: Column, keywords: Sequence[str]) -> Column:
    """Build a substring prefilter that skips the regex for most lines with other keywords."""
    condition = lit(False)
    for keyword in keywords:
        condition |= line.contains(keyword.rpartition("'")[2] + "',")
    return condition


def parse_count_lines(
    lines: DataFrame,
    keywords: Sequence[str] | None = None,
    grammar: str = LENIENT_LINE_PATTERN,
) -> DataFrame:
    """Parse ``line_text``, replacing it with ``class_level``, ``keyword`` and ``occurrences``.

    Malformed lines are dropped. If ``keywords`` is given, only rows for those keywords are kept.
    """
    line = col("line_text")
    candidates = (
        lines.filter(_might_contain_keywords(line, keywords)) if keywords else lines
    )
    # Extract all three fields in one regex match. Newline is a safe delimiter, as lines have none.
    replacement = (
        "$1$4\n$2$5\n$3$6" if grammar == COMBINED_LINE_PATTERN else "$1\n$2\n$3"
    )
    delimited = regexp_replace(line, grammar, replacement)
    fields = split(replace(delimited, lit("''"), lit("'")), "\n")
    counts = (
        compute_once(candidates, _fields=fields)
        .filter(size("_fields") == 3)
        .withColumns(
            {
                "class_level": get("_fields", 0),
                "keyword": get("_fields", 1),
                "occurrences": get("_fields", 2).try_cast("bigint"),
            }
        )
        .drop("line_text", "_fields")
    )
    return counts.filter(col("keyword").isin(*keywords)) if keywords else counts


def is_count_line(line: Column) -> Column:
    """Check whether a count line is well-formed. Null evaluates to false."""
    return line.isNotNull() & line.rlike(LENIENT_LINE_PATTERN)


def read_count_files(
    spark: SparkSession,
    path: str,
    keywords: Sequence[str] | None = None,
    grammar: str = LENIENT_LINE_PATTERN,
) -> DataFrame:
    """Read ``class_level string, keyword string, occurrences bigint`` from count files."""
    return parse_count_lines(read_lines(spark, path), keywords, grammar)


def write_count_files(
    counts: DataFrame, path: str, num_files: int | None = None
) -> None:
    """Write ``class_level``, ``keyword`` and ``occurrences``, overwriting existing output."""

    def quote_field(column: str) -> Column:
        return concat(lit("'"), replace(column, lit("'"), lit("''")), lit("'"))

    line = concat_ws(
        ",", quote_field("class_level"), quote_field("keyword"), "occurrences"
    )
    write_lines(counts.select(line.alias("line_text")), path, num_files)
