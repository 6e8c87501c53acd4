"""Parse composite keys and keyword lines. Each non-empty line represents one power."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyfold.functions.keyed_lines import (
    decode_match,
    line_key,
    line_keywords,
    match_key,
)
from tallyfold.operators.execution import compute_once


def decode_keys(
    df: DataFrame, key: Column, output_cols: tuple[str, str] = ("classname", "level")
) -> DataFrame:
    """Decode each row's composite key into class and level columns named by ``output_cols``."""
    decoded_cols = dict(zip(output_cols, decode_match(col("_match"))))
    return compute_once(df.withColumn("_match", match_key(key)), **decoded_cols).drop(
        "_match"
    )


def with_words(lines_df: DataFrame) -> DataFrame:
    """Drop null and empty lines, and add the tokens after each line's key as ``words``."""
    line = col("line_text")
    return compute_once(lines_df.filter(line != ""), words=line_keywords(line))


def with_class_and_words(lines_df: DataFrame) -> DataFrame:
    """Apply ``with_words`` and decode each line's key into ``classname`` and ``level``."""
    return decode_keys(with_words(lines_df), line_key(col("line_text")))
