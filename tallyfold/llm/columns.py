"""Schema-agnostic column helpers."""

import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, translate


def unused_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    candidates = (f"_{prefix}{suffix}" for suffix in itertools.count())
    return next(name for name in candidates if name not in existing)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column via a generator, so that filter pushdown cannot recompute it."""
    return df.withColumn(name, explode(array(value)))


def text_or_empty(text: Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(text.cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
