"""Frequency-ordered category indices, stored as a table to support any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, col, count, desc

from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.profiling import value_counts
from tallyfold.operators.ranking import with_sorted_row_index
from tallyfold.storage.folders import materialize


def fit_category_indices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, then by code point."""
    counts = value_counts(df, columns).filter(col("category").isNotNull())
    order_by = [desc("frequency"), asc("category")]
    return materialize(
        with_sorted_row_index(counts, ["column_name"], order_by, "index"), "categories"
    )


def index_category(
    df: DataFrame, indices: DataFrame, column: str, keep_other: bool = False
) -> DataFrame:
    """Add ``<column>_index`` using the fitted indices.

    Null and unseen values map to null or, with ``keep_other``, to the next unused index.
    """
    output_col = f"{column}_index"
    lookup = indices.filter(col("column_name") == column).select(
        col("category").alias(column), col("index").cast("int").alias(output_col)
    )
    indexed = df.join(broadcast_if_small(lookup), column, "left")
    if not keep_other:
        return indexed
    other_index = lookup.agg(count("*").cast("int")).scalar()
    return indexed.withColumn(output_col, coalesce(output_col, other_index))
