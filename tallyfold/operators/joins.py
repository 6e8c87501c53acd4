"""Join helpers that check a table's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from tallyfold.storage.folders import materialize

BROADCAST_LIMIT_SETTING = "spark.tallyfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the uncompressed size in bytes of a row, or of the given columns."""
    return octet_length(to_json(struct(*(columns or ["*"]))))


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its uncompressed size is within the limit.

    The size is computed here unless the caller passes ``size``, the sum of ``estimate_row_bytes``.
    Larger tables are returned unchanged and use a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    if size is None:
        size = table.agg(F.sum(estimate_row_bytes())).first()[0] or 0
    return broadcast(table) if size <= int(limit) else table


def with_lookup_value(
    df: DataFrame, key: Column, table: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's value from a key-value table with unique keys, or null if unmatched."""
    return df.join(table.toDF("_key", output_col), key == col("_key"), "left").drop(
        "_key"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a computed lookup table, such as group statistics, onto every row.

    Unlike a window over ``keys``, this never needs a whole group in one task. The lookup is
    materialized first so its size can be measured, and because Spark can only split a skewed
    key if the other side of the join is not itself an aggregation.
    """
    return join_null_safe(
        df, broadcast_if_small(materialize(lookup, "lookup")), keys, how
    )
