"""Cosine similarity between sparse count vectors stored in long format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    monotonically_increasing_id,
    sqrt,
    struct,
)

from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.ranking import top_n_per_group
from tallyfold.storage.folders import materialize

# Similarities are rounded for ranking so that floating-point error cannot break ties.
RANKING_DECIMALS = 9


def _materialize_common_keywords(vectors: DataFrame, limit: int) -> DataFrame:
    """Materialize the top ``limit`` keywords by document frequency, each with a ``keyword_id``."""
    ranked = vectors.groupBy("keyword").count().orderBy(desc("count"), "keyword")
    keyword_id = monotonically_increasing_id().alias("keyword_id")
    return materialize(
        ranked.limit(limit).select("keyword", keyword_id), "common-keywords"
    )


def _compute_dot_products(
    query_vectors: DataFrame,
    key: str,
    anchor_weights: DataFrame,
    common_keywords: DataFrame,
) -> DataFrame:
    """Sum ``occurrences`` times ``weight`` per key and anchor, partitioned by ``key``.

    Common keywords pair most keys with most anchors, so their rows are repartitioned by key
    before the broadcast join with the weights, and the resulting pairs are never shuffled. The
    remaining keywords use a shuffle join, since their number grows with the input.
    """
    product = col("occurrences") * col("weight")
    common_products = (
        query_vectors.join(common_keywords, "keyword")
        .repartition(key)
        .join(
            broadcast_if_small(
                anchor_weights.join(common_keywords, "keyword").drop("keyword")
            ),
            "keyword_id",
        )
        .select(key, "anchor", product.alias("dot"))
    )
    rare_products = (
        query_vectors.join(common_keywords, "keyword", "anti")
        .join(anchor_weights.join(common_keywords, "keyword", "anti"), "keyword")
        .groupBy(key, "anchor")
        .agg(F.sum(product).alias("dot"))
        .repartition(key)
    )
    return (
        common_products.union(rare_products)
        .groupBy(key, "anchor")
        .agg(F.sum("dot").alias("dot"))
    )


def find_nearest_anchors(
    counts: DataFrame,
    key: str,
    anchors: DataFrame,
    top_n: int,
    broadcast_weights: int = 50_000,
) -> DataFrame:
    """For each non-anchor key, find the ``top_n`` most similar anchors that share a keyword with it.

    ``counts`` has one row per ``key`` and ``keyword`` with its ``occurrences``, and ``anchors``
    has one row per anchor key. Returns ``key``, the anchor row as the struct ``anchor``,
    ``similarity`` and ``place``. Vectors are joined on shared keywords, so the cost is bounded by
    the number of count rows times the number of anchors.

    At most ``broadcast_weights`` anchor vector entries are broadcast, regardless of vocabulary
    size. This limit does not affect the result.
    """
    vectors = materialize(counts, "vectors")
    norms = vectors.groupBy(key).agg(
        sqrt(F.sum(F.pow("occurrences", 2))).alias("length")
    )
    tagged_norms = norms.join(
        anchors.select(key, struct("*").alias("anchor")), key, "left"
    )
    tagged_norms = materialize(tagged_norms, "vector-lengths")
    anchor_norms = broadcast_if_small(tagged_norms.filter(isnotnull("anchor")))
    anchor_weights = vectors.join(anchor_norms, key).select(
        "anchor", "keyword", (col("occurrences") / col("length")).alias("weight")
    )
    query_vectors = vectors.join(anchor_norms, key, "anti")
    common_keywords = _materialize_common_keywords(
        query_vectors, broadcast_weights // max(anchors.count(), 1)
    )
    similarities = (
        _compute_dot_products(
            query_vectors, key, anchor_weights, broadcast_if_small(common_keywords)
        )
        # There is one norm per key, too many to broadcast. A hash join avoids sorting the pairs.
        .join(tagged_norms.select(key, "length").hint("shuffle_hash"), key).select(
            key, "anchor", (col("dot") / col("length")).alias("similarity")
        )
    )
    order_by = [F.round("similarity", RANKING_DECIMALS).desc(), col("anchor")[key]]
    return top_n_per_group(similarities, [key], order_by, top_n)
