"""Join-based connected components, with an iteration count logarithmic in component size.

A forest is a DataFrame that maps each ``id`` to a smaller ``parent``; roots have no row. Each
iteration is materialized to the shared folder, so joins read plain tables and Spark can split
partitions skewed by a large component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tallyfold.storage.folders import materialize


def replace_with_parents(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its parent id, leaving roots unchanged."""
    parents = forest.select(col("id").alias(column), col("parent").alias("_above"))
    joined = df.join(parents, column, "left")
    return joined.withColumn(column, coalesce("_above", column)).drop("_above")


def flatten(forest: DataFrame) -> DataFrame:
    """Compress paths so every node points to its root. Each iteration divides depth by four."""
    forest = materialize(forest, "forest")
    while True:
        ancestors = replace_with_parents(
            replace_with_parents(forest, "parent", forest), "parent", forest
        )
        compressed = replace_with_parents(
            ancestors.withColumn("before", col("parent")), "parent", forest
        )
        materialized = materialize(compressed, "forest")
        forest = materialized.select("id", "parent")
        if materialized.filter(col("before") != col("parent")).isEmpty():
            return forest


def merge_components(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the trees of a flattened forest along edges (``a``, ``b``) between their roots.

    Each iteration attaches every root to its smallest lower-id neighbour and keeps the edges that
    still connect different trees. The result is flattened, with each tree rooted at its minimum id.
    """
    merged = forest
    while True:
        endpoints = [greatest("a", "b").alias("a"), least("a", "b").alias("b")]
        edges = materialize(
            edges.filter("a != b").select(*endpoints).distinct(), "links"
        )
        if edges.isEmpty():
            return forest if merged is forest else flatten(merged)
        parents = flatten(
            edges.groupBy(col("a").alias("id")).agg(F.min("b").alias("parent"))
        )
        merged = merged.unionByName(parents)
        edges = replace_with_parents(
            replace_with_parents(edges, "a", parents), "b", parents
        )
