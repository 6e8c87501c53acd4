"""Learn a tree of URL path templates per host from labelled URLs, using DataFrame operations.

Numbers and identifiers in a segment are always replaced with wildcards. The tree is then built one
level at a time. Under each node, segments that are rare, or whose bad-page rate does not differ
significantly from their siblings', are merged into ``*`` along with their subtrees. The rest are
merged with siblings that have a similar rate. All steps run on aggregated counts, so the cost of a
hot host is bounded by its distinct paths, which are distributed across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from tallyfold.llm.columns import unused_name
from tallyfold.llm.urls import url_host, url_path
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.storage.folders import materialize

NODE_KEYS = ["host", "template"]
COUNT_COLUMNS = ("urls", "labelled", "bad")
# Significant branches are merged if their bad-page rates round to the same multiple of this step.
SHARE_STEP = 0.2


def path_segments(path: Column, max_depth: int) -> Column:
    """Split a path into segments with ``{id}`` and ``{n}`` wildcards, and ``**`` past ``max_depth``."""
    masked = regexp_replace(
        regexp_replace(path, "[0-9a-fA-F-]{16,}+", "{id}"), "[0-9]++", "{n}"
    )
    truncated = regexp_replace(
        masked, rf"(?s)\A((?:/++[^/]++){{{max_depth}}})/++.++", "$1/**"
    )
    return array_remove(split(truncated, "/"), "")


def _extend_template(
    df: DataFrame, node_col: str, branches: DataFrame, depth: int
) -> DataFrame:
    """Extend the template in struct column ``node_col`` with the branch matching its segment."""
    branch_col = unused_name(df, "branch")
    node, branch = col(node_col), col(branch_col)
    segment = get(node.segments, depth)
    join_conditions = [
        node.host == branch.host,
        node.template == branch.template,
        segment == branch.segment,
    ]
    suffix = when(segment.isNotNull(), coalesce(branch.title, lit("*")))
    child_node = node.withField("template", concat_ws("/", node.template, suffix))
    joined = df.join(
        branches.select(struct("*").alias(branch_col)), join_conditions, "left"
    )
    return joined.withColumn(node_col, child_node).drop(branch_col)


def _root_node(url: Column, max_depth: int) -> Column:
    segments = path_segments(url_path(url), max_depth).alias("segments")
    return struct(url_host(url).alias("host"), segments, lit("").alias("template"))


def _sum_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
    sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    return materialize(sums, "url-counts")


def _find_branches(
    paths: DataFrame, depth: int, min_urls: int, min_z: float
) -> DataFrame:
    """Return the segments at ``depth`` that are not merged into ``*``, with their branch titles."""
    segment = get("place.segments", depth).alias("segment")
    children = _sum_counts(
        paths.filter(segment.isNotNull()), "place.host", "place.template", segment
    )
    parents = _sum_counts(children, *NODE_KEYS).toDF(
        *NODE_KEYS, *(f"all_{name}" for name in COUNT_COLUMNS)
    )
    labelled = col("labelled")
    bad_rate = try_divide("all_bad", "all_labelled")
    variance = (
        labelled
        * bad_rate
        * (1 - bad_rate)
        * (1 - try_divide(labelled, "all_labelled"))
    )
    is_significant = (
        F.pow(col("bad") - labelled * bad_rate, 2) > min_z**2 * variance + 1e-6
    )
    is_only_child = col("urls") == col("all_urls")
    rate_band = coalesce(F.round(try_divide("bad", labelled) / SHARE_STEP), lit(-1))
    branches = (
        children.filter((col("urls") >= min_urls) & (col("segment") != "*"))
        .join(parents, NODE_KEYS)
        .filter(is_significant | is_only_child)
        .select(*NODE_KEYS, "segment", rate_band.alias("band"))
    )
    merged_title = format_string("{%s and %d more}", F.min("segment"), count("*") - 1)
    title = (
        when(count("*") > 1, merged_title).otherwise(F.min("segment")).alias("title")
    )
    titles = materialize(branches.groupBy(*NODE_KEYS, "band").agg(title), "url-titles")
    return materialize(
        branches.join(titles, [*NODE_KEYS, "band"]).drop("band"), "url-branches"
    )


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: one table of branches per depth, plus each template's counts and ``purity``."""

    branches: Sequence[DataFrame]
    templates: DataFrame
    max_depth: int

    def with_template(self, df: DataFrame, url: Column, out: str) -> DataFrame:
        """Add struct column ``out`` with template and purity, both null if no template matches."""
        df = df.withColumn(out, _root_node(url, self.max_depth))
        for depth, branches in enumerate(self.branches):
            df = _extend_template(df, out, branches, depth)
        leaf_col = unused_name(df, "leaf")
        node, leaf = col(out), col(leaf_col)
        join_conditions = [node[key] == leaf[key] for key in NODE_KEYS]
        join_conditions.append(size(node.segments) <= len(self.branches))
        leaves = broadcast_if_small(
            self.templates.select(struct(*NODE_KEYS, "purity").alias(leaf_col))
        )
        return (
            df.join(leaves, join_conditions, "left")
            .withColumn(out, leaf.dropFields("host"))
            .drop(leaf_col)
        )


def fit_template_tree(
    df: DataFrame,
    is_bad: Column,
    *,
    url: str = "url",
    min_urls: int = 5,
    min_z: float = 3.0,
    smoothing: float = 5.0,
    max_depth: int = 6,
) -> TemplateTree:
    """Learn templates from all rows. Rows with a null ``is_bad`` affect only the tree structure.

    A segment is kept out of ``*`` if it occurs in at least ``min_urls`` URLs and either has no
    siblings or has a bad-page rate more than ``min_z`` standard errors from theirs. A template's
    purity is its bad-page rate, smoothed with ``smoothing`` pseudo-counts at the host's rate. The
    host's rate is itself smoothed with the same number of good pages. Sparse labels therefore never
    give a high purity, and no labels give 0.

    Null and malformed URLs are grouped under the empty host and path. Duplicate rows are counted
    separately and other columns are ignored. Empty input gives a tree that matches no URL.
    """
    url_counts = df.select(
        _root_node(col(url), max_depth).alias("place"),
        explode(array(is_bad)).alias("label"),
    ).selectExpr(
        "place", "1 urls", "int(label IS NOT NULL) labelled", "int(label IS TRUE) bad"
    )
    paths = _sum_counts(url_counts, "place")
    levels = []
    for depth in range(paths.agg(F.max(size("place.segments"))).first()[0] or 0):
        levels.append(broadcast_if_small(_find_branches(paths, depth, min_urls, min_z)))
        paths = _extend_template(paths, "place", levels[-1], depth)
    leaves = _sum_counts(paths, "place.host", "place.template")
    prior = try_divide("bad", col("labelled") + smoothing).alias("prior")
    purity = try_divide(
        col("bad") + smoothing * col("prior"), col("labelled") + smoothing
    )
    templates = leaves.join(_sum_counts(leaves, "host").select("host", prior), "host")
    templates = templates.select(*NODE_KEYS, *COUNT_COLUMNS, purity.alias("purity"))
    return TemplateTree(levels, materialize(templates, "url-templates"), max_depth)
