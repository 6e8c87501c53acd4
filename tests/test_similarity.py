"""Test nearest-anchor search against brute force, and check its shuffle and broadcast sizes."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyfold.operators.joins import BROADCAST_LIMIT_SETTING
from tallyfold.operators.similarity import find_nearest_anchors
from tallyfold.session import changed_settings
from tallyfold.sources.tables import create_summary_df
from tests.support import assert_rows

COUNTS_SCHEMA = "name string, keyword string, occurrences long"
ANCHORS_SCHEMA = "name string, source string"
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def nearest(spark, counts, anchors, **kwargs):
    counts = create_summary_df(spark, counts, COUNTS_SCHEMA)
    anchors = create_summary_df(spark, anchors, ANCHORS_SCHEMA)
    nearest_df = find_nearest_anchors(counts, "name", anchors, 3, **kwargs)
    return nearest_df.select("name", "place", "anchor.*", "similarity")


def brute_force_nearest_anchors(counts, sources):
    vectors = defaultdict(dict)
    for name, keyword, occurrences in counts:
        vectors[name][keyword] = occurrences
    for name in vectors.keys() - sources.keys():
        query, scores = vectors[name], {}
        for anchor, candidate in ((anchor, vectors[anchor]) for anchor in sources):
            if dot := sum(
                query[key] * candidate[key] for key in query.keys() & candidate.keys()
            ):
                scores[anchor] = (
                    dot / math.hypot(*query.values()) / math.hypot(*candidate.values())
                )
        ranked = sorted(scores, key=lambda anchor: (-round(scores[anchor], 9), anchor))
        for rank, anchor in enumerate(ranked[:3], 1):
            yield name, rank, anchor, sources[anchor], scores[anchor]


def get_exchange_row_counts(node, exchange_type, metric):
    """Yield the row count metric of each exchange of the given type in an executed plan."""
    if node.nodeName() == exchange_type:
        yield node.metrics().apply(metric).value()
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from get_exchange_row_counts(child, exchange_type, metric)


def get_executed_similarity_plan(counts_df, anchors_df):
    df = find_nearest_anchors(
        counts_df.withColumn("occurrences", lit(1)), "name", anchors_df, 3
    )
    assert df.collect()
    return df._jdf.queryExecution().executedPlan()


@pytest.mark.parametrize(
    ("weights", "limit"), [(0, 1 << 20), (40, 1 << 20), (1_000, 1 << 20), (40, 0)]
)
def test_ranking_matches_brute_force_for_any_broadcast_limit(spark, weights, limit):
    rng = random.Random(1)
    counts = [
        (f"n{name}", f"k{keyword}", rng.randint(1, 9))
        for name in range(40)
        for keyword in {int(60 ** rng.random()) for _ in range(rng.randint(1, 15))}
    ]
    sources = {f"n{name}": f"s{name % 2}" for name in range(6)}
    with changed_settings(
        spark, NO_AUTO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: str(limit)}
    ):
        nearest_df = nearest(spark, counts, sources.items(), broadcast_weights=weights)
        assert_rows(nearest_df, brute_force_nearest_anchors(counts, sources))


def test_nulls_never_match_and_duplicate_anchor_counts_twice(spark):
    counts = [("own", "a", 3), ("own", None, 4), (None, "a", 1), ("apart", "z", 1)]
    counts += [
        ("twice", "a", 1),
        ("bare", "a", 2),
        ("tied", "a", 7),
        ("blank", None, 1),
    ]
    anchors = [
        ("twice", "s"),
        ("twice", "s"),
        ("bare", None),
        ("tied", "s"),
        ("blank", "s"),
    ]
    anchors += [(None, "s"), ("absent", "s")]
    expected = [(1, "twice", "s", 1.2), (2, "bare", None, 0.6), (3, "tied", "s", 0.6)]
    assert_rows(nearest(spark, counts, anchors), [("own", *row) for row in expected])


def test_empty_counts_or_anchors_return_no_rows(spark):
    assert_rows(nearest(spark, [], [("one", "s")]), [])
    assert_rows(nearest(spark, [("one", "a", 1)], []), [])


def test_pairs_that_share_common_keywords_are_not_shuffled(spark):
    n_names, n_anchors = 1_000, 30
    counts_df = (
        spark.range(n_names).toDF("name").crossJoin(spark.range(4).toDF("keyword"))
    )
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_executed_similarity_plan(
            counts_df, spark.range(n_anchors).toDF("name")
        )
    shuffled_rows = sum(
        get_exchange_row_counts(plan, "Exchange", "shuffleRecordsWritten")
    )
    assert 0 < shuffled_rows <= counts_df.count() + n_names


def test_broadcast_size_stays_constant_and_shuffle_size_linear_as_vocabulary_grows(
    spark,
):
    n_anchors, max_broadcast_rows = 100, []
    for n_names in 1_000, 4_000:
        names_df = spark.range(n_names).toDF("name")
        common_df = names_df.withColumn("keyword", lit(-1))
        rare_df = names_df.withColumn("keyword", col("name")).filter(
            col("name") >= n_anchors
        )
        counts_df = common_df.union(rare_df).union(
            rare_df.withColumn("name", col("name") % n_anchors)
        )
        with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
            plan = get_executed_similarity_plan(
                counts_df, spark.range(n_anchors).toDF("name")
            )
        max_broadcast_rows.append(
            max(get_exchange_row_counts(plan, "BroadcastExchange", "numOutputRows"))
        )
        assert (
            sum(get_exchange_row_counts(plan, "Exchange", "shuffleRecordsWritten"))
            <= 2 * 3 * n_names
        )
    assert max_broadcast_rows[0] == max_broadcast_rows[1]
