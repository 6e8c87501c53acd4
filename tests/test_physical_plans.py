"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, sha2, when

from tallyfold.operators.execution import repartition_if_small
from tallyfold.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from tallyfold.plans.catalog import named_queries
from tallyfold.session import changed_settings
from tallyfold.storage.folders import write_table
from tests.support import assert_rows, get_executed_plan, tuples

QUERIES = named_queries()

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(spark, sample_dir):
    """Return a getter for final query plans, using more splits than cores to mimic large tables."""

    def get_plan(name):
        with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
            return get_executed_plan(QUERIES[name](spark, sample_dir))

    return get_plan


def get_shuffle_types(plan):
    """Return each executed shuffle's type, ignoring the initial plans that subqueries print."""
    return re.findall(r"ShuffleQueryStage \d+\s[ :]*\+- Exchange (\w+)", plan)


def test_get_shuffle_types_finds_every_shuffle(spark):
    two_shuffle_df = (
        spark.range(99).groupBy(col("id") % 7).count().groupBy("count").count()
    )
    assert (
        get_shuffle_types(get_executed_plan(two_shuffle_df)) == ["hashpartitioning"] * 2
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("page_element_text", 0),
        ("load_count_files", 0),
        ("split_train_validation", 0),
        ("passenger_feature_vectors", 0),
        ("impute_age_by_group", 1),
        ("extract_passenger_titles", 0),
        ("document_keyword_counts", 1),
        ("attack_keyword_totals", 1),
        ("class_level_keyword_pivot", 1),
        ("passenger_value_counts", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, expected):
    assert len(get_shuffle_types(plan_of(name))) == expected


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("passengers_missing_port")
    assert "PushedFilters: [IsNull(embarked)]" in plan
    assert (
        "ReadSchema: struct<passenger_id:bigint,full_name:string,embarked:string>"
        in plan
    )


def test_repartitions_only_tables_that_underutilize_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism

    def is_repartitioned(rows, files):
        df = spark.range(rows, numPartitions=files).withColumn(
            "text", sha2(F.hex("id"), 512)
        )
        stored_df = write_table(df, f"{tmp_path}/{rows}-{files}")
        return repartition_if_small(stored_df) is not stored_df

    assert is_repartitioned(300_000, files=1) == (cores > 2)
    assert not is_repartitioned(300_000, files=cores)
    assert not is_repartitioned(100, files=1)


def test_top_keywords_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_keywords_per_class"))


@pytest.mark.parametrize(
    "name", ["roc_auc_by_model", "roc_curve_points", "best_score_threshold"]
)
def test_roc_queries_scan_once_and_partition_score_windows_by_range(plan_of, name):
    plan = plan_of(name)
    partition_specs = re.findall(r"windowspecdefinition\(([^()]*)score#\d+ DESC", plan)
    assert partition_specs and all("range#" in spec for spec in partition_specs)
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in get_shuffle_types(plan) and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "extract_passenger_titles",
        "impute_age_by_group",
        "index_categories",
        "keyword_pair_lift",
        "keyword_rate_by_source",
        "nearest_listed_classes",
        "passenger_feature_vectors",
        "upsert_power_revisions",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(spark, odd_dir, name):
    expected = tuples(QUERIES[name](spark, odd_dir))
    with changed_settings(spark, NO_BROADCAST_CONF):
        result_df = QUERIES[name](spark, odd_dir)
        assert "Broadcast" not in get_executed_plan(result_df)
        assert_rows(result_df, expected)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    key = when(col("id") % 3 != 0, col("id"))
    df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("load")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with changed_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.filter("key IS NULL AND count = 30000").count() == 30_000
