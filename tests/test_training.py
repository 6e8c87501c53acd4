"""Test training with high-cardinality and custom features, its job counts and its saved output."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, when

from tallyfold.cli import main
from tallyfold.domain.passengers import (
    LABEL,
    PASSENGER_ID,
    SURVIVAL_FEATURES,
    is_scorable,
)
from tallyfold.jobs.classifier import train_classifier
from tallyfold.learning.feature_spec import Category, FeatureSpec
from tallyfold.learning.features import fit_encoding, fit_encodings
from tallyfold.learning.penalty import Penalty
from tallyfold.learning.splits import TRAIN, assign_split
from tallyfold.learning.word_classifier import classify_by_words
from tallyfold.plans.passenger_features_sql import RELOADED_FEATURE_VECTORS_SQL
from tallyfold.session import changed_settings
from tallyfold.sources.tables import read_table
from tests.support import assert_rows, load, tuples


@pytest.fixture
def count_jobs(spark, request, monkeypatch):
    """Yield a function that counts this test's Spark jobs so far, excluding solver jobs."""
    sc = spark.sparkContext
    original_fit = LogisticRegression._fit

    def fit_in_solver_job_group(estimator, dataset):
        sc.setJobGroup("solver", "")
        model = original_fit(estimator, dataset)
        sc.setJobGroup(request.node.name, "")
        return model

    monkeypatch.setattr(LogisticRegression, "_fit", fit_in_solver_job_group)
    sc.setJobGroup(request.node.name, "")
    yield lambda: len(sc.statusTracker().getJobIdsForGroup(request.node.name))
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_trains_saves_and_scores_with_high_cardinality_category(spark, tmp_path):
    input_dir, model_dir, scores_dir = (
        str(tmp_path / name) for name in ("table", "model", "scored")
    )
    df = spark.range(50_000).selectExpr(
        "id", "'P' || id % 5000 port", "id % 2 label", "id % 7 x"
    )
    df.coalesce(2).write.parquet(input_dir)
    feature_args = ["--categories", "port", "--numerics", "x", "--fills", "x:port"]
    main(
        [
            "train-table",
            input_dir,
            "id",
            "label",
            model_dir,
            *feature_args,
            "--grid",
            "0.001:0.1",
        ]
    )
    main(["score-table", input_dir, model_dir, "--save-to", scores_dir])
    assert (
        spark.read.parquet(model_dir)
        .where("term LIKE 'port=%' AND weight != 0")
        .count()
        == 5_000
    )
    assert spark.read.parquet(scores_dir).where("prediction = label").count() == 50_000


def test_slots_are_ordered_by_frequency_across_partitions_with_bounded_plan_size(spark):
    df = spark.range(5_003).selectExpr("lpad(4999 - id % 5000, 4, '0') port")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        encoding = fit_encoding(df, FeatureSpec((Category("port"),)))
    ports = [*range(4_997, 5_000), *range(4_997)]
    assert_rows(
        encoding.slots, [(f"port={port:04}", slot) for slot, port in enumerate(ports)]
    )
    assert (
        len(encoding.with_entries(df)._jdf.queryExecution().optimizedPlan().toString())
        < 5_000
    )


def test_encoding_all_folds_runs_same_number_of_jobs_as_one(spark, odd_dir, count_jobs):
    df = read_table(spark, odd_dir, "passengers")
    fit_encoding(df, SURVIVAL_FEATURES)
    single_fit_jobs = count_jobs()
    fit_encodings(df, SURVIVAL_FEATURES, [col(PASSENGER_ID) % 9 != n for n in range(9)])
    assert count_jobs() == 2 * single_fit_jobs <= 16


def test_tuning_runs_few_jobs_and_has_no_validation_leakage(
    spark, odd_dir, tmp_path, count_jobs
):
    def train(input_df):
        train_args = SURVIVAL_FEATURES, LABEL, PASSENGER_ID, f"{tmp_path}/model"
        grid = [Penalty(), Penalty(0.1)]
        report_df, _ = train_classifier(
            input_df, *train_args, grid=grid, usable=is_scorable()
        )
        return report_df.select("setting", "mean_auc"), spark.read.parquet(
            train_args[-1]
        )

    df = read_table(spark, odd_dir, "passengers")
    expected = list(map(tuples, train(df)))
    assert 10 < count_jobs() <= 50
    is_train = assign_split(col(PASSENGER_ID)) == TRAIN
    overrides = {LABEL: 1, "fare": 1e6, "embarked": "X"}
    perturbed = {
        name: when(is_train, df[name]).otherwise(overrides[name]) for name in overrides
    }
    for actual_df, expected_rows in zip(train(df.withColumns(perturbed)), expected):
        assert_rows(actual_df, expected_rows)


def test_classifier_distinguishes_words_with_hash_collisions(spark):
    words_expr = "array(if(id % 2 = 0, 'dunisk', 'fenzardun'), 'w' || id) words"
    df = spark.range(60).selectExpr("id", "id % 2 label", words_expr)
    scored_df = classify_by_words(
        df.where("id < 40"), df.where("id >= 40"), "words", "label"
    )
    assert scored_df.where("abs(probability - label) < 0.2").count() == 20
