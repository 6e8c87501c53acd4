"""Tests for fitted models against NumPy reference implementations and expected invariants."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyfold.domain.passengers import LABEL, NUMERICS, SURVIVAL_FEATURES, is_trainable
from tallyfold.domain.powers import RANGE_KEYWORDS
from tallyfold.learning.clustering import cluster
from tallyfold.learning.encoder_stage import FeatureEncoder
from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.logistic import (
    SolverConfig,
    fit_to_convergence,
    logistic_regression,
)
from tallyfold.learning.penalty import Penalty
from tallyfold.learning.splits import assign_fold, assign_split
from tallyfold.plans import score_quality
from tallyfold.plans.count_reports import cluster_classes
from tallyfold.plans.passenger_features import split_train_validation
from tallyfold.sources.tables import read_table
from tests.support import assert_rows, load, tuples


def read_scorable_passengers(data_dir, table_name):
    pdf = (
        pd.DataFrame(load(data_dir, table_name)).set_index("passenger_id").sort_index()
    )
    has_valid_categories = pdf.sex.isin(["male", "female"]) & pdf.pclass.isin([1, 2, 3])
    return pdf[has_valid_categories & pdf.sibsp.notna() & pdf.parch.notna()]


def usable(data_dir):
    return read_scorable_passengers(data_dir, "passengers").query("survived in (0, 1)")


def build_design_matrix(pdf, train_pdf):
    """Encode passengers as one column per term, using ``train_pdf``'s categories and statistics."""
    columns = {"intercept": np.ones(len(pdf))}
    for name in ("sex", "pclass", "embarked"):
        for value in train_pdf[name].dropna().unique():
            columns[f"{name}={int(value) if name == 'pclass' else value}"] = (
                pdf[name] == value
            )
    columns["embarked_other"] = ~pdf.embarked.isin(train_pdf.embarked.dropna())
    for name in NUMERICS:
        train, values = (
            df[name].where(np.isfinite(df[name])) for df in (train_pdf, pdf)
        )
        columns[name] = (values.fillna(train.mean()) - train.mean()) / train.fillna(
            train.mean()
        ).std()
    return pd.DataFrame(columns).astype(float)


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def fit_reference_model(features, labels, reg=0.0, l1_ratio=0.0):
    """Fit logistic regression weights by running proximal gradient descent to convergence."""
    x, y = np.asarray(features), np.asarray(labels)
    sd = x.std(axis=0, ddof=1)
    weights = np.zeros(x.shape[1])
    lr = 1 / (np.linalg.norm(x, 2) ** 2 / 4 / len(x) + reg)
    while True:
        gradient = (sigmoid(x @ weights) - y) @ x / len(x) + reg * (
            1 - l1_ratio
        ) * sd**2 * weights
        updated = weights - lr * gradient
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - lr * reg * l1_ratio * sd, 0
        )
        if np.abs(thresholded - weights).max() < 1e-13:
            return thresholded
        weights = thresholded


def area(scores, labels):
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() / 2 + 0.5


def log_loss(margins, labels):
    return np.mean(np.logaddexp(0, margins) - labels * margins)


def to_indexed_pandas(df, index_col="passenger_id"):
    return df.toPandas().set_index(index_col).sort_index()


@pytest.fixture(scope="module")
def sample(sample_dir):
    """Return the trainable sample passengers with margins from a converged, unpenalised fit."""
    train_pdf = usable(sample_dir)
    features = build_design_matrix(train_pdf, train_pdf)
    return train_pdf.assign(
        margin=features @ fit_reference_model(features, train_pdf.survived)
    )


def test_split_proportions_hold_across_id_ranges_and_labels(spark, sample_dir):
    split = to_indexed_pandas(split_train_validation(spark, sample_dir))
    labels = (
        pd.DataFrame(load(sample_dir, "passengers")).set_index("passenger_id").survived
    )
    assert split.fold.isna().equals(split.side == "validation")
    half = len(split) // 2
    for subset in (
        split,
        split[:half],
        split[half:],
        split[labels == 0],
        split[labels == 1],
    ):
        cases = [
            (subset.side == "train", 0.8),
            *((subset.fold == fold, 0.8 / 3) for fold in range(3)),
        ]
        for mask, fraction in cases:
            std_dev = math.sqrt(len(subset) * fraction * (1 - fraction))
            assert abs(mask.sum() - len(subset) * fraction) <= 1 + 4 * std_dev


def test_split_depends_only_on_id(spark):
    def assign_split_and_fold(ids_df):
        return ids_df.select("id", assign_split(col("id")), assign_fold(col("id")))

    int_ids_df = spark.range(500).repartition(7).select(col("id").cast("int"))
    assert_rows(
        assign_split_and_fold(int_ids_df),
        tuples(assign_split_and_fold(spark.range(500, numPartitions=1))),
    )


def test_elastic_net_fit_matches_mllib(spark, sample_dir):
    train_df = read_table(spark, sample_dir, "passengers").where(is_trainable())
    penalty = Penalty(0.02, 0.5)
    encoder = FeatureEncoder(SURVIVAL_FEATURES).fit(train_df)
    expected = logistic_regression(LABEL, penalty, SolverConfig(200, 1e-12)).fit(
        encoder.transform(train_df)
    )
    terms = to_indexed_pandas(
        fit_to_convergence(train_df, SURVIVAL_FEATURES, LABEL, penalty).table, "term"
    )
    weights = list(
        terms.weight[
            ["intercept", *to_indexed_pandas(encoder.encoding.terms(), "slot").term]
        ]
    )
    assert weights == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-5
    )


def test_fit_on_separable_data_does_not_overflow(spark):
    train_df = spark.range(40).select(
        "id", (col("id") >= 30).cast("int").alias("label")
    )
    scored_df = fit_to_convergence(
        train_df, FeatureSpec(numerics=("id",)), "label"
    ).score(train_df)
    assert all(
        row.probability == pytest.approx(row.label, abs=1e-3)
        for row in scored_df.collect()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_stacked_scores_match_reference_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = pd.DataFrame(load(data_dir, "holdout_scores")).drop_duplicates()
    wide = scores.query("0 <= score <= 1").pivot(
        index="passenger_id", columns="model_name"
    )
    features = wide.score[["linear", "forest", "boosted"]].dropna()
    features = ((features - features.mean()) / features.std()).assign(intercept=1.0)
    labels = wide.survived.linear[features.index]
    weights = fit_reference_model(
        features[labels.isin([0, 1])], labels[labels.isin([0, 1])]
    )
    expected = sigmoid(features @ weights).items()
    assert_rows(score_quality.stack_model_scores(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_binned_roc_curve_uses_exact_points_and_preserves_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = (
        score_quality.roc_curve_points(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    binned = (
        score_quality.binned_roc_curve(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(binned.model_name) == set(exact.model_name)
    for model, curve in binned.groupby("model_name"):
        exact_curve = exact[exact.model_name == model]
        points = list(zip(curve.fpr, curve.tpr))
        assert list(curve.point_no) == list(range(len(curve))) and len(curve) <= 1000
        assert (points[0], points[-1]) == ((0, 0), (1, 1)) and points == sorted(points)
        assert set(points) <= set(zip(exact_curve.fpr, exact_curve.tpr))
        assert (
            abs(
                np.trapezoid(curve.tpr, curve.fpr)
                - np.trapezoid(exact_curve.tpr, exact_curve.fpr)
            )
            <= 0.001
        )


def test_class_clusters_converge_with_near_best_inertia(spark, sample_dir):
    result = cluster_classes(spark, sample_dir).toPandas()
    points = result[list(RANGE_KEYWORDS)].to_numpy()

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = points[random.Random(seed).sample(range(len(points)), 5)]
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    distances = compute_squared_distances(result.cluster_no.to_numpy())
    assert set(result.cluster_no) == set(range(5)) and np.allclose(
        points.sum(axis=1), 1
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.98
    assert distances.min(axis=1).sum() <= 1.5 * min(
        map(compute_kmeans_inertia, range(100))
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_duplicate_points_do_not_cause_empty_clusters(spark, distinct_points):
    rows = [(0.0, 1.0)] * 300 + [(10.0**-n, 0.0) for n in range(1, distinct_points)]
    result_df = cluster(
        spark.createDataFrame(rows, "x double, y double"), ["x", "y"], 5
    ).distinct()
    assert result_df.count() == distinct_points
    assert {row.cluster_no for row in result_df.collect()} == set(
        range(min(distinct_points, 5))
    )
