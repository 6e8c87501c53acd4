"""Test text statistics, decision tree rule extraction and the quality model's held-out accuracy."""

import math
import zlib

import pytest
from pyspark.sql.functions import col, struct

from tallyfold.llm.quality import fit_quality_model, with_quality
from tallyfold.llm.queries import quality_scores, train_quality_model
from tallyfold.llm.rule_ensemble import Condition, RuleEnsemble, extract_tree_rules
from tallyfold.llm.text_statistics import STATISTICS, text_statistics
from tallyfold.sources.tables import create_summary_df, table_path
from tests.llm.support import collect_ordered_by_key, documents, read_column_by_key

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: uid=made_up, depth=2
  If (feature 1 <= 0.5)
   If (feature 1 <= 1.0E-4)
    Predict: 0.0
   Else (feature 1 > 1.0E-4)
    Predict: 1.0
  Else (feature 1 > 0.5)
   Predict: 0.0
"""


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}


def test_statistics_for_short_null_and_empty_texts(spark):
    docs_df = documents(spark, [None, "Go go 12 #.\nok!\nOK!", ""]).coalesce(1)
    null_stats, text_stats, empty_stats = collect_ordered_by_key(
        docs_df.withColumn("s", text_statistics(col("text"))), "s"
    )
    assert tuple(null_stats) == tuple(empty_stats) == (0,) * len(STATISTICS)
    char_ratios = [8 / 19, 3 / 19, 2 / 19, 1 / 19, 2 / 19, 1 / 19]
    assert list(text_stats) == pytest.approx(
        [*char_ratios, 6, 14 / 6, 2, 4 / 6, 2 / 6, 2 / 6, 2 / 3, 1 / 3]
    )


def test_extracts_one_rule_per_tree_path():
    rules = [
        " and ".join(map(str, rule))
        for rule in extract_tree_rules(TREE_DEBUG_STRING, ["a", "b"])
    ]
    assert rules == ["b <= 0.5", "b <= 0.0001", "b <= 0.5 and b > 0.0001", "b > 0.5"]


def test_probability_is_sigmoid_of_summed_rule_log_odds(spark):
    range_rule = (Condition("id", True, 0), Condition("id", False, 1))
    model = RuleEnsemble(-1.0, ((range_rule, 2.0), (range_rule[:1], 0.5)))
    scored_df = spark.range(3).withColumn("p", model.probability(struct("id")))
    expected = [1 / (1 + math.exp(-log_odds)) for log_odds in (-1, 1.5, -0.5)]
    assert collect_ordered_by_key(scored_df, "p", "id") == pytest.approx(expected)


def test_held_out_documents_are_classified_accurately(scores, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    assert (
        scores.keys()
        == read_column_by_key(sample_dir, "documents", "doc_id", "text").keys()
    )
    for doc_id, held_out, score, predicted in scores.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label, min_recall in (0, 0.85), (1, 0.95):
        rows = [
            scores[key]
            for key in labels
            if labels[key] == label and scores[key].held_out
        ]
        assert sum(row.predicted == label for row in rows) >= min_recall * len(rows) > 0


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, scores, sample_dir, tmp_path
):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (key, label ^ scores[key].held_out) for key, label in labels.items()
    ]
    flipped_labels += [*flipped_labels[:50], (None, 0), (-1, 0), (1, None), (2, 7)]
    docs_df = spark.read.parquet(table_path(sample_dir, "documents"))
    docs_df.repartition(3).write.parquet(table_path(tmp_path, "documents"))
    flipped_labels_df = create_summary_df(
        spark, flipped_labels, "doc_id long, quality int"
    )
    flipped_labels_df.write.parquet(table_path(tmp_path, "labels"))
    model = train_quality_model(spark, str(tmp_path))
    assert 0 < len(model.rules) < 100
    expected = [row.score for _, row in sorted(scores.items())]
    assert collect_ordered_by_key(
        with_quality(docs_df, model), "quality.score"
    ) == pytest.approx(expected, abs=1e-9)

    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    long_prose = "\n".join(texts[key] for key, label in labels.items() if label)
    assert collect_ordered_by_key(
        with_quality(documents(spark, [long_prose]), model), "quality.accepted"
    ) == [True]


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(0, 0)], 0), ([(0, 1), (1, 1), (1, 0)], 2 / 3)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, [None, "", "other"])
    model = fit_quality_model(
        docs_df, create_summary_df(spark, labels, "doc_id long, quality int")
    )
    assert collect_ordered_by_key(
        with_quality(docs_df, model), "quality.score"
    ) == pytest.approx([score] * 3)
