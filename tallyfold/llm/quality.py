"""Train a document quality classifier, and score a corpus in one pass without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct, xxhash64

from tallyfold.llm.columns import with_pushdown_barrier
from tallyfold.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tallyfold.llm.text_statistics import text_statistics
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.storage.folders import materialize

TRAINING_TASKS = 4


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% evaluation holdout; false for a null id."""
    return (crc32(doc_id.cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 50_000,
) -> RuleEnsemble:
    """Fit a rule ensemble on the text statistics of at most ``max_examples`` labelled documents.

    The examples with the smallest key hashes are sampled, regardless of partitioning. Labels that
    are neither 0 nor 1, or have no matching document, are ignored. Labels are deduplicated, and a
    document with both labels is an example of each class. With no negative examples, every text
    scores 1; with only negative examples, 0.
    """
    sort_keys = [xxhash64("key"), "key", "label"]
    valid_labels = labels.filter(col(label).isin(0, 1))
    valid_labels = valid_labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    sampled_labels = (
        valid_labels.distinct()
        .join(texts, "key", "semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = texts.join(
        broadcast_if_small(materialize(sampled_labels, "quality-labels")), "key"
    )
    examples = examples.select(
        "key", "label", text_statistics(col("text")).alias("statistics")
    )
    # Fixed ordering and partitioning make the forest's random sampling reproducible.
    ordered = examples.orderBy(*sort_keys, "statistics").limit(max_examples)
    return fit_rule_ensemble(ordered.drop("key").repartition(TRAINING_TASKS))


def with_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    text: str = "text",
    out: str = "quality",
    threshold: float = 0.7,
) -> DataFrame:
    """Add struct column ``out`` with score (0 to 1) and accepted (``score >= threshold``).

    The score depends only on the text, which is never truncated. Null text is scored as an empty
    string. Duplicate rows are preserved, and empty input gives empty output.
    """
    features_df = with_pushdown_barrier(docs, out, text_statistics(col(text)))
    scored_df = with_pushdown_barrier(features_df, out, model.probability(col(out)))
    accepted = col(out) >= threshold
    return scored_df.withColumn(
        out, struct(col(out).alias("score"), accepted.alias("accepted"))
    )
