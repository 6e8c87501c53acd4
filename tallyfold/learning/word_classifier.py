"""A binary bag-of-words classifier based on word presence, with one weight per word."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    md5,
    size,
    sort_array,
    to_json,
    unhex,
)

from tallyfold.functions.numbers import sigmoid
from tallyfold.learning.logistic import SolverConfig, logistic_regression
from tallyfold.learning.penalty import Penalty
from tallyfold.learning.vectors import FEATURES, sparse_vector, materialize_vectors
from tallyfold.operators.categories import fit_category_indices
from tallyfold.operators.joins import join_lookup, broadcast_if_small, with_lookup_value
from tallyfold.storage.folders import materialize

SOLVER_CONFIG = SolverConfig(iterations=20)


def _word_set(words_col: str) -> Column:
    return sort_array(array_distinct(words_col))


def _hash_word_set(words_col: str) -> Column:
    """Hash a set of words into a compact shuffle key."""
    return unhex(md5(to_json(_word_set(words_col)))).alias("_set")


def _lookup_words(word_sets_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Replace ``words`` with ``found``, a sorted array of their values in the lookup table."""
    group_cols = word_sets_df.drop("words").columns
    exploded_df = word_sets_df.select(*group_cols, explode_outer("words").alias("word"))
    joined_df = with_lookup_value(
        exploded_df, col("word"), broadcast_if_small(lookup_df), "found"
    )
    return joined_df.groupBy(*group_cols).agg(
        sort_array(collect_list("found")).alias("found")
    )


def _fit(word_sets_df: DataFrame, row_count: int) -> tuple[float, DataFrame]:
    """Fit the model and return its intercept and a DataFrame of per-word weights."""
    vocab_df = fit_category_indices(
        word_sets_df.select(explode("words").alias("word")), ["word"]
    )
    vocab_df = vocab_df.select("category", "index")
    ones = array_repeat(lit(1.0), size("found"))
    vector = sparse_vector(max(vocab_df.count(), 1), col("found"), ones).alias(FEATURES)
    train_df = materialize_vectors(
        _lookup_words(word_sets_df, vocab_df).select("label", "copies", vector)
    )
    # An unscaled L2 penalty of 1/row_count is a standard normal prior on each weight: weights of
    # rare words stay near 0, while those of common words are barely shrunk.
    estimator = logistic_regression("label", Penalty(reg=1 / row_count), SOLVER_CONFIG)
    model = estimator.setStandardization(False).setWeightCol("copies").fit(train_df)
    coefficients = model.coefficients.toArray()
    weights = pa.table({"index": range(len(coefficients)), "weight": coefficients})
    word_weights_df = vocab_df.join(
        word_sets_df.sparkSession.createDataFrame(weights), "index"
    ).drop("index")
    return model.intercept, materialize(word_weights_df, "word-weights")


def classify_by_words(
    train_df: DataFrame, df: DataFrame, words_col: str, label_col: str
) -> DataFrame:
    """Fit a classifier on ``train_df`` and add the predicted ``probability`` of label 1 to ``df``.

    If either label is missing from the training data, every row gets the same smoothed base rate.
    """
    word_set_cols = [_hash_word_set(words_col), _word_set(words_col).alias("words")]
    counts_df = train_df.groupBy(*word_set_cols, col(label_col).alias("label")).agg(
        count("*").alias("copies")
    )
    word_sets_df = materialize(counts_df, "word-sets")
    label_counts = dict(word_sets_df.groupBy("label").sum("copies").take(2))
    row_count = sum(label_counts.values())
    if len(label_counts) < 2:
        return df.withColumn(
            "probability", lit((label_counts.get(1, 0) + 1) / (row_count + 2))
        )
    intercept, weights_df = _fit(word_sets_df, row_count)
    margin = aggregate("found", lit(intercept), lambda acc, weight: acc + weight)
    predictions_df = _lookup_words(df.select(*word_set_cols).distinct(), weights_df)
    predictions_df = predictions_df.select("_set", sigmoid(margin).alias("probability"))
    return join_lookup(
        df.select("*", _hash_word_set(words_col)), predictions_df, ["_set"]
    ).drop("_set")
