"""Test generic operators against brute-force results, including large-input code paths."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    floor,
    lit,
    sort_array,
    sqrt,
    when,
)

from tallyfold.operators.cooccurrence import mine_frequent_itemsets, count_word_pairs
from tallyfold.operators.ranking import with_sorted_row_index
from tallyfold.operators.sketches import (
    estimate_frequent_words,
    estimate_vocabulary_sizes,
)
from tallyfold.plans.keyword_lines import (
    approx_distinct_keywords,
    approx_frequent_keywords,
)
from tallyfold.plans.passenger_profile import approx_numeric_quantiles
from tallyfold.session import changed_settings
from tests.support import assert_rows, load, tuples


def read_keyed_words(data_dir):
    lines = (
        row["line_text"] for row in load(data_dir, "keyword_lines") if row["line_text"]
    )
    return [
        (key, list(filter(None, words)))
        for key, *words in (line.split(" ") for line in lines)
    ]


def assert_frequent_words(result, counts):
    total = counts.total()
    estimates = {keyword: estimate for keyword, estimate, _ in result}
    assert {all_occurrences for *_, all_occurrences in result} == {total}
    assert {
        word for word, count in counts.items() if count >= total / 1000
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])


def test_sorted_row_index_is_contiguous_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), rng.random()) for _ in range(2000)
    ]
    expected = [
        (key, value, index)
        for key in ("hot", "a", "b", None)
        for index, value in enumerate(
            sorted((v for k, v in rows if k == key), reverse=True)
        )
    ]
    df = spark.createDataFrame(rows, "key string, value double")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            with_sorted_row_index(df, ["key"], [desc("value")], "number"), expected
        )


@pytest.mark.parametrize("block_words", [1, 3, 64])
def test_word_pair_counts_are_exact_for_any_block_size(spark, block_words):
    rng = random.Random(2)
    records = [rng.choices("abcdefghijkl", k=rng.randrange(15)) for _ in range(60)] * 2
    pairs = (itertools.combinations(sorted(set(words)), 2) for words in records)
    expected = Counter(itertools.chain.from_iterable(pairs))
    df = spark.createDataFrame(zip(records), "tokens array<string>")
    pair_counts_df = count_word_pairs(df, col("tokens"), block_words)
    assert_rows(pair_counts_df, [(*pair, count) for pair, count in expected.items()])


@pytest.mark.parametrize(("holders", "size"), [(3, 60), (7, 100)])
def test_itemset_at_exactly_min_support_is_frequent(spark, holders, size):
    records = [["a", "b", "a"]] * holders + [["c"]] * (holders - 1)
    records += [[]] * (size - len(records))
    df = spark.createDataFrame(zip(records), "words array<string>")
    itemsets_df = mine_frequent_itemsets(df, col("words"), holders / size).freqItemsets
    assert_rows(
        itemsets_df.select(sort_array("items")), [(["a"],), (["b"],), (["a", "b"],)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_distinct_keywords_matches_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    line_counts = Counter()
    vocabulary = defaultdict(set)
    for key, words in read_keyed_words(data_dir):
        match = re.search(r"([A-Za-z'_-]+?)_([0-9]+)", key)
        name = (
            match[1].replace("_", " ") if match and int(match[2]) < 2**31 else "dunno"
        )
        line_counts[name] += 1
        vocabulary[name].update(words)
    expected = [
        (name, line_counts[name], len(vocabulary[name])) for name in line_counts
    ]
    assert_rows(approx_distinct_keywords(spark, data_dir), expected)


def test_large_vocabulary_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    words_df = spark.range(200_000).select(
        lit("k").alias("key"), F.hex("id").alias("word")
    )
    baseline_estimate, duplicated_estimate = (
        estimate_vocabulary_sizes(df, ["key"], array("word")).first().distinct_words
        for df in (words_df.coalesce(1), words_df.union(words_df).repartition(5))
    )
    assert baseline_estimate == duplicated_estimate == pytest.approx(200_000, rel=0.03)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_frequent_keyword_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = Counter(word for _, words in read_keyed_words(data_dir) for word in words)
    assert_frequent_words(tuples(approx_frequent_keywords(spark, data_dir)), counts)


def test_frequent_words_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    common_word = floor(sqrt(col("id") / 8)).cast("string")
    word = when(col("id") % 5 == 0, common_word).otherwise(concat(lit("rare"), "id"))
    words_df = spark.range(500_000, numPartitions=2).select(word.alias("word"))
    counts = Counter(words_df.toArrow()["word"].to_pylist())
    assert_frequent_words(
        tuples(estimate_frequent_words(words_df, array("word"), 0.001)), counts
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_quantile_estimates_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row, column in itertools.product(load(data_dir, "passengers"), ("age", "fare")):
        if row[column] is not None and math.isfinite(row[column]):
            groups[row["pclass"], column].append(row[column])
    result = tuples(approx_numeric_quantiles(spark, data_dir))
    assert len(result) == 5 * len(groups)
    for pclass, column, pct, count, estimate in result:
        values = groups[pclass, column]
        assert count == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= (pct + 1) / 100 * count + 1
        assert sum(value <= estimate for value in values) >= (pct - 1) / 100 * count - 1
