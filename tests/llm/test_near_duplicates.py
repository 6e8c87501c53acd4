"""Test near-duplicate grouping against an all-pairs comparison of full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm.components import merge_components
from tallyfold.llm.minhash import MinHash
from tallyfold.llm.near_duplicates import near_duplicate_groups
from tallyfold.llm.queries import near_duplicates
from tallyfold.sources.tables import create_summary_df
from tests.llm.support import EDGE_CASE_TEXTS, prose, read_column_by_key
from tests.support import assert_rows


def shingles(text, size):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + size] for i in range(max(1, len(words) - size + 1))} - {()}


def find_component_roots(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, size):
    shingle_sets = [(key, shingles(text, size)) for key, text in rows]
    valid_sets = [
        (key, ngrams) for key, ngrams in shingle_sets if ngrams and key is not None
    ]
    roots = find_component_roots(
        (a, b)
        for (a, set_a), (b, set_b) in combinations(valid_sets, 2)
        if 4 * len(set_a) <= 5 * len(set_b) and 4 * len(set_b) <= 5 * len(set_a)
        if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    )
    return [
        (key, len(ngrams), roots.get(key, key), roots.get(key, key) == key)
        for key, ngrams in shingle_sets
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size, block_shingles", [(2, 8_000), (5, 1 << 20)])
def test_groups_match_brute_force_across_block_sizes(spark, size, block_shingles):
    rng = random.Random(size)
    original = prose(1, 120)
    edit_chain = [prose(2, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 10 // size, rng))
    variants = [
        apply_random_edits(original, rng.randint(0, 18 // size), rng)
        for _ in range(100)
    ]
    boilerplate = [f"{prose(3, 60)} {prose(seed, seed)}" for seed in range(4, 24)]
    short_texts = ["X", "x y", "X\ty", "y x", "a b c d e", "a b c d e f", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *variants,
        *boilerplate,
        *short_texts,
        *[prose(0, 30)] * 90,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[20], (None, original), (600, edit_chain[5]), (600, prose(0, 30))]
    docs_df = create_summary_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.selectExpr("*", "1 id", "2 n_shingles", "3 component_id")
    groups_df = near_duplicate_groups(
        docs_df, MinHash(size), block_shingles=block_shingles
    )
    assert_rows(groups_df, brute_force(rows, size))


@pytest.mark.parametrize("bits, words", [(1, 100), (2, 5), (2, 100), (4, 100)])
def test_minhash_is_unbiased_with_no_false_negatives_at_threshold(bits, words):
    minhash = MinHash(shingle_words=1, bits=bits)
    full, subset = (
        minhash.sketch(
            pa.array(" ".join(f"{n}-{w}" for w in range(size)) for n in range(1_000))
        )
        for size in (words, words * 4 // 5)
    )
    estimates = minhash.estimate(
        *(minhash.unpack(s.field("signature")) for s in (full, subset))
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.min() >= minhash.lowest_estimate
    buckets = [
        np.array(sketch.field("buckets").to_pylist()) for sketch in (full, subset)
    ]
    assert (buckets[0] == buckets[1]).any(axis=1).all()
    assert (buckets[0] == buckets[1]).mean() == pytest.approx(0.8**7, abs=0.01)
    assert len(full[0]["signature"].as_py()) == 48 * bits


def test_long_path_merges_into_one_component(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (1_000, 900),
        (1_000, 901),
        (7, 7),
    ]
    empty_forest_df = create_summary_df(spark, [], "id long, parent long")
    forest_df = merge_components(
        empty_forest_df, create_summary_df(spark, edges, "a long, b long")
    )
    assert_rows(
        forest_df,
        [pair for pair in find_component_roots(edges).items() if pair[0] != pair[1]],
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_column_by_key(sample_dir, "documents", "doc_id", "text").items()
    assert_rows(near_duplicates(spark, sample_dir), brute_force(rows, 2))
