"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tallyfold.llm.decontamination import (
    WORD_PATTERN,
    WindowMatcher,
    with_contamination,
)
from tallyfold.llm.queries import benchmark_contamination
from tallyfold.llm.window_screen import build_ngram_bloom_filter
from tallyfold.llm.words import split_words
from tallyfold.sources.tables import create_summary_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_key,
    documents,
    prose,
    read_column_by_key,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))


def brute_force(texts, items, ngram_size=13):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for i in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram.setdefault(words[i : i + ngram_size], set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[words[i : i + length]]
        yield len(words), hit_positions, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 3_000])
def test_hits_match_brute_force_regardless_of_automaton_count(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice("abcDé😀") + rng.choice(" ,_\n") for _ in range(num_words)
        )

    long_item = prose(1, 1_200)
    items = [(item_id, generate_text(rng.randint(2, 7))) for item_id in range(30)]
    items += [
        items[0],
        (30, None),
        (31, "?!"),
        (None, "x"),
        (32, long_item),
        (32, "here"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item[2_000:5_000],
        *(generate_text(n) for n in range(60)),
    ]
    benchmark = create_summary_df(spark, items, ITEM_SCHEMA)
    result_df = with_contamination(
        documents(spark, texts), benchmark, window=4, automaton_bytes=automaton_bytes
    )
    expected = brute_force(texts, items, 4)
    for actual, (n_words, hit_positions, item_ids) in zip(
        collect_ordered_by_key(result_df, "contamination"), expected, strict=True
    ):
        assert (actual.n_words, actual.n_hit, actual.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {i for span in actual.spans for i in range(*span[:2])} == hit_positions
        assert all(
            span.end_word < next_span.first_word
            for span, next_span in zip(actual.spans, actual.spans[1:])
        )


def test_automaton_scans_only_candidate_words():
    item_words = [f"w{i}" for i in range(40)]
    matcher = WindowMatcher([("long", " ".join(item_words)), ("short", "yes")], 13)
    matcher.automaton = Mock(wraps=matcher.automaton)
    reversed_text, short_excerpt, matching_excerpt = (
        " ".join(words)
        for words in (item_words[::-1], item_words[:12], item_words[5:20])
    )
    texts = [
        prose(1, 500),
        f"{reversed_text} {short_excerpt}",
        f"{reversed_text} {matching_excerpt} {short_excerpt} yes",
    ]
    results = matcher.scan(pa.array(texts)).to_pylist()
    assert [row["item_ids"] for row in results] == [[], [], ["long", "short"]]
    word_spans = [
        (span["first_word"], span["end_word"]) for span in results[2]["spans"]
    ]
    assert word_spans == [(40, 55), (67, 68)]
    assert sum(len(call.args[0]) for call in matcher.automaton.iter.call_args_list) < 20


@pytest.mark.parametrize("window", [1, 2, 3, 6])
def test_no_missed_or_false_matches_at_skipped_words_or_document_boundaries(window):
    rng = random.Random(window)

    def generate_text(alphabet, min_words, max_words):
        return " ".join(rng.choices(alphabet, k=rng.randint(min_words, max_words)))

    for _ in range(200):
        items = [
            (str(item_id), generate_text("abcdé", 1, 8))
            for item_id in range(rng.randint(0, 4))
        ]
        fragments = [
            *(text for _, text in items),
            *(generate_text("abcdéxy", 0, 5) for _ in range(6)),
        ]
        texts = [
            " ".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(6)
        ]
        texts = texts[: rng.randint(0, 6)]
        results = (
            WindowMatcher(items, window).scan(pa.array(texts, pa.string())).to_pylist()
        )
        expected = brute_force(texts, items, window)
        for text, actual, (n_words, hit_positions, item_ids) in zip(
            texts, results, expected, strict=True
        ):
            spans = [tuple(span.values()) for span in actual["spans"]]
            assert (actual["n_words"], actual["item_ids"]) == (n_words, item_ids)
            assert [i for span in spans for i in range(*span[:2])] == sorted(
                hit_positions
            )
            for first_word, end_word, start, end in spans:
                assert (
                    first_word - 1 not in hit_positions
                    and end_word not in hit_positions
                )
                assert words_of(text[start:end]) == words_of(text)[first_word:end_word]


def test_preserves_null_empty_and_duplicate_documents(spark):
    rows = [
        (1, "one two"),
        (1, "one two"),
        (2, "one"),
        (None, None),
        (3, ""),
        (4, "two"),
    ]
    docs = create_summary_df(spark, rows, "doc_id long, text string").coalesce(1)
    result_df = with_contamination(
        docs, create_summary_df(spark, [(1, "one two"), (2, None)], ITEM_SCHEMA)
    )
    counts = result_df.select(
        "doc_id", "contamination.n_words", "contamination.n_hit"
    ).collect()
    assert counts == [
        (1, 2, 2),
        (1, 2, 2),
        (2, 1, 0),
        (None, 0, 0),
        (3, 0, 0),
        (4, 1, 0),
    ]


def test_scans_documents_only_twice_for_large_benchmark(spark):
    items = [(item_id, prose(item_id, 40)) for item_id in range(20)]
    texts = [
        *(text for _, text in items),
        *(prose(seed, 40) for seed in range(100, 130)),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts).mapInArrow(count_rows, "doc_id long, text string")
    result_df = with_contamination(
        docs, create_summary_df(spark, items, ITEM_SCHEMA), automaton_bytes=1_200
    )
    expected = [item_ids for _, _, item_ids in brute_force(texts, items)]
    assert collect_ordered_by_key(result_df, "contamination.item_ids") == expected
    assert rows_read.value == 2 * len(texts)


@pytest.mark.parametrize(("size", "wrongly_suspected"), [(50_000, 0), (1, 200)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, size, wrongly_suspected
):
    passages = [prose(seed, 3 + seed) for seed in range(100)]
    bloom_filter = build_ngram_bloom_filter(
        create_summary_df(spark, zip(passages), "passage string"), 13, size
    )
    contaminated_texts = [
        f"so {' '.join(passage.split()[-13:])} ends" for passage in passages
    ]
    clean_texts = ["", *(prose(seed, 200) for seed in range(1_000, 1_200))]
    assert all(
        bloom_filter.suspects(split_words(pa.array(contaminated_texts))).to_pylist()
    )
    assert (
        sum(bloom_filter.suspects(split_words(pa.array(clean_texts))).to_pylist())
        == wrongly_suspected
    )


def test_spans_use_original_code_point_offsets_and_ngrams_do_not_cross_fields(spark):
    schema = "item_id long, question string, answer string"
    benchmark = create_summary_df(spark, [(1, "What is éa?", "Forty two")], schema)
    text = "😀é — WHAT,  is\néa ... so: forty-two!"
    docs = documents(spark, [text, "éa forty"])
    result_df = with_contamination(docs, benchmark, item_fields=["question", "answer"])
    matching_result, cross_field_result = collect_ordered_by_key(
        result_df, "contamination"
    )
    assert [text[span.start : span.end] for span in matching_result.spans] == [
        "WHAT,  is\néa",
        "forty-two",
    ]
    assert cross_field_result.n_hit == 0


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = documents(spark, ["hit" + " w" * 19, "hit" + " w" * 20, None])
    for items, expected in ([(1, "hit")], [True, False, False]), ([], [False] * 3):
        result_df = with_contamination(
            docs, create_summary_df(spark, items, ITEM_SCHEMA)
        )
        assert (
            collect_ordered_by_key(result_df, "contamination.contaminated") == expected
        )


def test_query_matches_brute_force(spark, sample_dir):
    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    items = read_column_by_key(sample_dir, "benchmark", "item_id", "text").items()
    rows = {
        row.doc_id: row[1:6]
        for row in benchmark_contamination(spark, sample_dir).collect()
    }
    assert rows.keys() == texts.keys() and any(row[-1] for row in rows.values())
    for doc_id, (n_words, hit_positions, item_ids) in zip(
        texts, brute_force(texts.values(), items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        assert rows[doc_id] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            is_contaminated,
        )
