"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
The automaton's alphabet is the benchmark vocabulary and its patterns are the items' word n-grams,
so each document is scanned once, in at most one step per word and with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyfold.llm.columns import (
    lower_ascii,
    text_or_empty,
    unused_name,
    with_pushdown_barrier,
)
from tallyfold.llm.tasks import map_texts, broadcast_model
from tallyfold.llm.window_screen import NgramBloomFilter, build_ngram_bloom_filter
from tallyfold.llm.words import to_bytes_and_offsets, sizes_to_offsets, split_words
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.storage.folders import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
WINDOWS_PER_PASSAGE = 512

SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def _run_lengths(continues_run: np.ndarray) -> np.ndarray:
    """Return each word's run length, where ``continues_run[i]`` joins words i and i + 1."""
    lengths = np.diff(np.flatnonzero(np.concatenate([[True], ~continues_run, [True]])))
    return np.repeat(lengths, lengths)


def _consecutive_ranges(positions: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, exclusive end) of each consecutive run in non-empty ``positions``."""
    is_boundary = np.concatenate([[True], np.diff(positions) > 1, [True]])
    return zip(
        positions[is_boundary[:-1]].tolist(), (positions[is_boundary[1:]] + 1).tolist()
    )


class WindowMatcher:
    """Aho-Corasick matcher for the n-grams of passages given as (item id, normalised text)."""

    def __init__(self, passages: Sequence[tuple[str | None, str]], window: int):
        # Encode each benchmark word as one character. Code 0 is for out-of-vocabulary words.
        symbols = defaultdict(lambda: chr(len(symbols) + 1))
        self.passages = [
            (item, "".join(symbols[word] for word in text.split(" ")))
            for item, text in passages
        ]
        self.vocabulary = pa.array([word.encode() for word in symbols], pa.binary())
        self.window = window

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """The automaton, built lazily on workers because it is far larger than the passages."""
        items_by_pattern = defaultdict(set)
        for item, symbols in self.passages:
            for start in range(max(1, len(symbols) - self.window + 1)):
                items_by_pattern[symbols[start : start + self.window]].add(item)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in items_by_pattern.items():
            automaton.add_word(pattern, (len(pattern), frozenset(item_ids - {None})))
        automaton.make_automaton()
        return automaton

    @cached_property
    def shortest_windows(self) -> np.ndarray:
        """The length of the shortest pattern containing each word, indexed by word code."""
        lengths = np.full(len(self.vocabulary) + 1, self.window)
        for _, symbols in self.passages:
            np.minimum.at(lengths, list(map(ord, symbols)), len(symbols))
        return lengths

    @cached_property
    def word_pairs(self) -> pa.Array:
        """The codes of the distinct bigrams in the passages."""
        encoded = (
            np.fromiter(map(ord, symbols), np.int32) for _, symbols in self.passages
        )
        return pc.unique(np.concatenate([self._pair_codes(codes) for codes in encoded]))

    def _pair_codes(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1].astype(np.int64) * (len(self.vocabulary) + 1) + codes[1:]

    def _matchable(self, codes: np.ndarray) -> np.ndarray:
        """Return the positions of words that could be part of a match.

        A candidate must lie in a run of benchmark words and bigrams at least as long as its
        shortest pattern. Other words are filtered out because they are slow to scan: when a word
        continues no pattern, the automaton does a linear search of all words that start one.
        """
        idx = np.flatnonzero(codes > 0)
        idx = idx[_run_lengths(np.diff(idx) == 1) >= self.shortest_windows[codes[idx]]]
        if not len(idx):
            return idx
        known_pair = np.asarray(pc.is_in(self._pair_codes(codes[idx]), self.word_pairs))
        return idx[
            _run_lengths(known_pair & (np.diff(idx) == 1))
            >= self.shortest_windows[codes[idx]]
        ]

    def _hits(
        self, symbols: str, matchable: np.ndarray
    ) -> tuple[list[tuple[int, int]], list[str]]:
        """Return the merged word spans of all matches and the sorted ids of the matched items."""
        spans, item_id_sets = [], set()
        for start, stop in _consecutive_ranges(matchable):
            for last, (length, item_ids) in self.automaton.iter(symbols[start:stop]):
                end = start + last + 1
                first = end - length
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, end))
                item_id_sets.add(item_ids)
        return spans, sorted(frozenset().union(*item_id_sets))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matched item ids for each text."""
        words = split_words(texts, SEPARATORS)
        codes = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy() + 1
        matchable = self._matchable(codes)
        splits = np.searchsorted(matchable, words.bounds)
        symbols = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        data, offsets = to_bytes_and_offsets(texts)
        findings = [(n_words, (), ()) for n_words in np.diff(words.bounds).tolist()]
        for row in np.flatnonzero(np.diff(splits)):
            low, high = words.bounds[row : row + 2]
            spans, item_ids = self._hits(
                symbols[low:high], matchable[splits[row] : splits[row + 1]] - low
            )
            if spans:
                text_bytes = np.frombuffer(
                    data[offsets[row] : offsets[row + 1]], np.uint8
                )
                char_offsets = sizes_to_offsets(text_bytes & 0xC0 != 0x80)
                starts = char_offsets[words.starts[low:high] - offsets[row]]
                ends = char_offsets[words.ends[low:high] - offsets[row]]
                spans = [
                    (first, end, starts[first], ends[end - 1]) for first, end in spans
                ]
                findings[row] = (high - low, spans, item_ids)
        return pa.array(findings, FINDINGS_TYPE)


def _split_passages(
    benchmark: DataFrame, item_id: str, fields: Sequence[str], window: int
) -> DataFrame:
    """Normalise items and split long ones into passages that overlap so no n-gram is lost."""
    texts = array(*(make_valid_utf8(text_or_empty(col(field))) for field in fields))
    words = regexp_extract_all(lower_ascii(col("text")), lit(WORD_PATTERN), 0)
    last_start = greatest(size("words") - window + 1, lit(1))
    passages = transform(
        sequence(lit(1), last_start, lit(WINDOWS_PER_PASSAGE)),
        lambda start: array_join(
            F.slice("words", start, WINDOWS_PER_PASSAGE + window - 1), " "
        ),
    )
    item = col(item_id).cast("string").alias("item")
    return (
        benchmark.select(item, explode(texts).alias("text"))
        .select("item", words.alias("words"))
        .select("item", explode(passages).alias("passage"))
        .filter(col("passage") != "")
        .distinct()
    )


def _scan(text: Column, passages: DataFrame, window: int) -> Column:
    matcher = broadcast_model(
        passages.sparkSession, WindowMatcher(passages.collect(), window)
    )
    return map_texts(text, lambda texts: matcher.value.scan(texts), FINDINGS_TYPE)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        appended = array_append(acc, span)
        return when(span.first_word <= last.end_word, merged).otherwise(appended)

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), merge_span)


def _digest(text: Column) -> Column:
    return sha2(text_or_empty(text), 256)


def _find_candidate_texts(
    docs: DataFrame, text: Column, bloom_filter: NgramBloomFilter
) -> DataFrame:
    """Materialize the distinct texts that may contain an n-gram from the Bloom filter."""
    broadcast_filter = broadcast_model(docs.sparkSession, bloom_filter)

    def might_match(texts: pa.Array) -> pa.Array:
        return broadcast_filter.value.suspects(split_words(texts, SEPARATORS))

    texts = docs.select(text.alias("text"))
    flagged = with_pushdown_barrier(
        texts, "suspect", map_texts(col("text"), might_match, pa.bool_())
    )
    return materialize(flagged.filter("suspect").select("text").distinct(), "suspects")


def _hits_by_text(
    candidates: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Scan against each benchmark shard in turn; return each matched text's digest and findings."""
    shard_hits = []
    for shard in shards:
        findings = explode(array(_scan(col("text"), shard, window))).alias("found")
        hits = candidates.select(_digest(col("text")).alias("digest"), findings)
        shard_hits.append(
            materialize(hits.filter("size(found.spans) > 0"), "benchmark-hits")
        )
    aggs = (
        flatten(collect_list(f"found.{name}")).alias(name)
        for name in FINDINGS_TYPE.names[1:]
    )
    by_text = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(struct(*aggs).alias("found"))
    )
    return materialize(by_text, "benchmark-hits")


def _add_findings(
    scanned: DataFrame, text: Column, out: str, hits: DataFrame
) -> DataFrame:
    """Merge hits from the remaining benchmark shards into the findings in ``out``."""
    digest_col = unused_name(scanned, "digest")
    extra_col = unused_name(scanned, "more")
    by_text = broadcast_if_small(hits.toDF(digest_col, extra_col))
    current, extra = col(out), col(extra_col)
    merged = current.withField(
        "spans", _merge_spans(concat(current.spans, extra.spans))
    )
    merged = merged.withField(
        "item_ids", sort_array(array_union(current.item_ids, extra.item_ids))
    )
    joined = scanned.join(by_text, _digest(text) == col(digest_col), "left")
    return joined.withColumn(out, when(extra.isNull(), current).otherwise(merged)).drop(
        digest_col, extra_col
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    out: str = "contamination",
    item_id: str = "item_id",
    item_fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add a struct column ``out`` with n_words, spans, item_ids, n_hit and contaminated.

    Every n-gram of ``window`` words in each of an item's ``item_fields``, such as its question and
    answer, is a pattern. A shorter field is a single pattern and an empty field is skipped.
    ``spans`` are the maximal runs of matched document words, as end-exclusive word positions and
    code point offsets into the original text. ``item_ids`` are sorted as strings. A document is
    contaminated if it has matches and they cover at least ``min_percent`` of its words.

    The size of the normalised benchmark is checked before it is broadcast. Above
    ``automaton_bytes`` it is sharded across several automata, with the same result. A worker needs
    roughly 150 times ``automaton_bytes`` of memory. With sharding, documents are read twice
    regardless of the shard count: once by the first automaton, and once by a Bloom filter that
    selects candidate texts for the others.

    Null or empty text has no words and is never contaminated, and an empty benchmark matches
    nothing. Texts are scanned in full, and duplicate documents each keep their row. Duplicate items
    count once. Items with a null id still match but are omitted from ``item_ids``.
    """
    passages = materialize(
        _split_passages(benchmark, item_id, item_fields, window), "benchmark"
    )
    n_bytes = passages.agg(
        F.sum(octet_length(concat_ws("", "item", "passage")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / automaton_bytes)
    shard_id = pmod(xxhash64("item", "passage"), lit(n_shards))
    first_shard, *other_shards = (
        passages.filter(shard_id == i) for i in range(n_shards)
    )

    scanned = with_pushdown_barrier(docs, out, _scan(col(text), first_shard, window))
    if other_shards:
        bloom_filter = build_ngram_bloom_filter(
            passages.filter(shard_id > 0), window, n_bytes
        )
        hits = _hits_by_text(
            _find_candidate_texts(docs, col(text), bloom_filter), other_shards, window
        )
        scanned = _add_findings(scanned, col(text), out, hits)
    findings = col(out)
    n_hit = aggregate(
        findings.spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * findings.n_words)
    result = findings.withField("n_hit", n_hit).withField("contaminated", contaminated)
    return scanned.withColumn(out, result)
