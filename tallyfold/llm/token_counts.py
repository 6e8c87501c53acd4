"""Compute the exact token count of every prefix of a text using dynamic programming.

Removing the last token of a BPE encoding gives the encoding of the remaining text. Of the tokens
that end at a position, exactly one can therefore follow the last token of the preceding prefix,
and the count at that position is the prefix's count plus one. The text is never encoded, and the
resulting table supports any truncation or token budget query.
"""

import math
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)

from tallyfold.llm.columns import with_pushdown_barrier
from tallyfold.llm.splitting import pretokenize
from tallyfold.llm.tasks import BoundedCache, map_texts, broadcast_model
from tallyfold.llm.vocabularies import SPLIT_PATTERN, read_merges

MAX_CACHE_BYTES = 96 << 20
PAIR_CACHE_SIZE = 1 << 18

PRETOKENIZE_REGEX = regex.compile(SPLIT_PATTERN)
# A prefix is pre-tokenized like the full text, except that trailing whitespace is not split and
# an incomplete contraction is split after the apostrophe.
WHITESPACE_RUN_REGEX = regex.compile(r"\s\s+")
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

TOKEN_COUNTS_TYPE = pa.struct(
    [
        ("n_bytes", pa.int64()),
        ("n_tokens", pa.int64()),
        ("fitting_chars", pa.list_(pa.int64())),
        ("prefix_counts", pa.list_(pa.int32())),
    ]
)


class PrefixTokenCounter:
    """Counts tokens using a list of BPE merges. Each special token counts as one token."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ):
        self.rank_of_pair = {pair: rank for rank, pair in enumerate(merges)}
        # Map each reachable token to the merge that produces it: (rank, left, right).
        self.origin = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            if (
                left in self.origin
                and right in self.origin
                and self._stay_apart(left, right, rank)
            ):
                self.origin.setdefault(left + right, (rank, left, right))
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.specials = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )

    def _stay_apart(
        self, left: bytes, right: bytes, rank_limit: float = math.inf
    ) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoing their merges in reverse order visits every pair that was adjacent at the boundary.
        """
        while self.rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origin[left]
            right_rank, right_head, _ = self.origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one across the boundary goes first.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    @cached_property
    def _can_follow(self) -> Callable[[bytes, bytes], bool]:
        return lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    @cached_property
    def _token_finder(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton that finds all tokens in a word, ordered by end position."""
        automaton = ahocorasick.Automaton()
        for token in self.origin:
            automaton.add_word(token.decode("latin-1"), token)
        automaton.make_automaton()
        return automaton

    def _word_steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, packed as 16-bit integers."""
        data, can_follow = word.encode(), self._can_follow
        last_tokens, counts = [b""], [0]
        for end_idx, token in self._token_finder.iter(data.decode("latin-1")):
            if end_idx + 1 == len(last_tokens):
                start = end_idx + 1 - len(token)
                if not start or can_follow(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
        if word in LONG_CONTRACTIONS:
            counts[2] = 2
        if len(data) > len(word):
            counts = [
                count for count, byte in zip(counts, data + b" ") if byte & 0xC0 != 0x80
            ]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    @cached_property
    def _steps(self) -> BoundedCache:
        return BoundedCache(self._word_steps, MAX_CACHE_BYTES)

    def _ordinary_counts(self, text: str) -> np.ndarray:
        deltas = b"".join(
            map(self._steps.__getitem__, pretokenize(PRETOKENIZE_REGEX, text))
        )
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(deltas, np.int16), out=counts[1:])
        for match in WHITESPACE_RUN_REGEX.finditer(text):
            unsplit_count = np.frombuffer(self._steps[match[0]], np.int16).sum()
            counts[match.end()] = counts[match.start()] + unsplit_count
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return an array whose entry ``n`` is the token count of ``text[:n]`` encoded on its own."""
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self.specials.finditer(text):
            # An incomplete special token is counted as ordinary text.
            end = match.end()
            counts[start:end] = counts[start] + self._ordinary_counts(
                text[start : end - 1]
            )
            counts[end] = counts[match.start()] + 1
            start = end
        counts[start:] = counts[start] + self._ordinary_counts(text[start:])
        return counts


def with_token_counts(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    out: str = "tokens",
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add a struct column ``out`` with n_bytes, n_tokens, fitting_chars and prefix_counts.

    ``fitting_chars`` holds the length in code points of the longest prefix within each of
    ``budgets``. Counts can decrease as a word is completed, so a shorter prefix may not fit.
    With ``keep_table``, ``prefix_counts`` holds the count of every prefix, starting with the empty
    one, for later lookups with ``count_prefix_tokens`` and ``longest_prefix_within_budget``.

    Null text is treated as empty and has no tokens. Long texts are not truncated, duplicate rows
    are preserved, and empty input produces empty output. No shuffle is required.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("a token budget cannot be negative")
    counter = broadcast_model(
        docs_df.sparkSession, PrefixTokenCounter(*read_merges(tokenizer_path))
    )

    def count_document(doc: str) -> tuple:
        counts = counter.value.prefix_counts(doc)
        prefix_lengths = [np.flatnonzero(counts <= budget)[-1] for budget in budgets]
        return (
            len(doc.encode()),
            counts[-1],
            prefix_lengths,
            counts if keep_table else None,
        )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_document(doc) for doc in texts.to_pylist()], TOKEN_COUNTS_TYPE
        )

    return with_pushdown_barrier(
        docs_df, out, map_texts(col(text), count_batch, TOKEN_COUNTS_TYPE)
    )


def count_prefix_tokens(prefix_counts: Column, max_chars: Column) -> Column:
    """Count the tokens in a text truncated to ``max_chars`` code points (null if negative)."""
    n_chars = size(prefix_counts) - 1
    return get(
        prefix_counts,
        when(max_chars > n_chars, n_chars).otherwise(max_chars).cast("int"),
    )


def longest_prefix_within_budget(prefix_counts: Column, budget: Column) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens (null if none)."""
    within_budget = transform(reverse(prefix_counts), lambda count: count <= budget)
    return size(prefix_counts) - nullif(array_position(within_budget, True), lit(0))
