"""Test prefix token counts against the tokenizers library and BPE encoding against tiktoken."""

import hashlib
import random
import struct
import sys
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from tokenizers import Tokenizer

from tallyfold.llm import bpe, queries
from tallyfold.llm.splitting import Splitter, pretokenize
from tallyfold.llm.tasks import BoundedCache
from tallyfold.llm.token_counts import (
    PrefixTokenCounter,
    longest_prefix_within_budget,
    count_prefix_tokens,
    with_token_counts,
)
from tallyfold.llm.vocabularies import (
    SPLIT_PATTERN,
    read_merges,
    read_ranks,
    resolve_tokenizer_path,
)
from tallyfold.sources.tables import create_summary_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_key,
    documents,
    read_column_by_key,
)
from tests.support import generate_all_strings

MERGES_PATH = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
RANKS_PATH = resolve_tokenizer_path(queries.ENCODING_RANKS)
TOKENIZER = Tokenizer.from_file(MERGES_PATH)
FRAGMENTS = [
    *"aelrstv'  \n\t.-=01é中😀\u00a0\x1c",
    "the",
    "ing",
    "'re",
    "'ll",
    "<|endoftext|>",
]


def count(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_random_texts(num_texts):
    rng = random.Random(3)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 20))) for _ in range(num_texts)
    ]


def test_prefix_counts_match_tokenizing_each_prefix():
    counter = PrefixTokenCounter(*read_merges(MERGES_PATH))
    for text in [
        *generate_random_texts(600),
        "=" * 200,
        "-" * 150,
        " " * 40 + "a",
        "Ã" * 80,
    ]:
        expected = [count(text[:end]) for end in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == expected, text


@pytest.mark.parametrize("members", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(members):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "own", pat_str=members, mergeable_ranks=ranks, special_tokens={}
    )
    expected = set(bytes(matcher.encode_ordinary(all_chars)).decode())
    assert not expected.symmetric_difference(
        pretokenize(regex.compile(members), all_chars)
    )


def test_new_unicode_letters_and_digits_match_reference_tokenizers():
    counter = PrefixTokenCounter(*read_merges(MERGES_PATH))
    ranks = read_ranks(RANKS_PATH)
    texts = [
        f"a{char}'s 1{char}'re {char}..." for char in "\u088f\ua7ce\U00011de0\U000323b0"
    ]
    assert bpe.BpeCodec(ranks).encode(texts).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )
    for text in texts:
        expected = [count(text[:end]) for end in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == expected


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|\p{L}+"])
def test_batch_split_matches_per_text_pretokenization(pattern):
    splitter = Splitter(pattern)
    compiled_pattern = regex.compile(pattern)
    for texts in (
        [],
        [""],
        ["'"],
        [*generate_all_strings("'ls \n1.é", 5), *generate_random_texts(2_000)],
    ):
        words, offsets = splitter.split(pa.array(texts, pa.string()))
        words = [word.decode() for word in words.to_pylist()]
        expected = [pretokenize(compiled_pattern, text) for text in texts]
        assert [words[start:end] for start, end in pairwise(offsets)] == expected


def test_counts_total_tokens_in_edge_case_texts(spark):
    actual = collect_ordered_by_key(
        with_token_counts(documents(spark, EDGE_CASE_TEXTS), MERGES_PATH), "tokens"
    )
    expected = [
        (len((text or "").encode()), count(text), [], None) for text in EDGE_CASE_TEXTS
    ]
    assert list(map(tuple, actual)) == expected


def test_prefix_counts_support_truncation_and_budget_lookups(spark):
    texts = [None, " international relations", *generate_random_texts(30)]
    budgets = [0, 1, 5]
    counts_df = with_token_counts(
        documents(spark, texts), MERGES_PATH, budgets=budgets, keep_table=True
    )
    prefix_counts_col = col("tokens.prefix_counts")
    lookups_col = F.struct(
        "tokens.fitting_chars",
        array(
            *(
                longest_prefix_within_budget(prefix_counts_col, lit(budget))
                for budget in [*budgets, -1]
            )
        ),
        array(
            *(
                count_prefix_tokens(prefix_counts_col, lit(num_chars))
                for num_chars in (7, 10**12, -1)
            )
        ),
    )
    for text, actual in zip(
        texts,
        collect_ordered_by_key(counts_df.withColumn("answers", lookups_col), "answers"),
    ):
        text = text or ""
        ends = range(len(text) + 1)
        max_lengths = [
            max(end for end in ends if count(text[:end]) <= budget)
            for budget in budgets
        ]
        assert tuple(actual) == (
            max_lengths,
            [*max_lengths, None],
            [count(text[:7]), count(text), None],
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(resolve_tokenizer_path("word_bpe_49k.json"))


def test_caches_stay_bounded_and_return_correct_values(monkeypatch):
    cache = BoundedCache(str.encode, max_bytes=1_000)
    assert (
        all(cache[str(number)] == b"%d" % number for number in range(100))
        and len(cache) < 10
    )
    monkeypatch.setattr(bpe, "LEXICON_BYTES", 1_000)
    codec = bpe.BpeCodec(read_ranks(RANKS_PATH))
    encode = make_reference_encoder(read_ranks(RANKS_PATH))
    assert all(
        codec.encode([text]).to_pylist() == [encode(text)]
        for text in generate_random_texts(300)
    )
    assert len(codec.lexicon) < 60


@pytest.mark.parametrize("seed", range(5))
def test_bpe_matches_tiktoken_when_merge_enables_lower_rank_merge(seed):
    tokens = random.Random(seed).sample(generate_all_strings("ab", 4)[3:], 14)
    vocab = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    words = generate_all_strings("ab", 9)
    assert bpe.BpeCodec(ranks).encode(words).to_pylist() == list(
        map(make_reference_encoder(ranks), words)
    )


def test_long_runs_merge_left_to_right():
    ranks = read_ranks(RANKS_PATH)
    texts = [
        unit * repeats
        for unit in ("a", "-", ".", " ", "ab", "中")
        for repeats in (7, 64, 3_001)
    ]
    assert bpe.BpeCodec(ranks).encode(texts).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(200)]
    encode = make_reference_encoder(read_ranks(RANKS_PATH))
    encoded_df = bpe.with_token_ids(documents(spark, texts), RANKS_PATH)
    rows = (
        bpe.with_decoded_bytes(encoded_df, RANKS_PATH, ids="encoding.ids")
        .drop("text")
        .collect()
    )
    assert len(rows) == len(texts)
    for doc_id, (ids, packed, _), decoded in rows:
        text = texts[doc_id] or ""
        assert ids == encode(text) and decoded == text.encode()
        assert packed == struct.pack(f"<{len(ids)}I", *ids)


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[], None, [64, None], [-1], [64, 10**6], [64, 65]]
    ids_df = create_summary_df(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    assert collect_ordered_by_key(
        bpe.with_decoded_bytes(ids_df, RANKS_PATH), "decoded"
    ) == [b"", *[None] * 4, b"ab"]


def test_queries_match_reference_tokenizers(spark, sample_dir):
    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    encode = make_reference_encoder(read_ranks(RANKS_PATH))
    counts_by_doc = {
        row[0]: row[1:4] for row in queries.token_counts(spark, sample_dir).collect()
    }
    encodings_by_doc = {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, sample_dir).collect()
    }
    assert counts_by_doc.keys() == encodings_by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, num_tokens = encode(text), count(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        assert encodings_by_doc[doc_id] == (
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in payloads),
        )
        assert counts_by_doc[doc_id] == (
            len(text.encode()),
            num_tokens,
            num_tokens > 1024,
        )
