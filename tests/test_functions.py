"""Tests for column expressions, using hand-written and generated text."""

import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyfold.domain.keyword_lines import decode_keys
from tallyfold.functions.keyed_lines import line_key, line_keywords
from tallyfold.functions.numbers import not_in, parse_integer, percent
from tallyfold.functions.text import (
    normalize_terms,
    collapse_whitespace,
    strip_inline_markup,
)
from tallyfold.session import changed_settings
from tests.support import generate_all_strings, tuples

TEXT = "text"


def evaluate_expressions(spark, texts, *expressions):
    return tuples(
        spark.createDataFrame(zip(texts), f"{TEXT} string").select(*expressions)
    )


def decoded(spark, keys):
    keys_df = spark.createDataFrame(zip(keys), f"{TEXT} string")
    return tuples(decode_keys(keys_df, col(TEXT)).drop(TEXT))


def text_batch_strategy(alphabet):
    return st.lists(st.text(alphabet, max_size=14), min_size=100, max_size=100)


def test_parse_integer_accepts_only_signed_ascii_digits_within_int32(spark):
    cases = {"7": 7, " 07\t": 7, "+7": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["7.0", "n/a", "", "- 7", "2147483648", "7\x00", "\u0667", None]
    )
    for ansi in ("true", "false"):
        with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            parsed = evaluate_expressions(
                spark, cases, parse_integer(col(TEXT), padded=True)
            )
        assert parsed == list(zip(cases.values()))


def test_decode_keys_uses_leftmost_match(spark):
    cases = {
        "Smith's_Anvil_12": ("Smith's Anvil", 12),
        "Mk2_Rod_4": (" Rod", 4),
        "Rod_n/a": ("dunno", -1),
        "Rod_-1": ("dunno", -1),
        "Rod_2147483648": ("dunno", -1),
        "x" * 200_000: ("dunno", -1),
    }
    assert decoded(spark, cases) == list(cases.values())


def test_decode_keys_matches_python_regex_search(spark):
    keys = generate_all_strings("aZ'_-09é,", 4) + generate_all_strings("a_1é", 7)
    matches = [re.search(r"([A-Za-z'_-]+?)_([0-9]+)", key) for key in keys]
    expected = [
        (
            (m[1].replace("_", " "), int(m[2]))
            if m and int(m[2]) < 2**31
            else ("dunno", -1)
        )
        for m in matches
    ]
    assert decoded(spark, keys) == expected


@given(texts=text_batch_strategy("aÉΣİ,;  \t\n\x0b\f\r\xa0\x85"))
def test_text_normalization_matches_python(spark, texts):
    expected = [
        re.sub(r"(?a)\s+", " ", t.lower().replace(",", "")).strip(" ") for t in texts
    ]
    normalized = collapse_whitespace(normalize_terms(col(TEXT)))
    assert evaluate_expressions(spark, texts, normalized) == list(zip(expected))


@given(lines=text_batch_strategy("ab  \té\U0001f600"))
def test_lines_split_on_single_spaces(spark, lines):
    split_lines = [line.split(" ") for line in lines]
    expected = [(key, [word for word in words if word]) for key, *words in split_lines]
    assert (
        evaluate_expressions(
            spark, lines, line_key(col(TEXT)), line_keywords(col(TEXT))
        )
        == expected
    )


def test_markup_stripping_is_not_recursive(spark):
    cases = {
        "<BR  />a<B>b</b><br x>": " a<B>b<br x>",
        "<<b>b>": "<b>",
        "<b<br>>": "<b >",
    }
    assert evaluate_expressions(spark, cases, strip_inline_markup(col(TEXT))) == list(
        zip(cases.values())
    )


def test_not_in_keeps_nulls_and_division_by_zero_returns_null(spark):
    levels_df = spark.createDataFrame(zip([2, 0, None]), "level int")
    result_df = levels_df.select(
        not_in(col("level"), [2]), percent(lit(1), col("level"))
    )
    assert tuples(result_df) == [(False, 50.0), (True, None), (True, None)]
