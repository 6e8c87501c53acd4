"""Test PII patterns against reference regexes and the tagger against exhaustive enumeration.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import math
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from tallyfold.llm.pii import default_tagger, find_spans, fit_tagger, with_personal_data
from tallyfold.llm.pii_examples import synthetic_examples
from tallyfold.llm.pii_features import extract_token_windows
from tallyfold.llm.pii_patterns import pattern_spans
from tallyfold.llm.queries import personal_data
from tallyfold.llm.semi_crf import Entity, Lattice, SemiCrf, candidates
from tallyfold.sources.tables import create_summary_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_key,
    documents,
    prose,
    read_column_by_key,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii_match(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn_sum = sum(
        (2 * d - 9 * (d > 4)) if i % 2 else d for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_pii_match(kind, match[0])
    ]


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(2)
    fragments = [
        *"a@..-_+ ()é\n",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3",
        "b@c.d",
        "4111 1111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    assert list(map(pattern_spans, texts)) == list(map(plain_spans, texts))
    assert {span.kind for text in texts for span in pattern_spans(text)} == set(
        REFERENCE_PATTERNS
    )


@pytest.fixture
def toy():
    """Return a random model, a token window and a function that scores all its segmentations."""
    [window] = extract_token_windows("a b 12 c , d")
    feature_names = sorted(
        {name for span in candidates(window) for name in window.features(*span)}
    )
    rng = np.random.default_rng(4)
    feature_index = {name: row for row, name in enumerate(feature_names, 1)}
    model = SemiCrf(
        "xy",
        feature_index,
        rng.normal(0, 0.4, (len(feature_index) + 1, 3)),
        rng.normal(size=(3, 3)),
    )

    def list_segmentations(end):
        last_segments = [
            Entity(start, end, label)
            for start in window.starts(end)
            for label in (1, 2)
        ]
        last_segments.append(Entity(end - 1, end, 0))
        return (
            [
                (*s, last)
                for last in last_segments
                for s in list_segmentations(last.start)
            ]
            if end
            else [()]
        )

    def score_segmentation(segments):
        labels = [0, *(segment.label for segment in segments), 0]
        emissions = (
            model.weights[model.rows(window.features(a, b)), y]
            for a, b, y in segments
            if y
        )
        return sum(map(sum, emissions)) + sum(
            model.transitions[pair] for pair in pairwise(labels)
        )

    def score_all_segmentations():
        return {
            tuple(s for s in segments if s.label): score_segmentation(segments)
            for segments in list_segmentations(6)
        }

    return model, window, score_all_segmentations


def test_decode_returns_highest_scoring_segmentation(toy):
    model, window, score_all_segmentations = toy
    for bias_shift in (0, -1, -1, -9):
        model.weights[model.row_of_feature["bias"]] += bias_shift
        scores = score_all_segmentations()
        assert tuple(model.decode(window)) == max(scores, key=scores.get)


def test_gradients_match_finite_differences_of_brute_force_loss(toy):
    model, window, score_all_segmentations = toy
    true_entities = (Entity(1, 3, 2),)
    spans = candidates(window)
    starts, ends = np.array(spans).T
    features = np.array([model.rows(window.features(*span)) for span in spans])
    gradients = model.gradients(
        [Lattice(len(window), ends, ends - starts, features, true_entities)]
    )

    def compute_loss():
        scores = score_all_segmentations()
        return math.log(sum(map(math.exp, scores.values()))) - scores[true_entities]

    for params, gradient in zip((model.weights, model.transitions), gradients):
        loss_before = compute_loss()
        step = np.random.default_rng(5).normal(0, 1e-7, params.shape)
        params += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_tagger_meets_precision_and_recall_targets_on_held_out_lines():
    expected, predicted = set(), set()
    for line_number, (line, spans) in enumerate(synthetic_examples(600, seed=99)):
        expected |= {(line_number, *span[1:]) for span in spans}
        for window in extract_token_windows(line):
            for start, end, _ in default_tagger().decode(window):
                predicted.add(
                    (line_number, window.places[start][0], window.places[end - 1][1])
                )
    assert len(expected & predicted) >= 0.96 * max(len(expected), len(predicted))


def test_redacts_pii_without_false_positives(spark):
    cases = {
        "😀 Write to jo.7@mail.example.com.": "😀 Write to [EMAIL].",
        "ask éloi.3@mail.example.com soon": "ask [MAILBOX] soon",
        "or jo [at] example [dot] com instead": "or [MAILBOX] instead",
        "call (415) 555-0134 now\n+1 (415) 555-0134": "call [TELEPHONE] now\n[PHONE]",
        "seen 10.20.30.41 4111111111111111 there": "seen [IP] [ACCOUNT] there",
        'set token = "3fa9c1d27be04f6a8c5d91e2b7a60c4d8e1f2a3b" now': 'set token = "[SECRET]" now',
        "Dr. Imra Velk lives at 42 Harbor Street today": "Dr. [PERSON] lives at [STREET] today",
        "Version 2.0 of 2024-03-15 had 4111111111111112 rows on 10.2.999.1": None,
        "Call me on 020 7946 0958 tomorrow": "Call me on [TELEPHONE] tomorrow",
        "Tel. 01 99 00 53 00": "Tel. [TELEPHONE]",
        "See the 2019 Annual Report and the Top 10 Best Movies of all time": None,
        "The counts were 7365 312 52350 801 3512 6024 61675 43 in all": None,
    }
    texts = [
        *cases,
        *EDGE_CASE_TEXTS,
        "7" * 50_000,
        "a" * 50_000 + " @",
        "+" * 50_000 + "1",
    ]
    redacted = collect_ordered_by_key(
        with_personal_data(documents(spark, texts)), "personal.redacted"
    )
    assert redacted == [cases.get(text) for text in texts]


def test_tagger_learns_new_entity_types_from_labelled_rows(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        (f"badge Q-{n} {prose(n, 5)} {n}", [("badge", 6, 11)]) for n in range(100, 160)
    ]
    rows += [
        (None, None),
        ("1 2", [None, ("badge", None, 1)]),
        ("Q-123", [("badge", 1, 4)]),
    ]
    tagger = fit_tagger(create_summary_df(spark, rows, schema))
    assert find_spans("badge Q-999 weighs about 250", tagger)[1] == [("badge", 6, 11)]
    assert find_spans("Q-999", fit_tagger(create_summary_df(spark, [], schema))) == (
        [],
        [],
    )


def test_query_includes_pattern_spans_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        spans = sorted(plain_spans(text), key=lambda span: span[1])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}", text)
