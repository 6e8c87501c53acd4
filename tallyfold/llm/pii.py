"""Detect and redact PII in a single pass over the texts, without a shuffle.

A semi-Markov conditional random field segments the text around anchors and labels the entities
there. Validated regex matches are always reported too, under the patterns' own entity kinds.
"""

import functools
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tallyfold.llm.columns import text_or_empty, with_pushdown_barrier
from tallyfold.llm.pii_examples import synthetic_examples
from tallyfold.llm.pii_features import (
    ANCHOR_PATTERN,
    TokenWindow,
    extract_token_windows,
)
from tallyfold.llm.pii_patterns import Span, pattern_spans
from tallyfold.llm.semi_crf import Entity, SemiCrf, fit_semi_crf
from tallyfold.llm.tasks import map_texts, broadcast_model

DEFAULT_MAX_EXAMPLES = 2_000

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
FINDINGS_TYPE = pa.struct(
    {"certain": _SPANS_TYPE, "spans": _SPANS_TYPE, "redacted": pa.string()}
)
_LINE = re.compile(r"[^\r\n]+")


def _labelled_windows(
    text: str, spans: Sequence[Span], kinds: Sequence[str]
) -> Iterator[tuple[TokenWindow, list[Entity]]]:
    """Yield token windows and their entities, skipping windows with a span the tagger cannot predict."""
    for line in _LINE.finditer(text):
        for window in extract_token_windows(line[0]):
            starts = {
                line.start() + start: i for i, (start, _) in enumerate(window.places)
            }
            ends = {
                line.start() + end: i for i, (_, end) in enumerate(window.places, 1)
            }
            entities = sorted(
                Entity(starts.get(start, -1), ends.get(end, 0), kinds.index(kind) + 1)
                for kind, start, end in set(spans)
                if start < max(ends) and end > min(starts)
            )
            is_disjoint = all(
                left.end <= right.start for left, right in zip(entities, entities[1:])
            )
            if is_disjoint and all(
                start in window.starts(end) for start, end, _ in entities
            ):
                yield window, entities


def _fit(labelled: Iterable[tuple[str, Sequence[Span]]]) -> SemiCrf:
    labelled = list(labelled)
    kinds = sorted({span.kind for _, spans in labelled for span in spans})
    examples = [
        example
        for text, spans in labelled
        for example in _labelled_windows(text, spans, kinds)
    ]
    return fit_semi_crf(examples, kinds)


@functools.cache
def default_tagger() -> SemiCrf:
    """Return a tagger trained on synthetic lines for the kinds in ``pii_examples.PII_FORMATS``."""
    return _fit(synthetic_examples(DEFAULT_MAX_EXAMPLES))


def fit_tagger(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    spans: str = "spans",
    max_examples: int = 5_000,
) -> SemiCrf:
    """Train a tagger on at most ``max_examples`` snippets annotated with (kind, start, end) spans.

    The snippets with the smallest hashes are sampled. Null spans and spans with a null field are
    ignored. A tagger trained without any spans detects nothing.
    """
    df = labelled_df.select(
        text_or_empty(col(text)).alias("text"), col(spans).alias("spans")
    )
    sample = df.orderBy(xxhash64("text"), "text").limit(max_examples).collect()
    return _fit(
        (
            snippet,
            [
                Span(s.kind, s.start, s.end)
                for s in annotations or ()
                if s and None not in tuple(s)
            ],
        )
        for snippet, annotations in sample
    )


def find_spans(text: str, tagger: SemiCrf) -> tuple[list[Span], list[Span]]:
    """Return (regex spans, all spans), omitting tagger spans that regex spans fully cover."""
    regex_spans, tagger_spans = [], []
    for line in _LINE.finditer(text):
        tagged = [
            Span(
                tagger.kinds[label - 1],
                window.places[start][0],
                window.places[end - 1][1],
            )
            for window in extract_token_windows(line[0])
            for start, end, label in tagger.decode(window)
        ]
        matched = pattern_spans(line[0]) if re.search("[0-9@]", line[0]) else []
        covered = {offset for span in matched for offset in range(span.start, span.end)}
        uncovered = [
            span
            for span in tagged
            if not covered.issuperset(range(span.start, span.end))
        ]
        for results, spans in ((regex_spans, matched), (tagger_spans, uncovered)):
            results += [
                Span(kind, line.start() + start, line.start() + end)
                for kind, start, end in spans
            ]
    return tuple(
        sorted(spans, key=lambda span: span.start)
        for spans in (regex_spans, regex_spans + tagger_spans)
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace spans, which must be sorted by start, with ``[KIND]``. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_personal_data(
    docs: DataFrame,
    tagger: SemiCrf | None = None,
    *,
    text: str = "text",
    out: str = "personal",
) -> DataFrame:
    """Add struct column ``out`` with the PII findings: certain, spans and redacted.

    ``certain`` holds the email, ip, card and phone spans from ``pii_patterns``, and ``spans`` holds
    those plus the tagger's. Both use code point offsets and are sorted by start, then by kind in
    the order above, with tagger spans last. ``redacted`` is the text with placeholders, or null if
    no PII was detected.

    Null or empty text has no spans. Texts are scanned in full regardless of length, and no span
    crosses a line break. Duplicate rows are preserved, and empty input gives empty output.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger or default_tagger())

    def detect_and_redact(doc_text: str) -> tuple:
        regex_spans, spans = find_spans(doc_text, broadcast_tagger.value)
        return regex_spans, spans, redact(doc_text, spans) if spans else None

    def process_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, ANCHOR_PATTERN), texts, ""
        )
        return pa.array(
            [detect_and_redact(doc_text) for doc_text in candidates.to_pylist()],
            FINDINGS_TYPE,
        )

    return with_pushdown_barrier(
        docs, out, map_texts(col(text), process_batch, FINDINGS_TYPE)
    )
