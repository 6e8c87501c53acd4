"""Generate a line's candidate spans and the span-level features the tagger uses to score them.

A candidate has at most ``MAX_TOKENS`` tokens and contains, or closely follows, an anchor: a digit,
an at sign or a word that introduces a name. Tokens far from every anchor cannot be part of an
entity, so decoding the windows around anchors independently gives a line's best segmentation.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

from tallyfold.llm.pii_patterns import is_card_number, is_dotted_quad

MAX_TOKENS = 8
# How many tokens after an anchor a candidate may start, and how many tokens of left context it uses.
MAX_ANCHOR_DISTANCE = 2
CONTEXT_TOKENS = 4

STREET_TYPES = "Street Avenue Road Lane Drive Boulevard St Ave Rd".split()
ANCHOR_PATTERN = r"[0-9@]|[\[(]at[\])]|\b(?:Mr|Mrs|Ms|Dr|Prof)\b|\b[Nn]ame(?: is|:)"
_ANCHOR = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN = re.compile(r"\+?\w++(?:[.%+@:/'-]{1,2}\w++)*+|\(\w++\)|\[\w++\]|\S")
_RUN = re.compile(r"[0-9]+|[^\W\d_]+")
_OPAQUE = re.compile(r"(?=.*[0-9][A-Za-z])(?=.*[A-Za-z][0-9])[A-Za-z0-9_-]{8,}")


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


# Formats that a whole span can match, and the validators that reject false positives.
_FORMAT = re.compile(
    r"(?P<mail>[\w.%+'-]++@[\w-]++(?:\.[\w-]++)+)"
    r"|(?P<spelled>[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)+)"
    r"|(?P<quad>[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
    r"|(?P<colons>[0-9a-fA-F]{1,4}(?::{1,2}[0-9a-fA-F]{1,4}){2,7})"
    r"|(?P<card>[0-9]{14,19}|(?:[0-9]{4}[ -]){3,4}[0-9]{1,4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})"
    r"|(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"
    r"|(?P<dialled>\+[0-9][ ().0-9-]+[0-9])"
    r"|(?P<trunk>0[1-9](?:[ .-]?[0-9]){8,9})"
    rf"|(?P<street>[0-9]{{1,5}}(?: [A-Z]\w++){{1,3}} (?:{'|'.join(STREET_TYPES)}))"
)
_FORMAT_VALIDATORS = {
    "quad": is_dotted_quad,
    "colons": lambda text: "::" in text or text.count(":") == 7,
    "card": is_card_number,
    "iban": _is_iban,
    "dialled": lambda text: 10 <= sum(map(str.isdigit, text)) <= 15,
}


def _run_shape(run: re.Match) -> str:
    text = run[0]
    if text.isdigit():
        return str(min(len(text), 9))
    return (
        "AA" if len(text) > 1 and text.isupper() else "A" if text[0].isupper() else "a"
    )


def _token_shape(token: str) -> str:
    """Return the word shape: ``3-4`` for 555-0100, ``A`` for Ada, ``opaque1`` for a 16-31 character ID."""
    if "@" in token[1:]:
        return "a@a"
    if _OPAQUE.fullmatch(token):
        return f"opaque{min(len(token) // 16, 2)}"
    return _RUN.sub(_run_shape, token)


def _classify_format(text: str) -> str:
    match = _FORMAT.fullmatch(text)
    return (
        f"{match.lastgroup} {_FORMAT_VALIDATORS.get(match.lastgroup, bool)(text)}"
        if match
        else "none"
    )


class TokenWindow:
    """The tokens of a line around a cluster of anchors, which are given as token indices."""

    def __init__(
        self, line: str, token_spans: Sequence[tuple[int, int]], anchors: Sequence[int]
    ):
        self.line = line
        self.places = token_spans
        self.anchors = anchors
        tokens = [line[start:end] for start, end in token_spans]
        self.words = [token.lower() if token.isalpha() else "" for token in tokens]
        self.digits = [sum(map(str.isdigit, token)) for token in tokens]
        # The last entry is a sentinel for both the start (index -1) and the end of the line.
        self.shapes = [*map(_token_shape, tokens), "edge"]

    def __len__(self) -> int:
        return len(self.places)

    def starts(self, end: int) -> range:
        """Return the start indices of the candidates that end at token ``end`` (exclusive)."""
        anchor_count = bisect_right(self.anchors, end - 1)
        max_start = (
            min(end - 1, self.anchors[anchor_count - 1] + MAX_ANCHOR_DISTANCE)
            if anchor_count
            else -1
        )
        return range(max(0, end - MAX_TOKENS), max_start + 1)

    def features(self, start: int, end: int) -> list[str]:
        """Return the fixed-length feature list for a candidate span."""
        shapes = self.shapes
        shape = " ".join(shapes[start:end])
        span_format = _classify_format(
            self.line[self.places[start][0] : self.places[end - 1][1]]
        )
        *_, second_prev_word, prev_word = (
            "",
            "",
            *filter(None, self.words[max(0, start - CONTEXT_TOKENS) : start]),
        )
        return [
            "bias",
            f"tokens {end - start}",
            f"shape {shape}",
            f"form {span_format}",
            f"digits {min(sum(self.digits[start:end]), 20)} {any(self.words[start:end])}",
            f"ends {shapes[start]} {shapes[end - 1]}",
            f"first {shapes[start]}",
            f"last {shapes[end - 1]}",
            f"last word {self.words[end - 1]}",
            f"entry {shapes[start - 1]} {shapes[start]}",
            f"exit {shapes[end - 1]} {shapes[end]}",
            f"cue {prev_word}",
            f"earlier {second_prev_word}",
            f"cued shape {prev_word} {shape}",
        ]


def extract_token_windows(line: str) -> Iterator[TokenWindow]:
    """Yield a line's independent token windows, each including the context its candidates need."""
    offsets = [anchor.start() for anchor in _ANCHOR.finditer(line)]
    token_spans = [token.span() for token in _TOKEN.finditer(line)] if offsets else []
    starts = [start for start, _ in token_spans]
    left_margin = MAX_TOKENS - 1 + CONTEXT_TOKENS
    right_margin = MAX_ANCHOR_DISTANCE + MAX_TOKENS + 1
    clusters: list[list[int]] = []
    for anchor in sorted({bisect_right(starts, offset) - 1 for offset in offsets}):
        if not clusters or anchor - clusters[-1][-1] > left_margin + right_margin:
            clusters.append([])
        clusters[-1].append(anchor)
    for anchors in clusters:
        first = max(0, anchors[0] - left_margin)
        yield TokenWindow(
            line,
            token_spans[first : anchors[-1] + right_margin],
            [i - first for i in anchors],
        )
