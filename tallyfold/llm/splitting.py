"""Pre-tokenize texts into the words that a byte-level tokenizer encodes separately."""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyfold.llm.vocabularies import SPLIT_PATTERN
from tallyfold.llm.words import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    sizes_to_offsets,
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but the public
# tokenizer libraries treat them as unassigned and therefore split them like symbols.
POST_UNICODE_16_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
NONCHARACTER = chr(0xFFFF)

# The character classes and contraction suffixes used by the default split pattern.
SYMBOL, LETTER, DIGIT, WHITE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_RANGES = re.sub(
    r"\s*(\w+)\s*",
    lambda match: chr(int(match[1], 16)),
    POST_UNICODE_16_LETTERS + POST_UNICODE_16_DIGITS,
)
# Check one wide range first, since it rejects most characters faster than the individual ranges.
_POST_UNICODE_16_CHAR = re.compile(f"[{_RANGES[0]}-{max(_RANGES)}](?<=[{_RANGES}])")


def pretokenize(pattern: regex.Pattern, text: str) -> list[str]:
    """Return all matches using Unicode 16 character classes. The pattern must not capture groups."""
    masked, n_masked = _POST_UNICODE_16_CHAR.subn(NONCHARACTER, text)
    if n_masked:
        return [text[match.start() : match.end()] for match in pattern.finditer(masked)]
    return pattern.findall(text, concurrent=False)


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = _POST_UNICODE_16_CHAR.sub(
        NONCHARACTER, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    classes = np.full(len(all_chars), SYMBOL, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (DIGIT, r"\p{N}+"),
        (WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


class Splitter:
    """Pre-tokenizes batches of texts with a split pattern.

    The default pattern's boundaries follow from the classes of adjacent characters, so it uses a
    vectorized implementation that avoids creating a Python object per word.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern must not capture groups")
        self.classes = _character_classes() if pattern == SPLIT_PATTERN else None

    def _word_starts(
        self, code_points: np.ndarray, char_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts in concatenated texts delimited by ``char_offsets``."""
        classes = self.classes[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[char_offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word. If it is a space, attach it to
        # that word.
        is_whitespace = classes == WHITE
        precedes_word = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_start[:-2] |= precedes_word
        is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            positions = apostrophes + 1
            for letter in suffix:
                positions = positions[~is_text_boundary[positions]]
                positions = positions[code_points[positions] == ord(letter)] + 1
            is_start[positions - len(suffix)], is_start[positions] = False, True
        return is_start[:-1]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words in order as a flat binary array, and each text's offsets into it."""
        if self.classes is None:
            word_lists = [pretokenize(self.pattern, text) for text in texts.to_pylist()]
            words = pa.array(word_lists, pa.list_(pa.binary()))
            return words.values, words.offsets.to_numpy()
        data, byte_offsets = to_bytes_and_offsets(texts)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        char_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        is_start = np.zeros(len(data), bool)
        is_start[np.frombuffer(data, np.uint8) & 0xC0 != 0x80] = self._word_starts(
            code_points, char_offsets
        )
        word_offsets = np.append(np.flatnonzero(is_start), len(data))
        return from_bytes_and_offsets(data, word_offsets), word_offsets.searchsorted(
            byte_offsets
        )
