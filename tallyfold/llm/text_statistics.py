"""Document-level text quality statistics for languages with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyfold.llm.tasks import map_texts
from tallyfold.llm.words import (
    WordBatch,
    to_bytes_and_offsets,
    sizes_to_offsets,
    split_words,
)

_PROSE_PUNCTUATION = ".,;:!?'\"()-"
# Character classes, each measured as a fraction of the text's bytes.
BYTE_CLASSES = {
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,",
    "exclamation_share": b"!?",
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
}
SENTENCE_ENDS = b".?\"'"
# Measure repetition in windows of this many words or lines. Whole-document repetition grows with
# length, which would make long prose look low quality.
REPETITION_WINDOW_SIZE = 128

STATISTICS = (
    *BYTE_CLASSES,
    "words",
    "word_length",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_line_share",
    "finished_line_share",
)
_RESULT_TYPE = pa.struct([(name, pa.float64()) for name in STATISTICS])


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive bounds."""
    return np.diff(sizes_to_offsets(values)[bounds])


def _compute_repetition_ratios(
    units: WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's ratios of distinct, most frequent and consecutively repeated units.

    Units (words or lines) are counted within each window, then summed per text.
    """
    sizes = np.diff(units.bounds)
    window_offsets = sizes_to_offsets(-(-sizes // REPETITION_WINDOW_SIZE))
    positions = np.arange(units.bounds[-1]) - np.repeat(units.bounds[:-1], sizes)
    window_ids = (
        np.repeat(window_offsets[:-1], sizes) + positions // REPETITION_WINDOW_SIZE
    )
    keys = window_ids << 32 | units.values.dictionary_encode().indices.to_numpy()
    distinct_keys, counts = np.unique(keys, return_counts=True)
    max_counts = np.zeros(window_offsets[-1], np.int64)
    np.maximum.at(max_counts, distinct_keys >> 32, counts)
    totals = (
        _segment_sums(np.bincount(distinct_keys >> 32), window_offsets),
        _segment_sums(max_counts, window_offsets),
        _segment_sums(np.diff(keys, prepend=-1) == 0, units.bounds),
    )
    return tuple(total / np.maximum(sizes, 1) for total in totals)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(bounds), 1)
        for bounds in (offsets, words.bounds, lines.bounds)
    )
    stats = {}
    for name, members in BYTE_CLASSES.items():
        is_member = np.frombuffer(
            data.translate(bytes(b in members for b in range(256))), bool
        )
        stats[name] = (
            np.diff(np.searchsorted(np.flatnonzero(is_member), offsets)) / n_bytes
        )
    distinct_ratio, top_word_ratio, repeat_ratio = _compute_repetition_ratios(words)
    ends_sentence = np.isin(
        np.frombuffer(data, np.uint8)[lines.ends - 1], list(SENTENCE_ENDS)
    )
    stats |= {
        "words": np.diff(words.bounds).astype(float),
        "word_length": _segment_sums(words.ends - words.starts, words.bounds) / n_words,
        "words_per_line": np.diff(words.bounds) / n_lines,
        "distinct_word_share": distinct_ratio,
        "top_word_share": top_word_ratio,
        "stutter_share": repeat_ratio,
        "distinct_line_share": _compute_repetition_ratios(lines)[0],
        "finished_line_share": _segment_sums(ends_sentence, lines.bounds) / n_lines,
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTICS], fields=list(_RESULT_TYPE)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS``. Values are always finite, and 0 for null or empty text."""
    return map_texts(text, _compute_statistics, _RESULT_TYPE)
