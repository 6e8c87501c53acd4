"""Tokenize a batch of texts without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"


class WordBatch(NamedTuple):
    """The words of a batch, in order. Text ``i`` spans ``values[bounds[i]:bounds[i+1]]``.

    ``starts`` and ``ends`` are byte offsets into the batch's concatenated texts.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and element offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_bytes_and_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets: a cumulative sum with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordBatch:
    """Split texts into non-empty words on the ASCII ``separators``, lowercasing only A to Z."""
    data, offsets = to_bytes_and_offsets(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = from_bytes_and_offsets(
        data.translate(None, separators).lower(), sizes_to_offsets(ends - starts)
    )
    return WordBatch(values, starts, ends, np.searchsorted(starts, offsets))
