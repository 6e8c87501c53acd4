"""Compute 64-bit hashes of word n-grams (shingles) for batches of texts."""

from collections.abc import Iterator
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyfold.llm.words import WordBatch, split_words


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def ngram_hashes(words: WordBatch) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every word for n = 1, 2, ..., truncating at each text's end."""
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    hashes = word_hashes = word_hashes[encoded.indices.to_numpy()]
    remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_hashes)
    )
    for offset in count(1):
        yield hashes
        hashes = np.where(
            remaining > offset, mix(hashes) + np.roll(word_hashes, -offset), hashes
        )


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's ``size``-word shingles.

    A text with fewer words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    shingles = next(islice(ngram_hashes(words), size - 1, None))
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        hashes = np.sort(shingles[start : min(end, max(start + 1, end - size + 1))])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets
