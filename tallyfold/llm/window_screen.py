"""A Bloom filter over benchmark n-grams, used to prefilter texts before the automaton scan.

It has no false negatives. Its size is capped, so an oversized benchmark only raises the false
positive rate and leaves more texts to scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, least, lit, octet_length, size, split

from tallyfold.llm.shingles import mix, ngram_hashes, shingle_sets
from tallyfold.llm.tasks import SLICE_BYTES, slice_by_size
from tallyfold.llm.words import WordBatch, sizes_to_offsets

MAX_BLOOM_FILTER_BYTES = 32 << 20
NUM_PROBES = 8


def _get_bit_positions(
    hashes: np.ndarray, probe: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit cell index and the bit mask of each hash for the given probe."""
    probe_hashes = mix(hashes + np.uint64(probe)).view(np.int64)
    return (probe_hashes >> 6) % num_cells, 1 << (probe_hashes & 63)


@dataclass(frozen=True)
class NgramBloomFilter:
    """A Bloom filter's bit array and the lengths, in words, of the n-grams it contains."""

    cells: np.ndarray
    lengths: frozenset[int]

    def suspects(self, words: WordBatch) -> pa.Array:
        """Return a boolean mask of the texts that may contain a benchmark n-gram."""
        is_candidate_start = np.zeros(len(words.values), bool)
        for length, hashes in zip(
            range(1, max(self.lengths, default=0) + 1), ngram_hashes(words)
        ):
            if length in self.lengths:
                starts = np.arange(len(hashes))
                for probe in range(NUM_PROBES):
                    cell_indices, bit_masks = _get_bit_positions(
                        hashes[starts], probe, len(self.cells)
                    )
                    starts = starts[self.cells[cell_indices] & bit_masks != 0]
                is_candidate_start[starts] = True
        return pa.array(np.diff(sizes_to_offsets(is_candidate_start)[words.bounds]) > 0)


def build_ngram_bloom_filter(
    passages: DataFrame, ngram_size: int, num_bytes: int
) -> NgramBloomFilter:
    """Build a filter of about ``num_bytes`` from all n-grams of the normalised ``passage`` texts."""
    num_cells = min(num_bytes, MAX_BLOOM_FILTER_BYTES) // 8 + 1

    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_by_size(batch["passage"], batch["size"], SLICE_BYTES):
                hashes = np.concatenate(shingle_sets(texts, ngram_size))
                for probe in range(NUM_PROBES):
                    yield pa.record_batch(
                        list(_get_bit_positions(hashes, probe, num_cells)),
                        ["cell", "bits"],
                    )

    passages_with_size = passages.select(
        "passage", octet_length("passage").alias("size")
    )
    bit_positions = passages_with_size.mapInArrow(
        emit_bit_positions, "cell long, bits long"
    )
    nonzero_cells = (
        bit_positions.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    lengths = passages.select(
        least(size(split("passage", " ")), lit(ngram_size))
    ).distinct()
    return NgramBloomFilter(cells, frozenset(length for (length,) in lengths.collect()))
