"""Compute shingle sets and b-bit MinHash sketches (Li and König, 2010) for batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyfold.llm.shingles import mix, shingle_sets

SHINGLES_PER_STEP = 256
# A true match is missed only if its estimate is this many standard deviations below the threshold.
ESTIMATE_MARGIN = 5.0

SKETCH_TYPE = pa.struct(
    [
        ("fingerprint", pa.binary()),
        ("n_shingles", pa.int64()),
        ("signature", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH sketching for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``min_percent``. With the defaults, the probability of sharing no band is 3e-6 for a
    pair at the threshold and 1e-9 for a pair at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 54
    band_rows: int = 7
    bits: int = 2
    seed: int = 11

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a sketch."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Short text is one shingle."""
        return shingle_sets(texts, self.shingle_words)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's 128-bit fingerprint, size, packed signature and LSH buckets."""
        sets = self.shingle_sets(texts)
        salts = mix(
            np.arange(self.hashes, dtype=np.uint64) + np.uint64((self.seed << 32) + 1)
        )
        multipliers = salts.astype(np.uint32) | 1
        minima = np.full((len(sets), self.hashes), 0xFFFFFFFF, np.uint32)
        for row_minima, shingles in zip(minima, sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), SHINGLES_PER_STEP):
                permuted = odd_hashes[start : start + SHINGLES_PER_STEP] * multipliers
                np.minimum(row_minima, permuted.min(axis=0), out=row_minima)
        # Rehash; otherwise the low bits of unequal minima would agree in all permutations or none.
        minima = mix(minima + salts)
        planes = np.stack(
            [minima.astype(np.uint8) >> bit & 1 for bit in range(self.bits)], axis=1
        )
        signatures = np.packbits(
            np.pad(planes, [(0, 0), (0, 0), (0, -self.hashes % 64)]), axis=2
        )
        buckets = (
            minima.reshape(len(sets), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        rows = [
            (
                xxhash.xxh3_128_digest(shingles.tobytes()),
                len(shingles),
                signature.tobytes(),
                row_buckets,
            )
            for shingles, signature, row_buckets in zip(sets, signatures, buckets)
        ]
        return pa.array(rows, SKETCH_TYPE)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by row, bit plane and word."""
        packed = b"".join(signatures.to_pylist())
        return np.frombuffer(packed, np.uint64).reshape(
            -1, self.bits, math.ceil(self.hashes / 64)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, correcting for b-bit collisions."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=-2)).sum(
            axis=-1
        )
        return 1 - mismatches / self.hashes / (1 - 0.5**self.bits)

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair is verified."""
        no_collision_prob = 1 - 0.5**self.bits
        threshold = self.min_percent / 100
        mismatch_prob = no_collision_prob * (1 - threshold)
        stddev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.hashes)
            / no_collision_prob
        )
        return threshold - ESTIMATE_MARGIN * stddev

    def is_link(self, n_shared, left_size, right_size):
        """Return whether two sets with ``n_shared`` common shingles meet the Jaccard threshold."""
        return 100 * n_shared >= self.min_percent * (left_size + right_size - n_shared)
