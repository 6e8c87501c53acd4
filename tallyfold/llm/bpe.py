"""Batched byte-level BPE encoding and decoding.

Each task deduplicates the words of its texts, and ``merge_replay`` applies the merges to them
together in rank order. Encoded words are cached until the task ends. The texts themselves are
never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyfold.llm.columns import with_pushdown_barrier
from tallyfold.llm.merge_replay import MergeTable, replay_merges
from tallyfold.llm.splitting import Splitter
from tallyfold.llm.tasks import (
    SLICE_BYTES,
    BoundedCache,
    map_texts,
    broadcast_model,
    slice_by_size,
)
from tallyfold.llm.vocabularies import SPLIT_PATTERN, read_ranks
from tallyfold.llm.words import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    sizes_to_offsets,
)

LEXICON_BYTES = 48 << 20
# Merge replay takes one step per rank regardless of word count, so large batches amortise the cost.
REPLAY_BYTES = 3 << 20

ENCODING = pa.struct(
    [("ids", pa.list_(pa.int32())), ("packed", pa.binary()), ("decoded", pa.binary())]
)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of token ids as little-endian unsigned 32-bit integers."""
    return from_bytes_and_offsets(ids.astype("<u4").tobytes(), 4 * offsets)


class BpeCodec:
    """Encodes and decodes batches of texts using one table of BPE merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.splitter = Splitter(pattern)
        self.merges = MergeTable(ranks)
        self.forget()

    def forget(self) -> None:
        """Reset the cache of encoded words."""
        self.lexicon: dict[bytes, bytes] = {}
        self.lexicon_bytes = 0

    def _learn(self, words: Sequence[bytes]) -> None:
        """Encode and cache distinct words. A word that is already a single token needs no merges."""
        if self.lexicon_bytes > LEXICON_BYTES:
            self.forget()
        uncached = list(filterfalse(self.lexicon.__contains__, words))
        for word in filter(self.ranks.__contains__, uncached):
            self.lexicon[word] = self.ranks[word].to_bytes(4, "little")
        multi_token_words = list(filterfalse(self.ranks.__contains__, uncached))
        ids, offsets = replay_merges(
            pa.array(multi_token_words, pa.binary()), self.merges
        )
        self.lexicon.update(
            zip(
                multi_token_words,
                _pack_token_ids(ids, offsets).to_numpy(zero_copy_only=False),
            )
        )
        self.lexicon_bytes += (
            BoundedCache.ENTRY_BYTES * len(uncached)
            + sum(map(len, uncached))
            + 4 * len(ids)
        )

    def encode(self, texts: pa.Array | Sequence[str]) -> pa.Array:
        """Return the token ids of each text."""
        words, bounds = self.splitter.split(pa.array(texts, pa.large_string()))
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct_words)
        packed = pa.array(
            list(map(self.lexicon.__getitem__, distinct_words)), pa.large_binary()
        )
        data, offsets = to_bytes_and_offsets(packed.take(words.indices))
        ids = np.frombuffer(data, "<i4")
        return pa.ListArray.from_arrays((offsets[bounds] // 4).astype(np.int32), ids)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        data, offsets = to_bytes_and_offsets(tokens)
        bounds = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown_positions = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_decodable = pc.and_(
            ids.is_valid(), np.diff(np.searchsorted(unknown_positions, bounds)) == 0
        )
        return pc.if_else(
            is_decodable, from_bytes_and_offsets(data, offsets[bounds]), None
        )


def with_token_ids(
    df: DataFrame,
    ranks_path: str,
    *,
    text: str = "text",
    out: str = "encoding",
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and add the struct column ``out`` with ``ids``, ``packed`` and ``decoded``.

    Each match of ``pattern`` is encoded independently. ``packed`` holds the ids as little-endian
    unsigned 32-bit integers, the format of training shards. If ``decode`` is set, the same pass
    decodes the ids back to bytes; otherwise ``decoded`` is null.

    Special tokens are treated as ordinary text. Null text is treated as empty and has no ids.
    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    codec = broadcast_model(df.sparkSession, BpeCodec(read_ranks(ranks_path), pattern))

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        packed = _pack_token_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
        decoded = codec.value.decode(ids) if decode else pa.nulls(len(ids), pa.binary())
        return pa.StructArray.from_arrays([ids, packed, decoded], fields=list(ENCODING))

    encoding = map_texts(
        col(text), encode, ENCODING, REPLAY_BYTES, lambda: codec.value.forget()
    )
    return with_pushdown_barrier(df, out, encoding)


def with_decoded_bytes(
    df: DataFrame, ranks_path: str, *, ids: str = "ids", out: str = "decoded"
) -> DataFrame:
    """Decode a column of token ids into the binary column ``out``, which may hold partial characters.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, gives null.
    """
    codec = broadcast_model(df.sparkSession, BpeCodec(read_ranks(ranks_path)))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                codec.value.decode,
                slice_by_size(batch, batch.value_lengths(), SLICE_BYTES),
            )

    return with_pushdown_barrier(df, out, arrow_udf(decode, "binary")(ids))
