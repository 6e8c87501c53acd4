"""Utilities for Python tasks: model broadcasting, size-limited text batches and bounded caches."""

import pickle
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from tallyfold.llm.columns import text_or_empty

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Unpickles as the wrapped object, whose class does not need to be importable."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class BoundedCache(dict):
    """Memoizes a string-to-bytes function, clearing all entries once they exceed ``max_bytes``."""

    ENTRY_BYTES = 150

    def __init__(self, compute: Callable[[str], bytes], max_bytes: int):
        super().__init__()
        self.compute = compute
        self.max_bytes = max_bytes
        self.held = 0

    def __missing__(self, key: str) -> bytes:
        if self.held > self.max_bytes:
            self.clear()
            self.held = 0
        value = self[key] = self.compute(key)
        self.held += self.ENTRY_BYTES + len(key) + len(value)
        return value


def slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split an array into slices whose total size exceeds ``limit`` by at most one value's size."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Several copies of each batch are held off-heap, and Spark's default limit is 64 MiB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Executors keep idle Python workers alive, and each would otherwise stay at its peak memory usage.
    The system pool is backed by the C heap, which also holds NumPy arrays.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
    finish: Callable[[], None] = lambda: None,
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-limited slices of a text column.

    ``func`` receives whole texts and must return one result per text. Nulls become empty strings,
    and invalid UTF-8 bytes are replaced with U+FFFD. After its last slice, each task calls
    ``finish`` and releases unused memory.

    Also applies ``limit_arrow_batch_size`` to the active session.
    """
    limit_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            slice_by_size(batch, pc.binary_length(batch), slice_bytes)
            for batch in batches
        )
        yield from map(func, chain.from_iterable(slices))
        finish()
        release_memory()

    return arrow_udf(apply, from_arrow_type(return_type))(
        make_valid_utf8(text_or_empty(text))
    )
