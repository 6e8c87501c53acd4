"""Idempotent table sinks for ``foreachBatch``.

On restart, Spark replays the last micro-batch with the same batch ID. Both sinks handle replays
without duplicating rows, and readers only see fully committed batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfold.storage.folders import write_table
from tallyfold.storage.versions import VersionStore

BATCHES_PER_SNAPSHOT = 20


class SnapshotSink:
    """A sink for a small table that is fully replaced by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._versions = VersionStore(spark, path)

    def write_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Commit the batch as the table's new snapshot."""
        with self._versions.commit() as folder:
            write_table(batch_df, folder)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        folder = self._versions.latest()
        return self._spark.read.schema(self._schema).parquet(*filter(None, [folder]))


class MergingSink:
    """A merge-on-read sink where each micro-batch appends only its own rows.

    ``merge`` reduces rows to one per key and must give the same result whether applied at once
    or incrementally, as with a sum or latest-record selection. Reads merge the latest snapshot
    with all subsequent batches. Write cost scales with the batch size rather than the table size,
    and the table needs no state store. A snapshot is written every ``batches_per_snapshot``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._batches_per_snapshot = batches_per_snapshot
        self._batches = VersionStore(
            spark, f"{path}/batches", spare=batches_per_snapshot
        )
        self._snapshots = VersionStore(spark, f"{path}/snapshots")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed, and write a snapshot if one is due."""
        if self._batches.is_committed(batch_id):
            # Force evaluation: a stateful query only commits state for batches that are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with self._batches.commit(batch_id) as folder:
                write_table(batch_df, folder)
        if batch_id - self._snapshots.latest_number() >= self._batches_per_snapshot:
            with self._snapshots.commit(batch_id) as folder:
                write_table(self.read(), folder)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        snapshot_batch_id = self._snapshots.latest_number()
        snapshot_paths = (
            [self._snapshots.folder(snapshot_batch_id)]
            if snapshot_batch_id >= 0
            else []
        )
        batch_paths = map(
            self._batches.folder,
            range(snapshot_batch_id + 1, self._batches.latest_number() + 1),
        )
        return self._merge(
            self._spark.read.schema(self._schema).parquet(*snapshot_paths, *batch_paths)
        )
