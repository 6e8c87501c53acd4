"""A streaming file source and helpers for running queries against it."""

import math
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfold.session import changed_settings, is_local
from tallyfold.sources.lines import write_lines
from tallyfold.storage.folders import list_names

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# RocksDB keeps state on executor disks instead of the heap; checkpoints upload only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    if is_local(spark):
        # State partitions are never coalesced, and local mode gains nothing beyond one per core.
        cores = spark.sparkContext.defaultParallelism
        settings[SHUFFLE_PARTITIONS_SETTING] = str(
            min(int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), cores)
        )
    return settings


@dataclass(frozen=True)
class Inbox:
    """A source that reads each file in ``path`` once, at most ``files_per_batch`` per micro-batch.

    Files must be added atomically. The query polls for new files every ``poll_interval``, such as
    ``"1 minute"``. If no interval is set, it processes the available files and stops.
    """

    path: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, file_format: str, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        reader = spark.readStream.format(file_format).schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).load(self.path)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output: str
    ) -> StreamingQuery:
        """Start a streaming query, or resume it from the checkpoint under ``output``."""
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        with _STREAM_START_LOCK, changed_settings(spark, _get_stream_settings(spark)):
            return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def replay_as_stream(
    df: DataFrame, file_format: str, path: str, num_batches: int = 3
) -> Inbox:
    """Write a DataFrame unchanged and return a source that replays it in about ``num_batches``.

    Use this to backfill a stream from historical data.
    """
    if list_names(df.sparkSession, path):
        raise FileExistsError(f"{path} is not empty")
    rows_per_file = max(math.ceil(df.count() / num_batches), 1)
    if file_format == "text":
        write_lines(df, path, lines_per_file=rows_per_file)
    else:
        df.write.format(file_format).option("maxRecordsPerFile", rows_per_file).save(
            path
        )
    return Inbox(path, math.ceil(len(list_names(df.sparkSession, path)) / num_batches))
