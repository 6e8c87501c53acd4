"""Incrementally merge keyword dumps into stored counts, processing each file exactly once.

Each store version holds the consolidated count files and the names of all merged dump files.
Both are committed atomically, so a rerun or an interrupted run cannot double-count a file.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, regexp_replace, xxhash64

from tallyfold.operators.counting import align_counts, count_keyed_lines
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.sources.count_files import write_count_files
from tallyfold.sources.lines import read_lines
from tallyfold.sources.tables import create_summary_df
from tallyfold.storage.folders import materialize, write_table
from tallyfold.storage.versions import VersionStore

KEYS = ("class_level", "keyword")
FILES_PER_VERSION = 50_000


def _read_merged_file_names(store: VersionStore) -> DataFrame:
    if latest_path := store.latest():
        return store.spark.read.parquet(f"{latest_path}/merged_files")
    return create_summary_df(store.spark, [], "file_name string")


def merge_dumps(
    lines_df: DataFrame, store_path: str, initial_counts_df: DataFrame | None = None
) -> DataFrame:
    """Merge the keyword counts of unprocessed dump files into a new store version.

    ``lines_df`` must have ``file_name`` and ``line_text``. ``initial_counts_df`` seeds an empty
    store. Returns ``stored_count``, ``added_count`` and their sum per key and keyword.
    """
    spark = lines_df.sparkSession
    store = VersionStore(spark, store_path)
    processed_files_df = _read_merged_file_names(store)
    added_df = count_keyed_lines(
        lines_df.join(broadcast_if_small(processed_files_df), "file_name", "left_anti")
    )
    if latest_path := store.latest():
        stored_df = spark.read.parquet(f"{latest_path}/table")
    else:
        stored_df = (
            added_df.limit(0) if initial_counts_df is None else initial_counts_df
        )

    aligned_df = align_counts(KEYS, stored_count=stored_df, added_count=added_df)
    occurrences = col("stored_count") + col("added_count")
    all_files_df = lines_df.select("file_name").union(processed_files_df).distinct()
    with store.commit() as version_path:
        merged_df = write_table(
            aligned_df.withColumn("occurrences", occurrences), f"{version_path}/table"
        )
        write_count_files(merged_df, f"{version_path}/count_files")
        write_table(all_files_df, f"{version_path}/merged_files")
    return merged_df


def merge_dump_folder(
    spark: SparkSession,
    dumps_path: str,
    store_path: str,
    initial_counts_df: DataFrame | None = None,
    files_per_version: int = FILES_PER_VERSION,
) -> DataFrame:
    """Run ``merge_dumps`` on a directory of dumps, reading only unprocessed files.

    A large backlog is merged in batches, one version per batch. Returns the last batch's result.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(dumps_path)
        .select("_metadata.file_name", "path")
    )
    new_files_df = files_df.join(
        _read_merged_file_names(VersionStore(spark, store_path)),
        "file_name",
        "left_anti",
    )
    # Spark readers treat paths as glob patterns, so escape the metacharacters.
    escaped_path = regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("path")
    backlog_df = materialize(new_files_df.select(escaped_path), "new-dumps")
    num_batches = max(math.ceil(backlog_df.count() / files_per_version), 1)
    for batch_index in range(num_batches):
        batch_df = backlog_df.filter(
            pmod(xxhash64("path"), lit(num_batches)) == batch_index
        )
        lines_df = read_lines(spark, [row.path for row in batch_df.collect()])
        merged_df = merge_dumps(
            lines_df.select("_metadata.file_name", "*"), store_path, initial_counts_df
        )
    return merged_df
