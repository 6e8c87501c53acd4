"""Queries that run the file-based keyword jobs in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.jobs.catalogue import import_catalogue, read_catalogue, write_catalogue
from tallyfold.jobs.count_merge import merge_dumps
from tallyfold.jobs.keyword_files import analyse_keywords, count_line_files, dump_lines
from tallyfold.operators.execution import repartition_if_small
from tallyfold.sources.count_files import parse_count_lines
from tallyfold.sources.lines import write_lines
from tallyfold.sources.sqlite import write_sqlite
from tallyfold.sources.tables import read_table
from tallyfold.storage.folders import make_scratch_folder


def dump_keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the powers to SQLite files, then export one keyword line per power."""
    scratch_dir = make_scratch_folder(spark, "dump")
    write_catalogue(
        repartition_if_small(read_table(spark, data_dir, "powers")),
        f"{scratch_dir}/catalogue",
    )
    return dump_lines(
        read_catalogue(spark, f"{scratch_dir}/catalogue"), f"{scratch_dir}/lines"
    ).lines


def import_catalogue_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the powers to SQLite files, import them, and profile the imported columns."""
    scratch_dir = make_scratch_folder(spark, "import")
    powers = repartition_if_small(read_table(spark, data_dir, "powers"))
    write_sqlite(powers, f"{scratch_dir}/catalogue", "powers", required=["power_id"])
    return import_catalogue(spark, f"{scratch_dir}/catalogue", f"{scratch_dir}/powers")


def count_keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords and powers per key in keyword line files and write the count files."""
    scratch_dir = make_scratch_folder(spark, "count")
    write_lines(read_table(spark, data_dir, "keyword_lines"), f"{scratch_dir}/lines")
    return count_line_files(spark, f"{scratch_dir}/lines", f"{scratch_dir}/counts")


def keyword_reports_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from HTML through line and count files to the three reports."""
    powers = repartition_if_small(read_table(spark, data_dir, "powers"))
    class_sources = read_table(spark, data_dir, "class_sources")
    return analyse_keywords(
        powers, class_sources, make_scratch_folder(spark, "analysis")
    ).reports


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counts from new keyword lines into the counts from previous runs."""
    existing_counts = parse_count_lines(read_table(spark, data_dir, "count_lines"))
    lines = read_table(spark, data_dir, "keyword_lines")
    return merge_dumps(
        lines, make_scratch_folder(spark, "merged-counts"), existing_counts
    )
