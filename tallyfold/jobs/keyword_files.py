"""File-based keyword analysis pipeline with three stages: dump lines, count and report.

Each stage overwrites its own output and reads only from the previous stage, so an interrupted
job can safely be rerun.
"""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from tallyfold.domain.powers import build_dump_key, build_keyed_lines
from tallyfold.domain.reports import (
    ReportSettings,
    build_all_reports,
    with_class_and_level,
)
from tallyfold.operators.counting import count_keyed_lines
from tallyfold.sources.count_files import (
    COMBINED_LINE_PATTERN,
    STRICT_LINE_PATTERN,
    is_count_line,
    parse_count_lines,
    read_count_files,
    write_count_files,
)
from tallyfold.sources.lines import read_lines, write_lines
from tallyfold.sources.writing import set_aside
from tallyfold.storage.folders import materialize, write_table

log = logging.getLogger(__name__)


class DumpStats(NamedTuple):
    """Counts of powers read, skipped and kept during a dump."""

    read: int
    skipped: int
    kept: int


class DumpResult(NamedTuple):
    """The dumped rows (``power_id`` and ``line_text``) and the dump statistics."""

    lines: DataFrame
    tally: DumpStats


class AnalysisResult(NamedTuple):
    """The saved reports and the statistics of the underlying dump."""

    reports: DataFrame
    tally: DumpStats


def _write_dump(
    lines_df: DataFrame, lines_path: str, num_files: int | None = None
) -> None:
    try:
        write_lines(lines_df, lines_path, num_files)
    except (Py4JJavaError, PySparkException) as error:
        raise OSError(f"could not write the keyword lines to {lines_path}") from error


def _compute_dump_stats(powers_df: DataFrame, null_if_skipped: Column) -> DumpStats:
    read_count, kept_count = powers_df.agg(count("*"), count(null_if_skipped)).first()
    log.info(
        "powers: %d read, %d skipped, %d kept",
        read_count,
        read_count - kept_count,
        kept_count,
    )
    return DumpStats(read_count, read_count - kept_count, kept_count)


def dump_lines(
    powers_df: DataFrame, lines_path: str, num_files: int | None = None
) -> DumpResult:
    """Write one keyword line per power, skipping powers without a class or a valid level."""
    extracted_df = materialize(build_keyed_lines(powers_df), "keyword-lines")
    lines_df = extracted_df.filter(isnotnull("line_text"))
    _write_dump(lines_df, lines_path, num_files)
    return DumpResult(lines_df, _compute_dump_stats(extracted_df, col("line_text")))


def count_line_files(
    spark: SparkSession, lines_path: str, counts_path: str, num_files: int | None = None
) -> DataFrame:
    """Aggregate keyword line files into count files, then read back and return the counts."""
    write_count_files(
        count_keyed_lines(read_lines(spark, lines_path)), counts_path, num_files
    )
    return read_count_files(spark, counts_path, grammar=STRICT_LINE_PATTERN)


def load_counts(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse numbered count lines and decode their keys, quarantining malformed lines."""
    set_aside(lines_df, is_count_line(col("line_text")), quarantine_path)
    return with_class_and_level(parse_count_lines(lines_df)).select(
        "file_name",
        "line_no",
        "class_level",
        "classname",
        "level",
        "keyword",
        "occurrences",
    )


def report_count_files(
    counts_path: str,
    class_sources_df: DataFrame,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Build the three reports from count files written by this library or an external tool."""
    spark = class_sources_df.sparkSession
    counts_df = read_count_files(
        spark, counts_path, settings.keywords, COMBINED_LINE_PATTERN
    )
    return build_all_reports(counts_df, class_sources_df, settings)


def analyse_keywords(
    powers_df: DataFrame,
    class_sources_df: DataFrame,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
) -> AnalysisResult:
    """Run all three stages, writing ``lines``, ``counts`` and ``reports`` under ``output_dir``."""
    lines_path = f"{output_dir}/lines"
    counts_path = f"{output_dir}/counts"
    _write_dump(
        build_keyed_lines(powers_df.filter(build_dump_key().isNotNull())), lines_path
    )
    stats = _compute_dump_stats(powers_df, build_dump_key())
    count_line_files(powers_df.sparkSession, lines_path, counts_path)
    reports_df = report_count_files(counts_path, class_sources_df, settings)
    return AnalysisResult(write_table(reports_df, f"{output_dir}/reports"), stats)
