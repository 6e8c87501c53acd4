"""Queries that load, inspect and export passenger CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from tallyfold.domain.passengers import CSV_HEADER
from tallyfold.jobs.passenger_files import (
    export_passengers,
    ingest_lines,
    type_passenger_lines,
    write_passenger_csv,
)
from tallyfold.operators.csv_lines import infer_file_schemas
from tallyfold.operators.execution import repartition_if_small
from tallyfold.operators.profiling import profile_nulls
from tallyfold.sources.csv_files import read_csv_inferred
from tallyfold.sources.tables import read_table
from tallyfold.storage.folders import make_scratch_folder


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "passenger_csv"))


def ingest_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines that match the passenger schema and quarantine the rest."""
    scratch_dir = make_scratch_folder(spark, "ingest")
    lines = _read_csv_lines(spark, data_dir)
    return ingest_lines(
        lines, f"{scratch_dir}/passengers", f"{scratch_dir}/quarantine"
    ).accepted


def passenger_csv_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid line count and first invalid line number per file and rejection reason."""
    return (
        type_passenger_lines(_read_csv_lines(spark, data_dir))
        .filter(isnotnull("reason"))
        .groupBy("file_name", "reason")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types to detect schema drift."""
    return infer_file_schemas(_read_csv_lines(spark, data_dir), len(CSV_HEADER))


def training_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each passenger column's inferred type and missing values after a CSV round trip."""
    path = f"{make_scratch_folder(spark, 'profile')}/passengers"
    write_passenger_csv(read_table(spark, data_dir, "passengers"), path)
    return profile_nulls(read_csv_inferred(spark, path, multi_line=True))


def export_passengers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the passengers as CSV files with a header and read them back."""
    passengers = read_table(spark, data_dir, "passengers")
    return export_passengers(
        passengers, f"{make_scratch_folder(spark, 'export')}/passengers"
    )
