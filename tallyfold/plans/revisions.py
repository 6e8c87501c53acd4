"""Queries that apply scraped revisions to tables stored in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.jobs.revisions import refresh_counts, upsert_revisions
from tallyfold.sources.tables import read_table
from tallyfold.storage.folders import make_scratch_folder


def upsert_power_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored powers after applying each latest revision as an insert, update or delete."""
    powers = read_table(spark, data_dir, "powers")
    revisions = read_table(spark, data_dir, "power_revisions")
    return upsert_revisions(
        powers, revisions, make_scratch_folder(spark, "merged-powers")
    )


def refresh_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the stored keyword counts changed by the revisions."""
    powers = read_table(spark, data_dir, "powers")
    revisions = read_table(spark, data_dir, "power_revisions")
    return refresh_counts(
        powers, revisions, make_scratch_folder(spark, "stored-counts")
    )
