"""Shared file sink helpers for controlling the output file count and quarantining rows."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyfold.storage.folders import write_table

log = logging.getLogger(__name__)


def repartition_output(df: DataFrame, num_files: int | None) -> DataFrame:
    """Repartition so a sink writes ``num_files`` files, or keep the partitioning if it is None.

    The shuffle is deliberate: ``coalesce`` would also reduce upstream parallelism to that many
    tasks.
    """
    return df if num_files is None else df.repartition(num_files)


def set_aside(df: DataFrame, is_valid: Column, path: str) -> tuple[DataFrame, int]:
    """Quarantine rows where ``is_valid`` is false or null; return valid rows and rejected count."""
    rejected_count = write_table(
        df.filter(~coalesce(is_valid, lit(False))), path
    ).count()
    log.info("set %d rows aside in %s", rejected_count, path)
    return df.filter(is_valid), rejected_count
