"""Apply revisions from later scrapes to the stored powers and their derived keyword counts.

Both stores retain the latest revision of each revised power, including withdrawals as tombstones.
Stale or duplicate revisions have no effect, so updates are idempotent and independent of
ordering and batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfold.domain.powers import COUNT_KEYS, count_power_keywords, latest_revisions
from tallyfold.operators.counting import align_counts
from tallyfold.operators.execution import repartition_if_small
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.sources.tables import SCHEMAS
from tallyfold.storage.folders import materialize, write_table
from tallyfold.storage.versions import VersionStore

POWER_COLUMNS = ("power_id", "classname", "power_name", "level_raw", "description_raw")


def _read_latest_revisions(spark: SparkSession, version_path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["power_revisions"]).parquet(
        f"{version_path}/revised"
    )


def _drop_withdrawn(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.filter(~col("withdrawn"))


def _select_power_ids(powers_df: DataFrame) -> DataFrame:
    return broadcast_if_small(powers_df.select("power_id"))


def read_merged_powers(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the current powers from a store. ``revision_id`` is null for unrevised powers."""
    version_path = VersionStore(spark, store_path).current()
    original_df = spark.read.schema(SCHEMAS["powers"]).parquet(
        f"{version_path}/original"
    )
    revised_df = _drop_withdrawn(_read_latest_revisions(spark, version_path)).select(
        *POWER_COLUMNS, "revision_id"
    )
    return revised_df.unionByName(original_df, allowMissingColumns=True)


def upsert_revisions(
    powers_df: DataFrame, revisions_df: DataFrame, store_path: str
) -> DataFrame:
    """Apply upserts and deletes in a new store version, and return the resulting powers.

    ``powers_df`` seeds an empty store. Only revised powers are ranked; the rest are carried
    over with an anti join on ``power_id``.
    """
    spark = powers_df.sparkSession
    store = VersionStore(spark, store_path)
    if latest_path := store.latest():
        powers_df = spark.read.schema(SCHEMAS["powers"]).parquet(
            f"{latest_path}/original"
        )
        revisions_df = revisions_df.unionByName(
            _read_latest_revisions(spark, latest_path)
        )
    with store.commit() as version_path:
        latest_df = write_table(
            latest_revisions(revisions_df), f"{version_path}/revised"
        )
        write_table(
            powers_df.join(_select_power_ids(latest_df), "power_id", "left_anti"),
            f"{version_path}/original",
        )
    return read_merged_powers(spark, store_path)


def read_stored_counts(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the current keyword counts from a store."""
    return spark.read.parquet(f"{VersionStore(spark, store_path).current()}/counts")


def _compute_count_deltas(
    powers_df: DataFrame, applied_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Compute signed count deltas for the latest revisions that have not been applied yet."""
    pending_df = materialize(
        latest_df.join(applied_df, "revision_id", "left_anti"), "fresh-revisions"
    )
    pending_ids_df = _select_power_ids(pending_df)
    original_df = powers_df.join(pending_ids_df, "power_id", "left_semi").join(
        applied_df, "power_id", "left_anti"
    )
    superseded_df = _drop_withdrawn(applied_df).join(
        pending_ids_df, "power_id", "left_semi"
    )

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*POWER_COLUMNS, lit(sign).alias("sign"))

    changes_df = (
        with_sign(_drop_withdrawn(pending_df), 1)
        .union(with_sign(original_df, -1))
        .union(with_sign(superseded_df, -1))
    )
    counts_df = count_power_keywords(changes_df, ["sign"])
    return counts_df.withColumn("occurrences", col("occurrences") * col("sign"))


def refresh_counts(
    powers_df: DataFrame, revisions_df: DataFrame, store_path: str
) -> DataFrame:
    """Update stored keyword counts and return changed rows with ``old_count`` and ``new_count``.

    An empty store is seeded with counts from ``powers_df``, which must be the same table on every
    run. After that, keywords are extracted only from the old and new versions of revised powers.
    """
    spark = powers_df.sparkSession
    store = VersionStore(spark, store_path)
    if store.latest() is None:
        with store.commit() as version_path:
            write_table(
                count_power_keywords(repartition_if_small(powers_df)),
                f"{version_path}/counts",
            )
            write_table(revisions_df.limit(0), f"{version_path}/revised")
    stored_df = read_stored_counts(spark, store_path)
    applied_df = _read_latest_revisions(spark, store.current())

    with store.commit() as version_path:
        latest_df = write_table(
            latest_revisions(revisions_df.unionByName(applied_df)),
            f"{version_path}/revised",
        )
        aligned_df = align_counts(
            COUNT_KEYS,
            old_count=stored_df,
            change=_compute_count_deltas(powers_df, applied_df, latest_df),
        )
        new_count = (col("old_count") + col("change")).alias("new_count")
        counts_df = materialize(
            aligned_df.select(*COUNT_KEYS, "old_count", new_count), "refreshed-counts"
        )
        updated_df = counts_df.select(
            *COUNT_KEYS, col("new_count").alias("occurrences")
        )
        write_table(
            updated_df.filter(col("occurrences") != 0), f"{version_path}/counts"
        )
    return counts_df.filter(col("old_count") != col("new_count"))
