"""Streaming queries over keyword dumps and power revisions. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tallyfold.domain.powers import (
    RANGE_KEYWORDS,
    latest_revisions,
    parse_level,
    with_keywords,
)
from tallyfold.functions.dates import utc_date
from tallyfold.functions.keyed_lines import line_keywords
from tallyfold.operators.counting import count_keyed_lines, sum_counts
from tallyfold.operators.reshaping import with_group_percentage
from tallyfold.sources.tables import SCHEMAS
from tallyfold.streaming.inbox import Inbox
from tallyfold.streaming.sinks import MergingSink, SnapshotSink


def _count_sink(spark: SparkSession, output: str) -> MergingSink:
    schema = "class_level string, keyword string, occurrences bigint"
    return MergingSink(
        spark,
        f"{output}/table",
        schema,
        lambda df: sum_counts(df, ["class_level", "keyword"]),
    )


def start_keyword_counts(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Incrementally update the keyword count table from incoming keyword line files."""
    sink = _count_sink(spark, output)
    lines = inbox.read(spark, "text", "line_text string")
    writer = lines.writeStream.foreachBatch(
        lambda batch_df, batch_id: sink.write_batch(
            count_keyed_lines(batch_df), batch_id
        )
    )
    return inbox.start(spark, writer, output)


def read_keyword_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the occurrences per key and keyword written by ``start_keyword_counts``."""
    return _count_sink(spark, output).read()


def _latest_keyword_sink(spark: SparkSession, output: str) -> MergingSink:
    schema = (
        "power_id bigint, revision_id bigint, scraped_at timestamp, withdrawn boolean, "
        "classname string, level int, keywords string"
    )
    return MergingSink(spark, f"{output}/table", schema, latest_revisions)


def start_latest_keywords(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Upsert each power's keywords from incoming Parquet files of revisions.

    Withdrawals and revisions without a valid level are stored as tombstones, so they still
    supersede older revisions that arrive out of order.
    """
    sink = _latest_keyword_sink(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_revisions = with_keywords(latest_revisions(batch_df)).withColumn(
            "level", parse_level()
        )
        sink.write_batch(
            parsed_revisions.drop("power_name", "level_raw", "description_raw"),
            batch_id,
        )

    revisions = inbox.read(spark, "parquet", SCHEMAS["power_revisions"])
    return inbox.start(spark, revisions.writeStream.foreachBatch(process_batch), output)


def read_latest_keywords(spark: SparkSession, output: str) -> DataFrame:
    """Read the powers whose latest stored revision is not withdrawn and has a valid level."""
    latest = _latest_keyword_sink(spark, output).read()
    return latest.filter(~col("withdrawn") & isnotnull("level")).drop(
        "scraped_at", "withdrawn"
    )


def _range_mix_sink(spark: SparkSession, output: str) -> SnapshotSink:
    schema = "dump_day date, keyword string, occurrences bigint, pct double"
    return SnapshotSink(spark, f"{output}/table", schema)


def start_daily_range_mix(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Aggregate range keywords by dump date from incoming Parquet files of timestamped lines.

    State is only five counts per day, so no watermark is needed and late data is never dropped.
    """
    sink = _range_mix_sink(spark, output)
    counts = (
        inbox.read(spark, "parquet", "dumped_at timestamp, line_text string")
        .select(
            utc_date(col("dumped_at")).alias("dump_day"),
            explode(line_keywords(col("line_text"))).alias("keyword"),
        )
        .filter(col("keyword").isin(*RANGE_KEYWORDS))
        .groupBy("dump_day", "keyword")
        .agg(count("*").alias("occurrences"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write_batch(
            with_group_percentage(batch_df, ["dump_day"], col("occurrences")), batch_id
        )

    return inbox.start(
        spark,
        counts.writeStream.outputMode("complete").foreachBatch(process_batch),
        output,
    )


def read_daily_range_mix(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily occurrences and percentages written by ``start_daily_range_mix``."""
    return _range_mix_sink(spark, output).read()
