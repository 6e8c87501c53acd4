"""Streaming queries that score incoming passengers and monitor classifier accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyfold.domain.passengers import LABEL, PASSENGER_ID, is_scorable, with_title
from tallyfold.domain.scores import MODEL, filter_labelled_scores
from tallyfold.functions.dates import utc_date
from tallyfold.learning.metrics import predicted_class
from tallyfold.learning.term_model import TermModel
from tallyfold.sources.tables import SCHEMAS
from tallyfold.streaming.inbox import Inbox
from tallyfold.streaming.repeats import deduplicate_stream
from tallyfold.streaming.sinks import MergingSink

OUTCOME_SCHEMA = (
    "passenger_id bigint, probability double, survived int, "
    f"passenger struct<{SCHEMAS['new_passengers']}>, outcome string"
)
SCORED, SET_ASIDE = "scored", "set_aside"


def start_predictions(
    spark: SparkSession, inbox: Inbox, output: str, model: TermModel
) -> StreamingQuery:
    """Score passengers from incoming Parquet files and quarantine unscorable records.

    Both outcomes are partitions of one file sink, whose log commits them together exactly once.
    """
    passengers = inbox.read(spark, "parquet", SCHEMAS["new_passengers"])
    scorable = is_scorable()
    outcomes = (
        model.snapshot()
        .score(with_title(passengers), LABEL)
        .select(
            PASSENGER_ID,
            *(when(scorable, col(name)).alias(name) for name in ("probability", LABEL)),
            when(~scorable, struct(*passengers.columns)).alias("passenger"),
            when(scorable, SCORED).otherwise(SET_ASIDE).alias("outcome"),
        )
    )
    writer = outcomes.writeStream.format("parquet").partitionBy("outcome")
    return inbox.start(spark, writer.option("path", f"{output}/outcomes"), output)


def _read_outcomes(spark: SparkSession, output: str, outcome: str) -> DataFrame:
    outcomes = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{output}/outcomes")
    return outcomes.filter(col("outcome") == outcome)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by ``start_predictions``."""
    return _read_outcomes(spark, output, SCORED).select(
        PASSENGER_ID, "probability", LABEL
    )


def read_unscorable(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw passenger records quarantined by ``start_predictions``."""
    return _read_outcomes(spark, output, SET_ASIDE).select("passenger.*")


def _aggregate_daily_accuracy(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy(MODEL, "score_day")
        .agg(
            *(F.sum(name).alias(name) for name in ("passenger_count", "correct_count"))
        )
        .withColumn("accuracy", col("correct_count") / col("passenger_count"))
    )


def _accuracy_sink(spark: SparkSession, output: str) -> MergingSink:
    schema = (
        f"{MODEL} string, score_day date, passenger_count bigint, correct_count bigint"
    )
    return MergingSink(
        spark,
        f"{output}/table",
        schema,
        _aggregate_daily_accuracy,
        batches_per_snapshot=1,
    )


def start_daily_accuracy(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Track each model's accuracy by scoring date from incoming Parquet files of scores.

    Duplicates can arrive arbitrarily late, so the state retains one key per model and passenger.
    """
    sink = _accuracy_sink(spark, output)
    outcomes = filter_labelled_scores(
        inbox.read(spark, "parquet", SCHEMAS["holdout_scores"])
    ).select(
        MODEL,
        PASSENGER_ID,
        utc_date(col("scored_at")).alias("score_day"),
        (predicted_class() == col("label")).cast("int").alias("correct_count"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write_batch(
            _aggregate_daily_accuracy(batch_df.withColumn("passenger_count", lit(1))),
            batch_id,
        )

    writer = (
        deduplicate_stream(outcomes)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return inbox.start(spark, writer, output)


def read_daily_accuracy(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily counts and accuracies written by ``start_daily_accuracy``."""
    return _accuracy_sink(spark, output).read()
