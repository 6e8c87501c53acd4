"""Queries that replay a table through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.domain.passengers import SURVIVAL_FEATURES
from tallyfold.learning.term_model import TermModel
from tallyfold.sources.tables import read_table, table_path
from tallyfold.storage.folders import make_scratch_folder
from tallyfold.streaming import keywords, survival
from tallyfold.streaming.inbox import replay_as_stream


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count keywords per key as dump files arrive."""
    folder = make_scratch_folder(spark, "keyword-counts")
    lines = read_table(spark, data_dir, "keyword_lines").select("line_text")
    source = replay_as_stream(lines, "text", f"{folder}/inbox")
    keywords.start_keyword_counts(spark, source, folder).awaitTermination()
    return keywords.read_keyword_counts(spark, folder)


def stream_latest_power_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each rescraped power's latest keywords, handling late and duplicate revisions."""
    folder = make_scratch_folder(spark, "latest-keywords")
    source = replay_as_stream(
        read_table(spark, data_dir, "power_revisions"), "parquet", f"{folder}/inbox"
    )
    keywords.start_latest_keywords(spark, source, folder).awaitTermination()
    return keywords.read_latest_keywords(spark, folder)


def stream_daily_range_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range keyword distribution per dump date, counting late lines by event time."""
    folder = make_scratch_folder(spark, "daily-range-mix")
    lines = read_table(spark, data_dir, "keyword_lines").select(
        "dumped_at", "line_text"
    )
    source = replay_as_stream(lines, "parquet", f"{folder}/inbox")
    keywords.start_daily_range_mix(spark, source, folder).awaitTermination()
    return keywords.read_daily_range_mix(spark, folder)


def stream_predict_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival with the saved model as passenger files arrive."""
    folder = make_scratch_folder(spark, "predictions")
    model = TermModel.load(
        spark, table_path(data_dir, "saved_model"), SURVIVAL_FEATURES
    )
    source = replay_as_stream(
        read_table(spark, data_dir, "new_passengers"), "parquet", f"{folder}/inbox"
    )
    survival.start_predictions(spark, source, folder, model).awaitTermination()
    return survival.read_predictions(spark, folder)


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each classifier's daily accuracy, handling late and duplicate scores."""
    folder = make_scratch_folder(spark, "daily-accuracy")
    source = replay_as_stream(
        read_table(spark, data_dir, "holdout_scores"), "parquet", f"{folder}/inbox"
    )
    survival.start_daily_accuracy(spark, source, folder).awaitTermination()
    return survival.read_daily_accuracy(spark, folder)
