"""Test that streams match batch results for any arrival order and recover from failures."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.cli import main
from tallyfold.operators.counting import sum_counts
from tallyfold.plans import streams_sql
from tallyfold.sources.tables import read_table, table_path
from tallyfold.streaming import keywords, sinks, survival
from tallyfold.streaming.inbox import Inbox, replay_as_stream
from tests.made_up_tables import EDGE_CASE_TABLES
from tests.support import assert_rows, run_sql, write_rows

STREAMS = {
    "keyword-counts": (
        "keyword_lines",
        keywords.read_keyword_counts,
        streams_sql.STREAM_KEYWORD_COUNTS_SQL,
    ),
    "latest-keywords": (
        "power_revisions",
        keywords.read_latest_keywords,
        streams_sql.STREAM_LATEST_POWER_KEYWORDS_SQL,
    ),
    "daily-range-mix": (
        "keyword_lines",
        keywords.read_daily_range_mix,
        streams_sql.STREAM_DAILY_RANGE_MIX_SQL,
    ),
    "daily-accuracy": (
        "holdout_scores",
        survival.read_daily_accuracy,
        streams_sql.STREAM_MODEL_ACCURACY_SQL,
    ),
}


def write_input_batch(input_dir, table, batch_id, as_text=False):
    """Write one of three random splits of an edge-case table to the input directory."""
    rows = random.Random(5).sample(
        EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
    )[batch_id::3]
    input_dir.mkdir(exist_ok=True)
    if as_text:
        (input_dir / f"{batch_id}.txt").write_bytes(
            "".join(f"{row[-1] or ''}\n" for row in rows).encode()
        )
    else:
        write_rows(input_dir / f"{batch_id}.parquet", table, rows)


def fail_after(func):
    def wrapper(*args):
        func(*args)
        raise InterruptedError("made-up stop")

    return wrapper


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_recovers_without_losing_or_duplicating_rows(
    spark, odd_dir, tmp_path, stream
):
    table, read_output, sql = STREAMS[stream]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    command = ["run-stream", stream, str(input_dir), output_dir]
    before_table_commit = [(sinks, "write_table")]
    before_checkpoint = [
        (sinks.MergingSink, "write_batch"),
        (sinks.SnapshotSink, "write_batch"),
    ]

    write_input_batch(input_dir, table, 0, as_text=stream == "keyword-counts")
    main(command)
    for batch_id, failure_points in enumerate(
        [before_table_commit, before_checkpoint], 1
    ):
        write_input_batch(
            input_dir, table, batch_id, as_text=stream == "keyword-counts"
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            for target, name in failure_points:
                patch.setattr(target, name, fail_after(getattr(target, name)))
            main(command)
        assert not read_output(spark, output_dir).isEmpty()
        main(command)
    assert_rows(read_output(spark, output_dir), run_sql(sql, odd_dir)[1])


def test_predictions_are_appended_exactly_once_across_restarts(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for batch_id in range(3):
        write_input_batch(input_dir, "new_passengers", batch_id)
        main(
            [
                "predict-stream",
                str(input_dir),
                table_path(odd_dir, "saved_model"),
                str(output_dir),
            ]
        )
        # Delete the checkpoint commit entry so the batch is treated as interrupted and replayed.
        for commit_file in (output_dir / "checkpoint/commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    _, expected = run_sql(streams_sql.STREAM_PREDICT_SURVIVAL_SQL, odd_dir)
    assert_rows(survival.read_predictions(spark, str(output_dir)), expected)
    unscorable_df = survival.read_unscorable(spark, str(output_dir))
    assert unscorable_df.count() == len(EDGE_CASE_TABLES["new_passengers"]) - len(
        expected
    )
    assert unscorable_df.exceptAll(
        read_table(spark, odd_dir, "new_passengers")
    ).isEmpty()


def test_polling_stream_processes_files_added_after_start(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    source = Inbox(str(input_dir), poll_interval="1 second")
    query = keywords.start_keyword_counts(spark, source, output_dir)
    try:
        (tmp_path / "draft").write_text("Bard_1 hum\n")
        (tmp_path / "draft").rename(input_dir / "late.txt")
        deadline = time.monotonic() + 60
        while (
            keywords.read_keyword_counts(spark, output_dir).isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    counts_df = keywords.read_keyword_counts(spark, output_dir)
    assert_rows(counts_df, [("Bard_1", "hum", 1), ("Bard_1", "total", 1)])


def test_replay_runs_multiple_batches_and_preserves_session_conf(
    spark, sample_dir, tmp_path
):
    original_conf = spark.conf.getAll
    source = replay_as_stream(
        read_table(spark, sample_dir, "holdout_scores"), "parquet", f"{tmp_path}/inbox"
    )
    query = survival.start_daily_accuracy(spark, source, str(tmp_path))
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert spark.conf.getAll == original_conf


def test_merging_sink_reads_only_latest_snapshot_and_later_batches(spark, tmp_path):
    schema = "key int, occurrences bigint"
    sink = sinks.MergingSink(
        spark,
        str(tmp_path),
        schema,
        lambda df: sum_counts(df, ["key"]),
        batches_per_snapshot=3,
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        sink.write_batch(spark.createDataFrame([(batch_id % 2, 1)], schema), batch_id)
    assert_rows(sink.read(), [(0, 4), (1, 3)])
    scanned_dirs = {tuple(path.split("/")[-3:-1]) for path in sink.read().inputFiles()}
    assert scanned_dirs == {("snapshots", "00000005"), ("batches", "00000006")}
