"""Tests for the on-disk output of batch jobs run via the CLI, including reruns and failures."""

import gzip
import logging
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from tallyfold.cli import main
from tallyfold.domain.powers import count_power_keywords
from tallyfold.jobs.catalogue import write_catalogue
from tallyfold.jobs.count_merge import merge_dump_folder
from tallyfold.jobs.keyword_files import dump_lines
from tallyfold.jobs.revisions import (
    read_merged_powers,
    read_stored_counts,
    refresh_counts,
    upsert_revisions,
)
from tallyfold.plans.keyword_files_sql import (
    DUMP_KEYWORD_LINES_SQL,
    KEYWORD_REPORTS_END_TO_END_SQL,
)
from tallyfold.plans.passenger_files import (
    passenger_csv_rejections,
    training_file_profile,
)
from tallyfold.plans.passenger_profile_sql import PASSENGER_NULL_PROFILE_SQL
from tallyfold.plans.powers_sql import QUERY_CLASS_POWERS_SQL
from tallyfold.plans.revisions_sql import UPSERT_POWER_REVISIONS_SQL
from tallyfold.sources.tables import read_table, table_path
from tallyfold.storage.versions import VersionStore
from tests.made_up_tables import CSV_LINES, HEADER, EDGE_CASE_TABLES
from tests.support import (
    assert_rows,
    list_data_files,
    read_output_lines,
    run_sql,
    tuples,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def write_shuffled_revision_batches(output_dir):
    """Write shuffled edge-case revisions to three files and return the paths, repeating the first."""
    revisions = random.Random(3).sample(
        EDGE_CASE_TABLES["power_revisions"], len(EDGE_CASE_TABLES["power_revisions"])
    )
    for batch in range(3):
        write_rows(
            output_dir / f"{batch}.parquet", "power_revisions", revisions[batch::3]
        )
    return [output_dir / f"{batch}.parquet" for batch in (0, 1, 2, 0)]


def test_individual_stages_match_rerun_of_full_pipeline(
    spark, odd_dir, tmp_path, caplog
):
    catalogue = tmp_path / "catalogue"
    sources = table_path(odd_dir, "class_sources")
    write_catalogue(read_table(spark, odd_dir, "powers"), str(catalogue))
    lines = sorted(line for _, line in run_sql(DUMP_KEYWORD_LINES_SQL, odd_dir)[1])
    _, expected_reports = run_sql(KEYWORD_REPORTS_END_TO_END_SQL, odd_dir)

    run("dump", catalogue, tmp_path / "lines", "--files", 3)
    run("count", tmp_path / "lines", tmp_path / "counts", "--files", 1)
    run("report", tmp_path / "counts", sources, "--save-to", tmp_path / "reports")
    assert [len(list_data_files(tmp_path / name)) for name in ("lines", "counts")] == [
        3,
        1,
    ]
    assert sorted(read_output_lines(tmp_path / "lines")) == lines
    assert_rows(read_parquet(spark, tmp_path / "reports"), expected_reports)

    for _ in range(2):
        run("analyse", catalogue, sources, tmp_path / "all")
    rows_read = len(EDGE_CASE_TABLES["powers"])
    assert (
        f"{rows_read} read, {rows_read - len(lines)} skipped, {len(lines)} kept"
        in caplog.text
    )
    assert sorted(read_output_lines(tmp_path / "all/lines")) == lines
    assert_rows(read_parquet(spark, tmp_path / "all/reports"), expected_reports)


def test_dump_to_unwritable_path_raises_clear_error(spark, odd_dir, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(OSError, match="could not write the keyword lines"):
        dump_lines(read_table(spark, odd_dir, "powers"), f"{tmp_path}/file/lines")


def test_lists_and_imports_sqlite_catalogue(spark, odd_dir, tmp_path, monkeypatch):
    catalogue = tmp_path / "catalogue"
    write_catalogue(read_table(spark, odd_dir, "powers"), str(catalogue))
    run("class-powers", catalogue, "Fighter", "--save-to", tmp_path / "listed")
    assert_rows(
        read_parquet(spark, tmp_path / "listed"),
        run_sql(QUERY_CLASS_POWERS_SQL, odd_dir)[1],
    )
    run("import-powers", catalogue, tmp_path / "listed")
    assert_rows(read_parquet(spark, tmp_path / "listed"), EDGE_CASE_TABLES["powers"])
    monkeypatch.setattr("tallyfold.jobs.catalogue.count_sqlite", lambda *_: 1)
    with pytest.raises(ValueError, match="605 rows"):
        run("import-powers", catalogue, tmp_path / "listed")


def test_reports_respect_level_class_and_keyword_options(spark, odd_dir, tmp_path):
    counts = tmp_path / "counts"
    output = tmp_path / "output"
    sources = table_path(odd_dir, "class_sources")
    lines = ["'Bard_2'',''x','total',4000000000000", "'Bard_2','hum',1000000000000"]
    lines += ["'Bard_3','total',9", "'Fighter_2','total',3", "'Paladin_2','total',1"]
    counts.write_text("\n".join([*lines, "'Paladin_2','hum',8", "'Paladin_2','x',1"]))
    options = ["--exclude-levels", 3, "--save-to", output]
    class_args = [f"--{report}-classes=Bard" for report in ("ranked", "mix", "rate")]
    run(
        "report",
        counts,
        sources,
        *options,
        *class_args,
        "--mix-keywords=hum",
        "--rate-keyword=hum",
    )
    expected = [
        ("ranking", "Bard", "", 4 * 10**12, None),
        ("hum_rate", "Bard", "2", 10**12, 25.0),
    ]
    assert_rows(
        read_parquet(spark, output),
        [*expected, ("range_mix", "Bard", "hum", 10**12, 100.0)],
    )
    run(
        "contrast",
        counts,
        sources,
        *options,
        "--keywords=hum",
        "--classes",
        "Fighter",
        "Paladin",
    )
    expected = [("Fighter", "hum", 0, 8, 6.0, 0.0), ("Paladin", "hum", 8, 0, 2.0, 4.0)]
    assert_rows(read_parquet(spark, output).drop("power_source"), expected)


def test_malformed_count_lines_are_quarantined_with_file_and_line_number(
    spark, tmp_path
):
    (tmp_path / "a.txt").write_text("'Bard_1','total',2\n'torn\n\n'Bard_3', 'x', 1\n")
    run("load-counts", tmp_path / "a.txt", tmp_path / "table", tmp_path / "quarantine")
    assert_rows(
        read_parquet(spark, tmp_path / "table").select("line_no", "level"),
        [(1, 1), (4, 3)],
    )
    assert_rows(
        read_parquet(spark, tmp_path / "quarantine"),
        [("a.txt", 2, "'torn"), ("a.txt", 3, "")],
    )


def test_each_dump_file_is_merged_exactly_once(spark, tmp_path):
    dump_dir = tmp_path / "dumps"
    store = tmp_path / "store"
    opening_counts = tmp_path / "opening.txt"
    dump_dir.mkdir()
    opening_counts.write_text("'Bard_1','total',10\n")
    for name in ("first.txt", "second.txt", "second.txt"):
        (dump_dir / name).write_text("Bard_1 it's\n")
        run("merge-counts", dump_dir, store, "--opening-counts", opening_counts)
    merged_lines = read_output_lines(
        f"{VersionStore(spark, str(store)).current()}/count_files"
    )
    assert sorted(merged_lines) == ["'Bard_1','it''s',2", "'Bard_1','total',12"]


def test_dump_backlog_with_special_character_names_is_merged_in_batches(
    spark, tmp_path
):
    dump_dir = tmp_path / "dumps"
    store = str(tmp_path / "store")
    dump_dir.mkdir()
    for name in ("a", "b c", "[a]", "*", "{a,b}%20"):
        (dump_dir / name).write_text("Bard_1\n")
    merged_df = merge_dump_folder(spark, str(dump_dir), store, files_per_version=3)
    assert_rows(merged_df.select("occurrences"), [(5,)])
    assert VersionStore(spark, store).latest_number() == 1


def test_merged_dump_files_are_not_reopened(spark, tmp_path):
    dump_file = tmp_path / "dumps/first.txt.gz"
    store = tmp_path / "store"
    dump_file.parent.mkdir()
    # The second payload is deliberately corrupt, so reopening the file would fail.
    for content in (gzip.compress(b"Bard_1\n"), b"not gzip"):
        dump_file.write_bytes(content)
        run("merge-counts", dump_file.parent, store)
    merged_lines = read_output_lines(
        f"{VersionStore(spark, str(store)).current()}/count_files"
    )
    assert merged_lines == ["'Bard_1','total',1"]


def test_revision_batches_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    for batch in write_shuffled_revision_batches(tmp_path):
        run("upsert", table_path(odd_dir, "powers"), batch, tmp_path / "powers")
        run("refresh-counts", table_path(odd_dir, "powers"), batch, tmp_path / "counts")
    merged_df = read_merged_powers(spark, f"{tmp_path}/powers")
    assert_rows(merged_df, run_sql(UPSERT_POWER_REVISIONS_SQL, odd_dir)[1])
    expected_counts = tuples(count_power_keywords(merged_df))
    assert_rows(read_stored_counts(spark, f"{tmp_path}/counts"), expected_counts)

    powers_df, revisions_df = (
        read_table(spark, odd_dir, name) for name in ("powers", "power_revisions")
    )
    assert refresh_counts(powers_df, revisions_df, f"{tmp_path}/counts").isEmpty()


def test_failed_upsert_preserves_previous_table(spark, odd_dir, tmp_path):
    powers_df, revisions_df = (
        read_table(spark, odd_dir, name) for name in ("powers", "power_revisions")
    )
    previous_rows = tuples(
        upsert_revisions(
            powers_df, revisions_df.filter("revision_id < 50"), str(tmp_path)
        )
    )
    failing_df = revisions_df.withColumn(
        "power_name", raise_error(lit("stop")).cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        upsert_revisions(powers_df, failing_df, str(tmp_path))
    assert_rows(read_merged_powers(spark, str(tmp_path)), previous_rows)
    rerun_df = upsert_revisions(powers_df, revisions_df, str(tmp_path))
    assert_rows(rerun_df, run_sql(UPSERT_POWER_REVISIONS_SQL, odd_dir)[1])


def test_ingest_loads_or_quarantines_every_line_and_export_overwrites(
    spark, odd_dir, tmp_path
):
    lines = [HEADER, *CSV_LINES]
    (tmp_path / "mixed.csv").write_text("".join(f"{line or ''}\n" for line in lines))
    run("ingest", tmp_path / "mixed.csv", tmp_path / "table", tmp_path / "quarantine")
    reasons = ["empty_line"] * 2 + ["missing_passenger_id"] + ["malformed"] * 5
    reasons += ["bad_survived", "bad_pclass", "bad_age", "bad_age", "bad_sibsp"]
    reasons += ["bad_passenger_id"] * 2
    assert_rows(
        read_parquet(spark, tmp_path / "table").select("line_no"), zip(range(2, 6))
    )
    assert_rows(
        read_parquet(spark, tmp_path / "quarantine"),
        [
            ("mixed.csv", line_no, lines[line_no - 1] or "", reason)
            for line_no, reason in enumerate(reasons, 6)
        ],
    )
    assert_rows(
        passenger_csv_rejections(spark, odd_dir),
        [
            ("mixed.csv", reason, reasons.count(reason), reasons.index(reason) + 6)
            for reason in set(reasons)
        ],
    )

    for num_files in (3, 1):
        run("export", tmp_path / "table", tmp_path / "export", "--files", num_files)
        assert len(list_data_files(tmp_path / "export")) == num_files
    header, *records = read_output_lines(tmp_path / "export")
    assert header == HEADER and len(records) == 4 and "3,,1,,,,0,0,,,," in records


def test_csv_schema_inference_matches_table_types_and_null_counts(spark, sample_dir):
    _, table_profile = run_sql(PASSENGER_NULL_PROFILE_SQL, sample_dir)
    expected = [
        (
            HEADER.split(",")[column_no - 1],
            column_no,
            data_type.removeprefix("big"),
            *counts,
        )
        for _, column_no, data_type, *counts in table_profile
    ]
    assert_rows(training_file_profile(spark, sample_dir), expected)


def test_predict_maps_columns_by_header_and_requires_id_and_valid_model(
    spark, odd_dir, tmp_path
):
    header = "Sex,PassengerId,Pclass,Name,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    input_csv = tmp_path / "new.csv"
    output = tmp_path / "predictions"
    input_csv.write_text(
        f"{header}\nfemale,1,1,,unknown,0,0,,,,\nfemale,,1,,3,0,0,,,,\n"
    )
    run("predict", input_csv, table_path(odd_dir, "saved_model"), output)
    assert read_output_lines(output) == ["PassengerId,Survived", "1,1"]
    assert read_parquet(spark, f"{output}-unscorable").count() == 1
    with pytest.raises(ValueError, match="not a complete table"):
        run("predict", input_csv, table_path(odd_dir, "class_sources"), output)


def test_backtest_writes_each_line_exactly_once(spark, odd_dir, tmp_path):
    # These records are synthetic.
    lines = [HEADER, "1,1,1,,female,,0,0,,,,", '2,1,1,"open', "3,1,9,,female,,0,0,,,,"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    run("backtest", tmp_path / "a.csv", table_path(odd_dir, "saved_model"), tmp_path)
    assert_rows(read_parquet(spark, tmp_path / "predictions"), [("a.csv", 2, 1, 1)])
    expected = [
        ("a.csv", 3, lines[2], "malformed"),
        ("a.csv", 4, lines[3], "unscorable"),
    ]
    assert_rows(read_parquet(spark, tmp_path / "quarantine"), expected)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        ("class_power_ranking", ["place"]),
        ("implement_rate_by_level", ["classname", "level"]),
        ("passenger_preview", ["passenger_id"]),
    ],
)
def test_reports_are_written_in_sorted_order(spark, sample_dir, tmp_path, query, order):
    run("run-query", query, sample_dir, "--save-to", tmp_path / "report")
    parts = (
        read_parquet(spark, path).select(order)
        for path in list_data_files(tmp_path / "report")
    )
    rows = [row for part in parts for row in tuples(part)]
    assert len(rows) > 5 and rows == sorted(rows)
