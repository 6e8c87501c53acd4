"""Test that data round-trips unchanged through the readers and writers."""

import itertools
import math
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from tallyfold.session import changed_settings
from tallyfold.sources.count_files import (
    STRICT_LINE_PATTERN,
    read_count_files,
    write_count_files,
)
from tallyfold.sources.csv_files import read_csv, read_csv_inferred, write_csv
from tallyfold.sources.lines import read_lines, read_numbered_lines, write_lines
from tallyfold.sources.sqlite import open_read_only, read_sqlite, write_sqlite
from tallyfold.storage.task_files import to_arrow_uri
from tallyfold.storage.versions import RETAINED_VERSIONS_SETTING, VersionStore
from tallyfold.streaming.inbox import replay_as_stream
from tests.support import assert_rows, list_data_files, generate_all_strings

COUNTS_SCHEMA = "class_level string, keyword string, occurrences bigint"


def test_count_files_round_trip(spark, tmp_path):
    texts = generate_all_strings("', 1$", 3)
    rows = [
        (*pair, n * 10**12) for n, pair in enumerate(itertools.product(texts, texts))
    ]
    write_count_files(spark.createDataFrame(rows, COUNTS_SCHEMA), f"{tmp_path}/counts")
    assert_rows(
        read_count_files(spark, f"{tmp_path}/counts", grammar=STRICT_LINE_PATTERN), rows
    )


def test_parses_count_files_from_other_tools(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "'o'k_1','it's',2\n'o''k_2','',3\n'a_1', 'it''s', 4\nbad\n"
    )
    expected = [("o'k_1", "it's", 2), ("a_1", "it's", 4), ("o'k_2", "", 3)]
    assert_rows(read_count_files(spark, str(tmp_path)), expected)
    assert_rows(read_count_files(spark, str(tmp_path), keywords=["it's"]), expected[:2])


def test_csv_files_round_trip(spark, tmp_path):
    texts = [None, *generate_all_strings('é,"\\ \r\n#\x00', 4)]
    amounts = itertools.cycle(
        [None, 0.1, -1e300, 5e-324, math.nan, math.inf, -math.inf]
    )
    rows = list(zip(itertools.count(2**62), texts, amounts, reversed(texts)))
    schema = "id bigint, name string, amount double, note string"
    write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/rows")
    assert_rows(read_csv(spark, f"{tmp_path}/rows", schema, multi_line=True), rows)


def test_csv_schema_inference_keeps_text_columns_as_strings(spark, tmp_path):
    content = b'Id,Name,Age,Code\r\n1,"A (""B, C"")",2.5,007\r\n2,,NaN,8\r\n'
    (tmp_path / "a.csv").write_bytes(content)
    df = read_csv_inferred(spark, str(tmp_path), text_columns=["Code"])
    assert [data_type for _, data_type in df.dtypes] == [
        "int",
        "string",
        "double",
        "string",
    ]
    assert_rows(df, [(1, 'A ("B, C")', 2.5, "007"), (2, None, math.nan, "8")])


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Id,Name\n" + "".join(f'{n},"a,b"\n' for n in range(1000))
    )
    split_conf = {"spark.sql.files.maxPartitionBytes": "2000"}
    with changed_settings(spark, split_conf):
        df = read_csv_inferred(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 3
        assert_rows(df, [(row_id, "a,b") for row_id in range(1000)])


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [f"line {n}" * (n % 4) for n in range(3000)],
        "short.txt": ["", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    conf = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with changed_settings(spark, conf):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows(
        lines_df,
        [(name, *line) for name in files for line in enumerate(files[name], 1)],
    )


def test_sqlite_files_round_trip_with_range_partitioned_reads(spark, tmp_path):
    rows = [
        (n, [None, "", "é\x00'\"", "x" * 900][n % 4], n / 4) for n in range(-50, 450)
    ]
    schema = "id bigint, `odd name` string, amount double"
    db_dir = f"{tmp_path}/with space%20"
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        write_sqlite(
            spark.createDataFrame(rows, schema).coalesce(2), db_dir, "t", 30_000
        )
    stored_df = read_sqlite(spark, db_dir, "t", schema, bytes_per_task=20_000)
    assert 2 < len(list_data_files(db_dir)) < stored_df.rdd.getNumPartitions()
    assert_rows(stored_df, rows)
    with pytest.raises(FileExistsError):
        write_sqlite(stored_df, db_dir, "t")


def test_sqlite_values_are_cast_to_schema_types(spark, tmp_path):
    path = f"{tmp_path}/mixed.db"
    with closing(sqlite3.connect(path)) as conn:
        conn.executescript(
            "CREATE TABLE t (level); INSERT INTO t VALUES (7), ('n/a'), (NULL);"
        )
    assert_rows(
        read_sqlite(spark, path, "t", "level string"), [("7",), ("n/a",), (None,)]
    )
    with pytest.raises(PythonException, match="no such column"):
        read_sqlite(spark, path, "t", "misspelled string").collect()


def test_ignores_orphan_files_from_lost_tasks(spark, tmp_path):
    write_sqlite(spark.range(5, numPartitions=1), str(tmp_path), "t")
    [db_file] = list_data_files(tmp_path)
    (tmp_path / "part-lost.db").write_bytes(db_file.read_bytes())
    assert_rows(read_sqlite(spark, str(tmp_path), "t", "id bigint"), zip(range(5)))


def test_remote_database_is_read_from_temporary_local_copy(
    spark, tmp_path, monkeypatch
):
    write_sqlite(spark.range(5, numPartitions=1), str(tmp_path), "t")
    [db_file] = list_data_files(tmp_path)
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        "tallyfold.sources.sqlite.open_store", lambda _: (remote_fs, db_file.name)
    )
    with open_read_only("s3a://made-up/part.db") as conn:
        assert conn.execute("SELECT sum(id) FROM t").fetchone() == (10,)
        local_copy = Path(conn.execute("PRAGMA database_list").fetchone()[2])
        assert local_copy.is_file() and local_copy != db_file
    assert not local_copy.exists()


def test_to_arrow_uri_converts_supported_schemes_and_rejects_others():
    assert to_arrow_uri("s3a://made-up/a%20b") == "s3://made-up/a%20b"
    with pytest.raises(ValueError, match="cannot open"):
        to_arrow_uri("ftp://made-up/a")


def test_preserves_byte_order_mark_at_start_of_file(spark, tmp_path):
    rows = [("\ufeffBard_1",)] * 7 + [("\ufeff",), ("plain",)]
    lines_df = spark.createDataFrame(rows, "line_text string").coalesce(2)
    write_lines(lines_df, f"{tmp_path}/batch")
    assert_rows(read_lines(spark, f"{tmp_path}/batch"), rows)
    source = replay_as_stream(lines_df, "text", f"{tmp_path}/inbox")
    writer = source.read(spark, "text", "line_text string").writeStream.format("memory")
    source.start(spark, writer.queryName("marked"), str(tmp_path)).awaitTermination()
    assert_rows(spark.table("marked"), rows)


def test_version_is_visible_only_after_commit(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    with store.commit() as first_path:
        assert store.latest() is None
    with pytest.raises(InterruptedError), store.commit() as aborted_path:
        spark.range(1).write.parquet(aborted_path)
        raise InterruptedError
    assert store.current() == first_path
    with store.commit() as second_path:
        assert second_path == aborted_path
    assert store.current() == second_path


def test_writer_expires_only_its_own_versions_without_listing(
    spark, tmp_path, monkeypatch
):
    with VersionStore(spark, str(tmp_path)).commit():
        pass
    monkeypatch.setattr("tallyfold.storage.versions.list_names", None)
    with changed_settings(spark, {RETAINED_VERSIONS_SETTING: "2"}):
        store = VersionStore(spark, str(tmp_path))
    for _ in range(5):
        with store.commit():
            pass
    assert [int(path.name) for path in list_data_files(tmp_path)] == [0, 4, 5]
    assert VersionStore(spark, str(tmp_path)).latest_number() == 5
