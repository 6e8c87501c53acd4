"""Read and write SQLite files in parallel on executors.

Files on a mounted file system are read in place, split into equal-width ``rowid`` ranges. SQLite
cannot seek in remote storage, so each remote file is downloaded by a single task to a temporary
file, which is deleted once that task has read it.
"""

import itertools
import shutil
import sqlite3
import sys
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, explode, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyfold.sources.tables import create_summary_df
from tallyfold.storage.folders import exists
from tallyfold.storage.task_files import (
    make_empty_task_folder,
    open_store,
    resolve_task_uri,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 64 << 20
COPY_BYTES = 8 << 20
ROWS_PER_BATCH = 5_000
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "name string, length bigint"


def _quote_identifier(name: str) -> str:
    # Use backticks because SQLite treats an unknown double-quoted identifier as a string literal.
    return "`" + name.replace("`", "``") + "`"


def _get_storage_class(data_type: pa.DataType) -> str:
    if pa.types.is_integer(data_type):
        return "INTEGER"
    if pa.types.is_floating(data_type):
        return "REAL"
    if pa.types.is_string(data_type):
        return "TEXT"
    raise ValueError(f"SQLite has no storage class for {data_type}")


@contextmanager
def open_read_only(uri: str) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection to a database on any file system that executors can access."""
    file_system, path = open_store(uri)
    with ExitStack() as stack:
        if not isinstance(file_system, fs.LocalFileSystem):
            temp_file = stack.enter_context(tempfile.NamedTemporaryFile(suffix=".db"))
            with file_system.open_input_stream(path) as stream:
                shutil.copyfileobj(stream, temp_file, COPY_BYTES)
            temp_file.flush()
            path = temp_file.name
        yield stack.enter_context(
            closing(sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True))
        )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``uri`` and ``length`` of files under a path, using its manifest if present."""
    folder_uri = resolve_task_uri(spark, path)
    if exists(spark, f"{path}/{MANIFEST}"):
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{path}/{MANIFEST}/files"
        )
        if not manifest_df.inputFiles():
            raise FileNotFoundError(f"the job that wrote {path} did not finish")
        return manifest_df.select(
            concat(lit(f"{folder_uri}/"), "name").alias("uri"), "length"
        )
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(col("_metadata.file_path").alias("uri"), "length")


def _run_query_per_task(
    tasks: DataFrame, query_fn: Callable, schema: StructType
) -> DataFrame:
    """Run ``query_fn`` on a connection to each task's ``uri``, passing other columns as kwargs."""
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_read_only(task.pop("uri")) as conn:
                for rows in itertools.batched(query_fn(conn, **task), ROWS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return tasks.repartitionByRange(max(tasks.count(), 1), *tasks.columns).mapInArrow(
        run, schema
    )


def read_declared_schema(spark: SparkSession, path: str, table: str) -> StructType:
    """Read a table's declared schema, including nullability, from the first file under a path."""
    query = "SELECT name, upper(type), `notnull` FROM pragma_table_info(?) ORDER BY cid"
    first_file = _list_files(spark, path).select("uri").orderBy("uri").limit(1)
    pragma_schema = StructType.fromDDL("name string, type string, required int")
    columns = _run_query_per_task(
        first_file, lambda conn: conn.execute(query, [table]), pragma_schema
    )
    fields = []
    for name, sql_type, not_null in columns.collect():
        is_real = any(substring in sql_type for substring in ("REAL", "FLOA", "DOUB"))
        data_type = (
            LongType()
            if "INT" in sql_type
            else DoubleType() if is_real else StringType()
        )
        fields.append(StructField(name, data_type, not not_null))
    if not fields:
        raise ValueError(f"there is no table {table} in {path}")
    return StructType(fields)


def count_sqlite(spark: SparkSession, path: str, table: str) -> int:
    """Count a table's rows across all files under a path, pushing the count down to SQLite."""
    query = f"SELECT count(*) FROM {_quote_identifier(table)}"
    files_df = _list_files(spark, path).select("uri")
    schema = StructType.fromDDL("rows bigint")
    counts = _run_query_per_task(files_df, lambda conn: conn.execute(query), schema)
    return counts.agg(F.sum("rows")).first()[0] or 0


def read_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType | str,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read the columns in ``schema`` from a table in a SQLite file or a folder of SQLite files.

    SQLite columns can mix types, so each value is cast to the type declared in ``schema``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source = _quote_identifier(table)
    fields = to_arrow_schema(schema)
    casts = (
        f"CAST({_quote_identifier(f.name)} AS {_get_storage_class(f.type)})"
        for f in fields
    )
    range_query = f"SELECT {', '.join(casts)} FROM {source} WHERE rowid BETWEEN ? AND ?"
    bounds_query = (
        f"SELECT (SELECT min(rowid) FROM {source}), (SELECT max(rowid) FROM {source})"
    )

    def read_range(conn: sqlite3.Connection, part: int, parts: int) -> Iterable[tuple]:
        low, high = conn.execute(bounds_query).fetchone()
        if low is None:
            return []
        start, stop = (low + (high - low + 1) * i // parts for i in (part, part + 1))
        return conn.execute(range_query, (start, stop - 1))

    is_local_file = col("uri").startswith("file:")
    num_splits = when(is_local_file, ceil(col("length") / bytes_per_task)).otherwise(1)
    splits = _list_files(spark, path).select("uri", num_splits.alias("parts"))
    splits = splits.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    return _run_query_per_task(splits, read_range, schema)


def write_sqlite(
    df: DataFrame,
    folder: str,
    table: str,
    bytes_per_file: int = BYTES_PER_TASK,
    required: Collection[str] = (),
) -> None:
    """Write a DataFrame as a table sharded across one or more SQLite files in an empty folder.

    ``required`` columns are declared NOT NULL. Spark commits a manifest of the files written by
    successful tasks, so task retries and speculative execution cannot duplicate rows.
    """
    spark = df.sparkSession
    fields = to_arrow_schema(df.schema)
    folder_uri = make_empty_task_folder(spark, folder)
    column_defs = (
        f"{_quote_identifier(f.name)} {_get_storage_class(f.type)}{' NOT NULL' * (f.name in required)}"
        for f in fields
    )
    create_sql = f"CREATE TABLE {_quote_identifier(table)} ({', '.join(column_defs)})"
    insert_sql = f"INSERT INTO {_quote_identifier(table)} VALUES ({', '.join('?' * len(fields))})"

    def write_file(batches: Iterable[pa.RecordBatch]) -> tuple[str, int]:
        file_system, path = open_store(folder_uri)
        file_name = f"part-{uuid.uuid4().hex}.db"
        size_bytes = 0
        with closing(sqlite3.connect(":memory:")) as conn:
            conn.execute(create_sql)
            for batch in batches:
                conn.executemany(insert_sql, zip(*batch.to_pydict().values()))
                size_bytes += batch.nbytes
                if size_bytes >= bytes_per_file:
                    break
            conn.commit()
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                return file_name, stream.write(conn.serialize())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            file_name, length = write_file(itertools.chain([first_batch], batches))
            yield pa.record_batch({"name": [file_name], "length": [length]})

    manifest_path = f"{folder}/{MANIFEST}/files"
    df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(manifest_path)
    if _list_files(spark, folder).isEmpty():
        create_summary_df(spark, [write_file([])], MANIFEST_SCHEMA).write.parquet(
            manifest_path, "append"
        )
