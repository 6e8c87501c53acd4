"""Read and write WARC archives with payload deduplication.

Each task writes uniquely named archives and returns their splits. Spark commits the splits as the
output directory's manifest, so archives from failed or speculative tasks are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    timestamp_add,
    translate,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.llm.columns import text_or_empty
from tallyfold.llm.warc_records import iter_gzip_members, serialize_record, parse_record
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.storage.folders import materialize
from tallyfold.storage.task_files import (
    make_empty_task_folder,
    open_store,
    resolve_task_uri,
)

MANIFEST = "manifest"
SPLIT_SCHEMA = "file string, start long, end long"
RECORD_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)
RECORDS_PER_BATCH = 256
BUFFER_BYTES = 1 << 20


def _with_originals(captures_df: DataFrame) -> DataFrame:
    """Add ``original``, linking each duplicate to the lowest page id with the same payload."""
    first_capture = F.min(struct("page_id", "date", "url")).alias("original")
    by_digest = captures_df.where(isnotnull("page_id")).groupBy("sha1")
    duplicates_df = by_digest.agg(first_capture, count("*").alias("copies")).where(
        "copies > 1"
    )
    originals_df = broadcast_if_small(
        materialize(duplicates_df.drop("copies"), "originals")
    )
    original = when(col("original.page_id") < col("page_id"), col("original"))
    return captures_df.join(originals_df, "sha1", "left").withColumn(
        "original", original
    )


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: str | None = None,
    file_bytes: int = 1 << 30,
    split_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per row to an empty directory, with the UTF-8 HTML as its payload.

    Payloads are deduplicated: the row with the smallest integer key becomes a response record and
    the rest become revisit records. Pages are only shuffled if the table of duplicate payloads is
    too large to broadcast.

    Null HTML becomes an empty payload, and long payloads are not truncated. URLs are
    percent-encoded as needed and default to ``about:blank``. Timestamps default to the Unix epoch.
    A row with a null key becomes a response that no revisit refers to, and duplicate rows produce
    equivalent records. Other columns are ignored. Empty input produces a manifest but no archives.
    """
    output_uri = make_empty_task_folder(pages_df.sparkSession, output_dir)
    payload = text_or_empty(col(html)).cast("binary")
    seconds = coalesce(unix_seconds(captured_at), lit(0)) if captured_at else lit(0)
    utc_timestamp = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    captures_df = pages_df.select(
        col(key).cast("long").alias("page_id"),
        make_valid_utf8(url).alias("url"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        unhex(sha1(payload)).alias("sha1"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_store(output_uri)
        chunks = chain.from_iterable(
            pa.table(batch).to_batches(RECORDS_PER_BATCH) for batch in batches
        )
        records = (
            serialize_record(capture)
            for chunk in chunks
            for capture in chunk.to_pylist()
        )
        for first_record in records:
            filename = f"part-{uuid.uuid4().hex}.warc.gz"
            offsets = [0]
            size = 0
            with fs.open_output_stream(
                f"{path}/{filename}", None, BUFFER_BYTES
            ) as archive:
                for record in chain([first_record], records):
                    if size - offsets[-1] >= split_bytes:
                        offsets.append(size)
                    size += archive.write(record)
                    if size >= file_bytes:
                        break
            splits = {
                "file": [filename] * len(offsets),
                "start": offsets,
                "end": [*offsets[1:], size],
            }
            yield pa.record_batch(splits)

    manifest_df = _with_originals(captures_df).mapInArrow(write_archives, SPLIT_SCHEMA)
    manifest_df.write.parquet(f"{output_dir}/{MANIFEST}")


def _read_splits(splits_df: DataFrame, prefix: str, payloads: bool) -> DataFrame:
    """Read records from splits of the archives at ``prefix + file``, with one task per split."""
    schema = StructType.fromDDL(
        f"{RECORD_SCHEMA}, payload binary" if payloads else RECORD_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def read_split(file: str, start: int, end: int) -> Iterator[dict]:
        fs, path = open_store(prefix + file)
        with fs.open_input_file(path) as archive:
            stream = pa.BufferedInputStream(
                archive.get_stream(start, end - start), BUFFER_BYTES
            )
            for offset, length, data in iter_gzip_members(stream, start, end):
                if record := parse_record(data):
                    yield record | {"file": file, "offset": offset, "length": length}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for chunk in batched(read_split(**split), RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    partitioned_df = splits_df.repartitionByRange(
        max(splits_df.count(), 1), "file", "start"
    )
    return partitioned_df.mapInArrow(read_partition, schema)


def read_warc(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Return one row per record committed by ``write_warc``, including its file location.

    Each task reads one split and validates every response against its digest. The ``payload``
    column is only included if ``payloads`` is set. It is null for revisit records, whose size and
    digest still describe the full payload.
    """
    splits_df = spark.read.schema(SPLIT_SCHEMA).parquet(f"{input_dir}/{MANIFEST}")
    return _read_splits(splits_df, f"{resolve_task_uri(spark, input_dir)}/", payloads)


def read_crawl(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Like ``read_warc``, but recursively read ``*.warc.gz`` files written by any crawler.

    Each task streams one file, and ``file`` holds its URI. Only response and revisit records are
    returned, so empty files and directories produce no rows. A missing page id is null, as are a
    revisit's size and digest if absent. Files gzipped as a whole, not per record, are rejected.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files_df = reader.format("binaryFile").load(path)
    splits_df = files_df.selectExpr(
        "_metadata.file_path AS file", "0L AS start", "length AS end"
    )
    return _read_splits(materialize(splits_df, "archives"), "", payloads)
