"""Read and write CSV files with a header so that every value round-trips unchanged.

Files are parsed line by line, so large files are splittable and an unclosed quote corrupts only
its own line. With ``multi_line``, quoted fields may contain line breaks, but each file is read by
a single task and must be quoted correctly.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lower,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyfold.functions.csv_fields import exact_text, raw_fields
from tallyfold.operators.execution import compute_once
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.sources.lines import read_numbered_lines
from tallyfold.sources.writing import repartition_output
from tallyfold.storage.folders import materialize

# Embedded quotes are doubled and whitespace is preserved, as in RFC 4180.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default Spark also reads "" as null. With this Unicode noncharacter as the null sentinel,
# unquoted empty fields are still null, while "" is read as an empty string.
NULL_SENTINEL = "\uffff"
# Cap the rows per file because multiline CSV files are not splittable.
ROWS_PER_FILE = 1_000_000


def _create_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**DIALECT, multiLine=multi_line, enforceSchema=False)


def write_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write CSV files with a header, overwriting existing output."""
    writer = (
        repartition_output(df, num_files).write.mode("overwrite").options(**DIALECT)
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE if num_files is None else 0).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with the given schema, or as strings. A header mismatch fails the read."""
    return _create_reader(spark, multi_line).csv(path, schema, nullValue=NULL_SENTINEL)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring their types.

    ``text_columns`` are read as strings even if all their values look numeric, which preserves
    leading zeros in codes.
    """
    inferred_schema = (
        _create_reader(spark, multi_line).csv(path, inferSchema=True).schema
    )
    fields = [
        StructField(field.name, StringType()) if field.name in text_columns else field
        for field in inferred_schema
    ]
    return read_csv(spark, path, StructType(fields), multi_line)


def read_csv_strict(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read each non-header line as file_path, line_no, ``columns`` (as strings) and line_text.

    Columns are resolved from each file's header, ignoring order and case; a missing column raises
    ``ValueError``. Lines with malformed quoting or the wrong field count get null in ``columns``.
    """
    lines = read_numbered_lines(spark, path, "file_path")
    parsed = compute_once(lines, _fields=raw_fields(col("line_text")))
    names = transform("_fields", lambda field: lower(exact_text(field)))
    indices = array(
        *(array_position(names, name.lower()).cast("int") - 1 for name in columns)
    )
    headers = parsed.filter(col("line_no") == 1).select(
        "file_path", size("_fields").alias("_width"), indices.alias("_places")
    )
    headers = materialize(headers, "csv-headers")
    if bad_header := headers.filter("(array_min(_places) >= 0) IS NOT TRUE").first():
        raise ValueError(
            f"the header of {bad_header.file_path} lacks some of {', '.join(columns)}"
        )
    has_valid_field_count = size("_fields") == col("_width")
    values = (
        when(
            has_valid_field_count, exact_text(get("_fields", get("_places", i)))
        ).alias(name)
        for i, name in enumerate(columns)
    )
    records = parsed.filter(col("line_no") > 1).join(
        broadcast_if_small(headers), "file_path"
    )
    return records.select("file_path", "line_no", *values, "line_text")
