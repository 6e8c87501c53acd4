"""Read and write UTF-8 text files with one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from tallyfold.operators.ranking import with_row_index_from_runs
from tallyfold.sources.writing import repartition_output

BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id() reserves this many IDs per partition.
_ROWS_PER_TASK = 1 << 33


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read ``line_text`` from a file, a folder of files or a list of either."""
    return spark.read.schema("line_text string").text(path)


def read_numbered_lines(
    spark: SparkSession, path: str, file_col: str = "file_name"
) -> DataFrame:
    """Read ``line_text`` with a 1-based ``line_no``, keeping large files splittable.

    ``file_col`` selects the first output column, either ``file_name`` or ``file_path``.
    """
    lines = read_lines(spark, path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "line_text",
    )
    numbered = with_row_index_from_runs(
        lines, ["file_path"], col("file_block_start"), "position"
    )
    return numbered.select(
        file_col, (col("position") + 1).alias("line_no"), "line_text"
    )


def write_lines(
    lines: DataFrame,
    path: str,
    num_files: int | None = None,
    lines_per_file: int = _ROWS_PER_TASK,
) -> None:
    """Write ``line_text``, overwriting existing output. Null is written as an empty line.

    Readers strip a leading byte-order mark (BOM), so a BOM at the start of a file is doubled.
    """
    df = repartition_output(lines.select("line_text"), num_files)
    df = df.withColumn("position", monotonically_increasing_id() % _ROWS_PER_TASK)
    line = col("line_text")
    needs_bom = (col("position") % lines_per_file == 0) & line.startswith(
        BYTE_ORDER_MARK
    )
    escaped = df.select(
        when(needs_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)
    )
    escaped.write.mode("overwrite").option("maxRecordsPerFile", lines_per_file).text(
        path
    )
