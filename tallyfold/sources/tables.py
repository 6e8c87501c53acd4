"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_POWER_FIELDS = (
    "classname string, power_name string, level_raw string, description_raw string"
)
_PASSENGER_FIELDS = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)

SCHEMAS = {
    "powers": f"power_id bigint, {_POWER_FIELDS}",
    "power_revisions": (
        f"revision_id bigint, power_id bigint, scraped_at timestamp, withdrawn boolean, {_POWER_FIELDS}"
    ),
    "class_sources": "classname string, power_source string",
    "keyword_lines": "file_name string, line_no bigint, dumped_at timestamp, line_text string",
    "count_lines": "file_name string, line_no bigint, line_text string",
    "passengers": f"passenger_id bigint, survived int, {_PASSENGER_FIELDS}",
    "new_passengers": f"passenger_id bigint, {_PASSENGER_FIELDS}",
    "passenger_csv": "file_name string, line_no bigint, line_text string",
    "holdout_scores": (
        "passenger_id bigint, model_name string, score double, survived int, scored_at timestamp"
    ),
    "saved_model": "term string, weight double, center double, spread double",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small driver-local DataFrame (e.g. model weights) that needs no tasks to read."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )
