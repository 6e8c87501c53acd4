"""Read, write, query and import the SQLite catalogue of powers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from tallyfold.domain.powers import DESCRIPTION
from tallyfold.operators.profiling import describe_schema
from tallyfold.sources.sqlite import (
    count_sqlite,
    read_declared_schema,
    read_sqlite,
    write_sqlite,
)
from tallyfold.storage.folders import write_table

# The SQLite table of powers, and the mapping from source to internal column names.
CATALOGUE_TABLE = "Powers"
CATALOGUE_COLUMN_MAPPING = {
    "id": "power_id",
    "classname": "classname",
    "name": "power_name",
    "level": "level_raw",
    "descriptionRaw": DESCRIPTION,
}
DUMPED_COLUMNS = "id bigint, classname string, level string, descriptionRaw string"
LISTED_COLUMNS = ("classname", "power_name", "level_raw")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the columns needed for a keyword dump from a SQLite catalogue file or directory."""
    source_df = read_sqlite(spark, path, CATALOGUE_TABLE, DUMPED_COLUMNS)
    return source_df.withColumnsRenamed(CATALOGUE_COLUMN_MAPPING)


def write_catalogue(powers_df: DataFrame, output_dir: str) -> None:
    """Write powers as SQLite catalogue files to an empty directory."""
    columns = [
        col(internal).alias(source)
        for source, internal in CATALOGUE_COLUMN_MAPPING.items()
    ]
    write_sqlite(powers_df.select(columns), output_dir, CATALOGUE_TABLE)


def list_class_powers(spark: SparkSession, path: str, classname: str) -> DataFrame:
    """Return the class, name and level of each power in the given class.

    The files may use either source or internal column names.
    """
    declared_columns = read_declared_schema(spark, path, CATALOGUE_TABLE).names
    selected_columns = (
        name
        for name in declared_columns
        if CATALOGUE_COLUMN_MAPPING.get(name, name) in LISTED_COLUMNS
    )
    schema = ", ".join(f"{name} string" for name in selected_columns)
    powers_df = read_sqlite(spark, path, CATALOGUE_TABLE, schema)
    powers_df = powers_df.withColumnsRenamed(CATALOGUE_COLUMN_MAPPING).select(
        *LISTED_COLUMNS
    )
    return powers_df.filter(col("classname") == classname)


def _profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and byte size of each column.

    SHA-256 digests are shuffled instead of the full values.
    """
    string_values = array(*(col(name).cast("string") for name in df.columns))
    unpivoted_df = df.select(posexplode(string_values).alias("position", "value"))
    digest = unhex(sha2("value", 256)).alias("digest")
    byte_size = octet_length("value")
    grouped = unpivoted_df.groupBy((col("position") + 1).alias("column_no"), digest)
    return (
        grouped.agg(count("*").alias("copies"), F.sum(byte_size).alias("bytes"))
        .groupBy("column_no")
        .agg(
            F.sum(when(isnull("digest"), col("copies"))).alias("null_rows"),
            count("digest").alias("distinct_values"),
            F.sum("bytes").alias("text_bytes"),
        )
    )


def import_catalogue(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    table: str = CATALOGUE_TABLE,
) -> DataFrame:
    """Copy a table from SQLite files to Parquet, overwriting existing output, and profile it.

    Returns each column's definition with statistics for reconciliation. Raises ``ValueError``
    if the Parquet and SQLite row counts differ.
    """
    schema = read_declared_schema(spark, source_path, table)
    imported_df = write_table(
        read_sqlite(spark, source_path, table, schema), output_path
    )
    imported_count = imported_df.count()
    source_count = count_sqlite(spark, source_path, table)
    if imported_count != source_count:
        raise ValueError(
            f"{output_path} has {imported_count} rows, but {source_path} has {source_count}"
        )
    schema_df = describe_schema(spark, schema).withColumn(
        "total_rows", lit(imported_count).cast("bigint")
    )
    is_string = col("data_type") == StringType().simpleString()
    return (
        schema_df.join(_profile_columns(imported_df), "column_no", "left")
        .fillna(0)
        .withColumn("text_bytes", when(is_string, col("text_bytes")))
        .select(*schema_df.columns, "null_rows", "distinct_values", "text_bytes")
    )
