"""Helpers for building input tables and comparing results."""

import itertools
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.tables import SCHEMAS, table_path


def write_rows(path, table_name, rows):
    """Write tuples as one Parquet file with the schema of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write input tables to a directory and return its path as a string, as queries expect."""
    for name, rows in tables.items():
        write_rows(table_path(data_dir, name), name, rows)
    return str(data_dir)


def generate_all_strings(alphabet, max_length):
    """Return every string over ``alphabet`` with at most ``max_length`` characters."""
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def load(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(sql, data_dir):
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def tuples(frame):
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in frame.collect()]


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(frame, expected):
    """Assert that a DataFrame has the expected rows, in any order and within float tolerance."""
    actual = sorted(tuples(frame), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def list_data_files(output_dir):
    """List the files in an output directory, excluding marker and checksum files."""
    return sorted(Path(output_dir).glob("[!._]*"))


def read_output_lines(output_dir):
    """Read all lines from the data files in an output directory, in file name order."""
    texts = (path.read_bytes().decode() for path in list_data_files(output_dir))
    return [line for text in texts for line in text.split("\n")[:-1]]


def get_executed_plan(frame):
    """Execute a DataFrame and return its final physical plan."""
    frame.collect()
    plan_text = frame._jdf.queryExecution().executedPlan().toString()
    return plan_text.partition("\n+- == Initial Plan ==")[0]
