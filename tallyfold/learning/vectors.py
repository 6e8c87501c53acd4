"""Convert between array columns and sparse MLlib vectors without a UDF."""

import json

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, from_json, get, lit, struct, unwrap_udt
from pyspark.sql.types import StructField, StructType

from tallyfold.storage.folders import make_scratch_folder

FEATURES = "features"
# MLlib's Parquet schema for vectors. Type 0 is sparse.
STORED_VECTOR_SCHEMA = (
    "struct<type: byte, size: int, indices: array<int>, values: array<double>>"
)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a struct in MLlib's sparse vector storage format. Indices must be in ascending order."""
    return struct(lit(0), lit(size), indices, values).cast(STORED_VECTOR_SCHEMA)


def materialize_vectors(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet for repeated solver passes, and read ``features`` back as vectors."""
    path = f"{make_scratch_folder(df.sparkSession, 'vectors')}/rows"
    df.write.parquet(path)
    vector_field = StructField(FEATURES, VectorUDT())
    schema = StructType(
        [vector_field if field.name == FEATURES else field for field in df.schema]
    )
    return df.sparkSession.read.schema(schema).parquet(path)


def dot(weights: np.ndarray, max_entries: int) -> Column:
    """Return the dot product of ``weights`` and sparse ``features`` of up to ``max_entries`` entries.

    The weights are passed as a single literal. The sum is unrolled to allow Spark code generation.
    """
    vector = unwrap_udt(FEATURES)
    indices, values = vector.indices, vector.values
    weights_array = from_json(lit(json.dumps(weights.tolist())), "array<double>")
    products = (
        get(weights_array, get(indices, i)) * get(values, i) for i in range(max_entries)
    )
    return sum((coalesce(product, lit(0.0)) for product in products), lit(0.0))
