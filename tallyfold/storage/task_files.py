"""File access from Python tasks, for formats that Spark cannot read or write natively."""

import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tallyfold.storage.folders import qualify_path, list_names, make_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. Raises if the scheme is unsupported."""
    scheme, _, rest = uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Python tasks cannot open {uri}; use one of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for an encoded Hadoop URI."""
    return fs.FileSystem.from_uri(to_arrow_uri(uri))


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to an encoded URI that tasks can open. Fails fast on unsupported schemes."""
    return to_arrow_uri(quote(qualify_path(spark, path), safe=":/@"))


def make_empty_task_folder(spark: SparkSession, path: str) -> str:
    """Create a task output folder and return its URI. Raises if the folder is not empty."""
    uri = resolve_task_uri(spark, path)
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    make_folder(spark, path)
    return uri
