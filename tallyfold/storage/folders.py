"""Hadoop file system utilities and scratch storage that survives executor loss."""

import tempfile
import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyfold.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Exceptions Hadoop raises when reading a file that another process is overwriting.
_CONCURRENT_WRITE_EXCEPTIONS = (
    "ChecksumException",
    "EOFException",
    "FileNotFoundException",
)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given an encoded URI as in ``DataFrame.inputFiles``."""
    file_system, hadoop_path = get_fs_and_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden entries that Spark readers ignore."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning None if it is missing or being overwritten."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.isDirectory(hadoop_path.getParent()) or not file_system.exists(
        hadoop_path
    ):
        return None
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            not in _CONCURRENT_WRITE_EXCEPTIONS
        ):
            raise
        return None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves identically on every node."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create the folder {path}")
    return qualify_path(spark, path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for intermediate data.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return context.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    folder = make_folder(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting existing output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared folder."""
    return write_table(df, f"{make_scratch_folder(df.sparkSession, prefix)}/rows")
