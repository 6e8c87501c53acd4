"""Atomic output replacement by writing each version to a new numbered folder."""

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyfold.storage.folders import (
    exists,
    list_names,
    get_fs_and_path,
    read_text_file,
    write_text_file,
)

COMMIT_MARKER = "_COMMITTED"
LATEST_POINTER_FILE = "_LATEST"
RETAINED_VERSIONS_SETTING = "spark.tallyfold.keptVersions"
DEFAULT_RETAINED_VERSIONS = 100


class VersionStore:
    """A single-writer store of numbered version folders under ``path``.

    A version becomes visible once its commit marker, which is written last, exists. A job that
    fails midway therefore leaves the previous version current, and its retry reuses the version
    number. The protocol needs no renames, so it also works on object stores.

    A long-running writer, such as a streaming query, deletes its own oldest versions once their
    count exceeds the retention limit plus ``spare``. Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, spare: int = 0):
        self.spark, self.path = spark, path
        retention_limit = int(
            spark.conf.get(RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS))
        )
        self._kept = max(retention_limit, 1) + spare
        self._made_here: deque[str] = deque()

    def folder(self, version: int) -> str:
        """Return the folder path for a version."""
        return f"{self.path}/{version:08d}"

    def is_committed(self, version: int) -> bool:
        """Return whether a version has a commit marker."""
        return exists(self.spark, f"{self.folder(version)}/{COMMIT_MARKER}")

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none.

        The pointer file is updated just before each commit marker is written. The folder is listed
        only if the pointer is missing, partially written, or refers to an uncommitted version.
        """
        pointer, _, remainder = (
            read_text_file(self.spark, f"{self.path}/{LATEST_POINTER_FILE}") or ""
        ).rpartition("\n")
        if pointer.isdecimal() and not remainder and self.is_committed(int(pointer)):
            return int(pointer)
        versions = [
            int(name) for name in list_names(self.spark, self.path) if name.isdecimal()
        ]
        return next(filter(self.is_committed, sorted(versions, reverse=True)), -1)

    def latest(self) -> str | None:
        """Return the latest committed version's folder, or None if there is none."""
        version = self.latest_number()
        return self.folder(version) if version >= 0 else None

    def current(self) -> str:
        """Return the latest committed version's folder. Raises if there is none."""
        folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return folder

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield the output folder for a new version, and commit it if the block succeeds."""
        version = self.latest_number() + 1 if version is None else version
        folder = self.folder(version)
        is_new = not exists(self.spark, folder)
        yield folder
        write_text_file(
            self.spark, f"{self.path}/{LATEST_POINTER_FILE}", f"{version}\n"
        )
        write_text_file(self.spark, f"{folder}/{COMMIT_MARKER}", "")
        if is_new:
            self._made_here.append(folder)
        while len(self._made_here) > self._kept:
            file_system, expired_path = get_fs_and_path(
                self.spark, self._made_here.popleft()
            )
            file_system.delete(expired_path, True)
