"""Folders on any file system that Spark supports, and scratch space shared by the cluster."""

from __future__ import annotations

import re
import tempfile
import uuid
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tonewire.session import session_setting

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# URIs of the folders that this process wrote and published. Cleanup is limited to these.
_published: set[str] = set()


class Folder:
    """A folder accessed through the Hadoop file system that the session uses for its path."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename the folder, so that all of its files appear at ``target`` atomically."""
        target.parent.create()
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, data: bytes) -> None:
        """Write a small file to the folder, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove_if_made_here(self) -> None:
        """Delete the folder if this process published it, or its parent, as a :class:`Draft`.

        Other folders are left in place, since only their owner knows when they are safe to delete.
        """
        uri = self.uri
        if uri in _published or uri.rpartition("/")[0] in _published:
            self._files.delete(self._location, True)
            _published.discard(uri)


class Draft(Folder):
    """A staging folder that is hidden from readers until it is published."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")

    def publish(self, target: Folder) -> None:
        """Commit the staging folder by renaming it to ``target``, which must not exist."""
        self.move_to(target)
        self.path, self._location = target.path, target._location
        _published.add(target.uri)

    def discard(self) -> None:
        """Delete the staging folder without publishing it."""
        self._files.delete(self._location, True)


class VersionedFolder:
    """A folder of ``version=N`` subfolders, where the highest version supersedes the others."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def __getitem__(self, version: int) -> Folder:
        return self._folder / f"version={version}"

    def numbers(self) -> list[int]:
        matches = (
            re.fullmatch(r"version=(\d+)", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def current(self) -> Folder:
        """Return the latest version's folder, or ``version=0`` if none exists yet."""
        return self[max(self.numbers(), default=0)]

    def next(self) -> Folder:
        return self[max(self.numbers(), default=-1) + 1]


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's files and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not runs_in_one_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonewire-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty subfolder of the shared folder. It is deleted when the application exits."""
    folder = (get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}").create()
    folder._files.deleteOnExit(folder._location)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table, which survives executor loss and has a known size.

    The table is kept until the application exits, so use this for data that backs a returned
    DataFrame, and :class:`Scratch` for everything else.
    """
    return Scratch(rows.sparkSession).store(rows)


class Scratch:
    """Temporary tables for intermediate results, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = create_scratch_folder(spark, "rows")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, cleaning up upstream shuffle files."""
        spark = rows.sparkSession
        path = (self._folder / uuid.uuid4().hex).path
        with session_setting(spark, _FREE_SHUFFLE_FILES, "true"):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete the tables. DataFrames that read them can no longer be evaluated."""
        self._folder._files.delete(self._folder._location, True)
        self._folder._files.cancelDeleteOnExit(self._folder._location)
