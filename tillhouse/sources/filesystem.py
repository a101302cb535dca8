"""Folder and small-file operations on any Hadoop-compatible file system.

Only paths created by this application are ever deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Maps each Hadoop URI scheme that PyArrow can write to onto its PyArrow equivalent.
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

# Fully qualified paths of the files and folders created by this application.
_owned_paths: set[str] = set()


@lru_cache(maxsize=4096)
def _resolve_path(context: SparkContext, path: str):
    """Return a path's Hadoop FileSystem, Path and qualified form. Cached because each takes several JVM calls."""
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return fs, hadoop_path, fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    return _resolve_path(spark.sparkContext, path)[:2]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme and authority, so that it resolves identically everywhere."""
    return _resolve_path(spark.sparkContext, path)[2]


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Unsupported schemes fail fast here rather than inside a task."""
    scheme, _, rest = uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"cannot write files to {uri}; supported schemes: {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders that match a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in seconds since the Unix epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, again: bool = False
) -> None:
    """Write a small text file. Overwrite an existing file only if `again` is set and this application created it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, again and is_owned(spark, path))
    _owned_paths.add(qualify_path(spark, path))
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def is_owned(spark: SparkSession, path: str) -> bool:
    """Return whether this application created the path or one of its ancestors."""
    return not _owned_paths.isdisjoint(
        accumulate(qualify_path(spark, path).split("/"), "{}/{}".format)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
    if is_owned(spark, source):
        _owned_paths.discard(qualify_path(spark, source))
        _owned_paths.add(qualify_path(spark, target))


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder and return True if this application created it; otherwise return False."""
    if not is_owned(spark, path):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _owned_paths.discard(qualify_path(spark, path))
    return True


class SessionFolder:
    """A uniquely named temporary folder under `parent`, deleted on application exit or by calling `remove`."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/tillhouse-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent` that Spark readers ignore. Anything left there is deleted on exit."""
    path = qualify_path(spark, f"{parent}/_staging-{uuid.uuid4().hex}")
    _owned_paths.add(path)
    try:
        yield path
    finally:
        remove_if_owned(spark, path)
