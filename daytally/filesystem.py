"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file_smaller_than(spark: SparkSession, path: str, n_bytes: int) -> bool:
    """Return whether the path is a single file smaller than ``n_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.isFile() and status.getLen() < n_bytes


def skips_non_ascii_names(spark: SparkSession, path: str) -> bool:
    """Return whether the path is local and the JVM's locale makes it skip non-ASCII file names."""
    fs, _ = _resolve_hadoop_path(spark, path)
    name_encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    return fs.getUri().getScheme() == "file" and name_encoding == "ANSI_X3.4-1968"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each file matching a glob pattern to its modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    file_statuses = (
        status for status in fs.globStatus(hadoop_path) or () if status.isFile()
    )
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in file_statuses
    }


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a target path that must not already exist."""
    copy_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, target
    )
    hadoop = spark._jvm.org.apache.hadoop
    hadoop.fs.FileUtil.copy(*copy_args, False, False, spark._jsc.hadoopConfiguration())


def change_extension(spark: SparkSession, pattern: str, extension: str) -> None:
    """Change the extension of every file matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for status in fs.globStatus(hadoop_path) or ():
        old_path = status.getPath()
        if not fs.rename(
            old_path, path_cls(f"{old_path.toString().rpartition('.')[0]}.{extension}")
        ):
            raise OSError(f"{old_path.toString()} could not be renamed.")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a new empty marker file, which appears atomically even on an object store."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class TemporaryFolder:
    """A randomly named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/daytally-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
