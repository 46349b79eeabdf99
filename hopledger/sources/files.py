"""Small-file operations through the Hadoop FileSystem API (local, HDFS or object store)."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    file_system, hadoop_path = _resolve_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def get_fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the modification time, file count and total bytes of a file or directory, for change detection."""
    file_system, hadoop_path = _resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return (
        file_system.getFileStatus(hadoop_path).getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def glob_paths_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths that match a glob pattern in reverse order, fetching each lazily from the JVM."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if the path already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move_folder(spark: SparkSession, path: str, destination: str) -> None:
    """Move a directory created by this run to an unused path on the same file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"cannot move {path} to {destination}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
