"""Staging of intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hopledger.session import is_local
from hopledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_lock = threading.Lock()
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hopledger-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, grouped by application ID so that a finished application's files are easy to expire."""
    return f"{shared_folder(spark)}/hopledger/{spark.sparkContext.applicationId}/{purpose}-{uuid4().hex}"


def stage(
    rows: DataFrame,
    read_with: SparkSession | None = None,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Materialize `rows` as Parquet and read them back, using `read_with` if given or else their own session.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics for choosing between a broadcast and a shuffle. `compact` enables zstd compression, which is slightly
    slower to write but uses less disk, and is worthwhile for text data.
    """
    spark = read_with or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    _temporary_paths.get([]).append(path)
    rows.write.parquet(
        path,
        partitionBy=list(partition_by) or None,
        compression="zstd" if compact else None,
    )
    return spark.read.schema(rows.schema).parquet(path)


class RollingTable:
    """Staged state for an iterative job. Each version deletes the previous one, so at most two are on disk."""

    def __init__(self) -> None:
        self._path: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Stage the next version, which may be derived from the current one."""
        spark = rows.sparkSession
        previous_path = self._path
        self._path = new_scratch_path(spark, "stage")
        _temporary_paths.get([]).append(self._path)
        rows.write.parquet(self._path)
        if previous_path:
            files.remove_folder(spark, previous_path)
        return spark.read.schema(rows.schema).parquet(self._path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. DataFrames that depend on them must be consumed by then."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            files.remove_folder(spark, path)


def removes_staging(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in `temporary_tables`. Its result must depend only on its input and its published output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_tables(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build` and clean up its intermediate tables and shuffle files.

    Each step's shuffle files are deleted as soon as its table is written, so only one step's are on disk at a time.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    outer_paths = _temporary_paths.get([])
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with temporary_tables(spark):
            result_df = stage(build())
            outer_paths.append(_temporary_paths.get().pop())
            return result_df
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
