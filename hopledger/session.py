"""SparkSession configuration and helpers for running Spark actions concurrently."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextvars import copy_context
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BLOCK_ROWS_SETTING = "spark.hopledger.blockRows"
DEFAULT_BLOCK_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 10 << 20
CONCURRENT_ACTIONS = 8

# A broadcast hash table can be twenty times the size of its Parquet files, and a few times the size of its shuffle data.
TINY_STORED_BYTES = 256 << 10
TINY_SHUFFLED_BYTES = 1 << 20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("hopledger").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_local_settings(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults tuned for local mode, or an empty dict on a cluster."""
    return (
        {PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def block_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task, above which an ordered sequence is split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, or Spark's default if auto-broadcast is disabled."""
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return threshold if threshold > 0 else DEFAULT_BROADCAST_BYTES


def with_low_broadcast_threshold(spark: SparkSession) -> SparkSession:
    """Clone the session with low auto-broadcast thresholds, for jobs that run many joins concurrently.

    The driver builds every broadcast, and Spark's threshold applies to each one's compressed size, not to their total.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", min(threshold, TINY_STORED_BYTES)
    )
    session.conf.set(
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
        min(threshold, TINY_SHUFFLED_BYTES),
    )
    return session


def _submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    action: Callable[[Item], Result],
    item: Item,
) -> Future:
    """Submit an action to the pool, propagating the caller's context variables and Spark job group."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), item
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [_submit(pool, spark, action, item) for item in items]
        return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession,
    action: Callable[[Item], None],
    dependencies: Mapping[Item, Iterable[Item]],
) -> None:
    """Run an action for every item, starting each as soon as its dependencies have completed."""
    sorter = TopologicalSorter(dependencies)
    pending = {}
    sorter.prepare()
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        while sorter.is_active():
            pending |= {
                _submit(pool, spark, action, item): item for item in sorter.get_ready()
            }
            future = next(as_completed(pending))
            future.result()
            sorter.done(pending.pop(future))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that the package need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
