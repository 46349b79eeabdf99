"""Helpers for reading tables as streams, running streaming queries, and applying each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hopledger.operators.joins import union_by_name
from hopledger.session import get_local_settings
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.schema import TABLES
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.tables import Tables

# State is never evicted, so keep it off-heap in RocksDB unless the session configures another provider.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A micro-batch reads up to BATCH_BYTES_PER_CORE per cluster core, unless the setting overrides the total size.
BATCH_BYTES_SETTING = "spark.hopledger.batchBytes"
BATCH_BYTES_PER_CORE = 512 * 2**20

_settings_lock = threading.Lock()


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum micro-batch size in bytes."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING,
            str(BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )


def read_stream(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read the Parquet files matching a path or glob as a stream, using a source table's schema."""
    reader = spark.readStream.schema(TABLES[table_name].schema)
    return reader.options(
        maxBytesPerTrigger=get_batch_bytes(spark), maxFileAge="36500d"
    ).parquet(path)


def stream_table(tables: Tables, table_name: str) -> DataFrame:
    """Read a stored table as a stream. Paths are passed as globs, which unlike plain paths may name a single file."""
    split_paths = (path.rpartition("/") for path in tables.paths(table_name))
    return union_by_name(
        read_stream(tables.spark, table_name, f"{folder}/{{{table}}}")
        for folder, _, table in split_paths
    )


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a streaming query copies them at startup."""
    with _settings_lock:
        defaults = STATE_SETTINGS | get_local_settings(spark)
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a `result` callable that reads its current output."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with an optional trigger, for example `processingTime="1 minute"`."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        with _default_state_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_store_job(
    stream: DataFrame,
    store: IncrementalStore,
    process_batch: Callable[[DataFrame], Mapping[StoredTable, DataFrame]],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
    notes: Callable[[DataFrame], Mapping[str, Any]] = lambda _: {},
) -> StreamJob:
    """Build a job that commits the changes `process_batch` returns for each micro-batch, with any `notes` metadata.

    The batch ID is committed with the changes, so a batch that Spark replays after a restart is skipped.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once, which they require even for a replayed batch. It also
        # lets `process_batch` run in the outer session, where adaptive query execution is enabled.
        with temporary_tables(store.spark):
            staged_batch = stage(batch, read_with=store.spark)
            if batch_id > store.notes.get("batch_id", -1):
                store.commit(
                    process_batch(staged_batch),
                    batch_id=batch_id,
                    **notes(staged_batch),
                )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply_batch)
    return StreamJob(store.spark, store.folder, writer, read_result)
