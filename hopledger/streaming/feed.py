"""Replay stored requests as a stream in submission order.

A live feed already arrives in order. The files of a stored table are unordered, so the requests are
range-partitioned by `seq` and fed to the stream one range at a time.
"""

from collections.abc import Callable
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    percentile_approx,
    size,
    when,
)

from hopledger.operators.intervals import anti_join_intervals
from hopledger.sources import files
from hopledger.sources.incremental import IncrementalStore
from hopledger.sources.schema import TABLES
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.tables import Tables
from hopledger.streaming.runtime import StreamJob, get_batch_bytes
from hopledger.streaming.state import lookup_seen_intervals

DEFAULT_BATCHES = 3
RANGE_PREFIX = "range-"

# Estimated in-memory size of a request, excluding its payload.
REQUEST_BYTES = 200


def replay_in_order(
    tables: Tables,
    kind: str,
    folder: str,
    num_batches: int,
    build_job: Callable[[DataFrame], StreamJob],
) -> DataFrame:
    """Replay requests of one kind through the job created by `build_job`, and return its result.

    Uses about `num_batches` micro-batches, or more if needed to stay within the session's batch size. A rerun feeds
    every request the job has not seen, even if its `seq` precedes those already processed. For requests of other
    kinds only `seq` is fed, to fill the gaps between the intervals in the job's deduplication state.
    """
    if num_batches < 1:
        raise ValueError("a replay needs at least one batch")
    spark = tables.spark
    schema = TABLES["request_log"].schema
    feed_prefix = f"{folder}/feed/{RANGE_PREFIX}"
    run_id = uuid4().hex
    with temporary_tables(spark):
        job = build_job(
            spark.readStream.schema(schema)
            .option("maxFileAge", "36500d")
            .parquet(f"{feed_prefix}*")
        )
        is_target_kind = col("kind") == kind
        masked_columns = {
            name: when(is_target_kind, col(name))
            for name in schema.names
            if name != "seq"
        }
        pending = tables.unhandled(tables["request_log"]).withColumns(masked_columns)
        if any(files.glob_paths_reversed(spark, f"{feed_prefix}*")):
            job.catch_up()
            pending = stage(
                anti_join_intervals(
                    pending,
                    "seq",
                    lookup_seen_intervals(IncrementalStore(spark, folder), pending),
                )
            )

        staging_dir = f"{folder}/feed/waiting-{run_id}"
        _assign_ranges(
            pending, pending.filter(is_target_kind), num_batches
        ).write.parquet(staging_dir, partitionBy="range")
        for index, path in enumerate(files.glob_paths(spark, f"{staging_dir}/range=*")):
            files.move_folder(spark, path, f"{feed_prefix}{run_id}-{index}")
            job.catch_up()
        files.remove_folder(spark, staging_dir)
        return job.result()


def _assign_ranges(
    requests: DataFrame, target_requests: DataFrame, num_batches: int
) -> DataFrame:
    """Return the requests within the `seq` bounds of `target_requests`, with a zero-padded, sortable `range` column."""
    (total_bytes,) = target_requests.agg(
        F.sum(coalesce(octet_length("payload"), lit(0)) + REQUEST_BYTES)
    ).first()
    num_ranges = max(
        num_batches, ceil((total_bytes or 0) / get_batch_bytes(requests.sparkSession))
    )
    quantiles = percentile_approx(
        "seq",
        [i / num_ranges for i in range(1, num_ranges + 1)],
        max(10_000, 10 * num_ranges),
    )
    min_seq, max_seq, upper_bounds = target_requests.agg(
        F.min("seq"), F.max("seq"), quantiles
    ).first()
    bounds_below = F.filter(
        lit(upper_bounds or []).cast("array<long>"), lambda bound: bound < col("seq")
    )
    in_bounds = requests.filter(col("seq").between(lit(min_seq), lit(max_seq)))
    return in_bounds.withColumn(
        "range", format_string("%08d", size(bounds_below))
    ).hint("rebalance", "range")
