"""Replay the request log in batches."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from hopledger.business import TODAY
from hopledger.operators.joins import skew_safe_join
from hopledger.plans.outputs import publish_changes
from hopledger.plans.replay.dependencies import resolve_batch
from hopledger.plans.replay.effects import ChangeSetBuilder
from hopledger.plans.requests.turns import ID_COLUMNS, last_ids
from hopledger.session import with_low_broadcast_threshold
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.tables import Source, Tables, open_tables

JOURNAL = "request_journal"
APPLIED = "applied"

# Requests of these kinds arrive as multi-row calls, which are accepted or rejected atomically.
CALL_KINDS = ("receipt", "buy", "sell")


def _rebind_to_session(session: SparkSession, tables: Tables) -> Tables:
    """Return the same dataset bound to another Spark session."""
    frames = {name: stage(df, read_with=session) for name, df in tables.frames.items()}
    return replace(tables, spark=session, frames=frames)


def _get_pending_requests(tables: Tables) -> DataFrame:
    """Return deduplicated, unprocessed requests with a `turn`: the first `seq` of their call, or else their own."""
    requests = tables.unhandled(tables.unique_rows("request_log"))
    calls = tables.unhandled(
        tables["request_log"].filter(col("kind").isin(*CALL_KINDS))
    )
    call_turns = calls.groupBy("kind", "call_id").agg(F.min("seq").alias("turn"))
    return stage(
        skew_safe_join(requests, call_turns, ["kind", "call_id"]).withColumn(
            "turn", coalesce("turn", "seq")
        )
    )


def _apply_batch(
    tables: Tables, requests: DataFrame, output_folder: str, today: date
) -> None:
    """Process a batch of requests and publish the resulting changes as one release."""
    ids_before = last_ids(tables, ID_COLUMNS)
    decisions, journal = resolve_batch(tables, requests, ids_before, today)
    ids_after = journal.agg(
        *[
            coalesce(F.max(f"after_{name}"), lit(ids_before[name])).alias(name)
            for name in ids_before
        ]
    ).first()
    outcomes = journal.select(
        col("turn").alias("seq"),
        "call_id",
        "kind",
        coalesce("reason", lit(APPLIED)).alias("outcome"),
        *ID_COLUMNS.values(),
    )
    changes = ChangeSetBuilder(tables, requests, decisions, journal, today)
    publish_changes(
        tables,
        output_folder,
        job="replay_request_log",
        written=changes.written() | {JOURNAL: outcomes},
        added=changes.added(),
        handled=requests,
        last_ids=ids_after.asDict(),
    )


def replay_request_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    batches: int = 1,
) -> DataFrame:
    """Apply requests of every kind to the dataset in submission order.

    Each request follows the rules of its own job, sees the effects of all earlier requests, and is applied
    atomically. Returns the journal: one row per request or call, with its `outcome` and the first id of each type
    issued to it. Read the updated dataset with `open_tables(spark, [source, output_dir])`. A request with an amount
    too large to store is rejected as 'overflow'; an overflowing closing balance goes to `quarantined_warehouse_stock`.

    The log is published in at least `batches` releases, and the result does not depend on their number. A run
    continues from the last complete release in the output folder, so it resumes after an interruption and picks up
    newly added requests.
    """
    if batches < 1:
        raise ValueError("a replay needs at least one batch")
    output_folder = resolve_output_folder(spark, output_dir)
    tables = open_tables(spark, source).updated_from(output_folder)
    session = with_low_broadcast_threshold(tables.spark)
    for remaining_batches in range(batches, 0, -1):
        with temporary_tables(spark):
            batch_tables = _rebind_to_session(session, tables)
            requests = _get_pending_requests(batch_tables)
            (cutoff_turn,) = requests.agg(
                percentile_approx("turn", 1 / remaining_batches)
            ).first()
            if cutoff_turn is None and tables.accumulated(JOURNAL) is not None:
                break
            batch = (
                requests
                if remaining_batches == 1
                else requests.filter(col("turn") <= lit(cutoff_turn))
            )
            _apply_batch(batch_tables, batch, output_folder, today)
        tables = tables.updated_from(output_folder)
    return tables.accumulated(JOURNAL)
