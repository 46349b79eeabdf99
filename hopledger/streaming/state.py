"""Stream state: the opening snapshot of the source tables, and the seen requests used for deduplication.

Both are bucketed by key, so a micro-batch reads only the buckets for its own keys, however long the history is.
"""

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hopledger.functions.logic import is_true
from hopledger.operators.intervals import (
    INTERVALS_SCHEMA,
    to_unit_intervals,
    merge_intervals,
    anti_join_intervals,
    page_of,
)
from hopledger.operators.joins import union_by_name
from hopledger.sources import files
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Tables
from hopledger.streaming.runtime import StreamJob, build_store_job

SEEN_REQUESTS = StoredTable("seen_request", INTERVALS_SCHEMA, key=("page",))


def init_opening_state(
    tables: Tables,
    folder: str,
    source_names: Sequence[str],
    opening_tables: Mapping[StoredTable, DataFrame],
) -> IncrementalStore:
    """Persist `opening_tables`, derived from the tables in `source_names`, unless they are already stored.

    Rebuilding a stream therefore rescans the source tables only if their files have changed.
    """
    versions = [
        (
            uuid4().hex
            if name in tables.frames
            else f"{path} {files.get_fingerprint(tables.spark, path)}"
        )
        for name in source_names
        for path in tables.paths(name)
    ]
    store = IncrementalStore(
        tables.spark,
        f"{folder}/opening/{sha256(repr(versions).encode()).hexdigest()[:32]}",
    )
    if not store.notes:
        store.commit(opening_tables)
    return store


def lookup_seen_intervals(store: IncrementalStore, requests: DataFrame) -> DataFrame:
    """Return the seen `seq` intervals for the requests' pages. Pages beyond the last seen page need no lookup."""
    pages = requests.select(page_of("seq")).filter(
        col("page") <= lit(store.notes.get("last_page"))
    )
    return store.read(SEEN_REQUESTS, among=pages)


def build_deduplicated_job(
    requests: DataFrame,
    condition: Column,
    fields: Sequence[str],
    store: IncrementalStore,
    process_batch: Callable[[DataFrame], Mapping[StoredTable, DataFrame]],
    result_table: StoredTable,
) -> StreamJob:
    """Build a job that deduplicates the requests matching `condition` and passes them to `process_batch`.

    The first occurrence of each request is processed, however late it arrives. Seen `seq` values are stored as
    intervals. Non-matching requests fill the gaps between them, so a consecutively numbered feed needs one interval
    per page plus one per gap.
    """

    def deduplicate_and_process(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        seen_intervals = lookup_seen_intervals(store, batch)
        new_requests = stage(
            anti_join_intervals(
                batch.filter(isnotnull("asked")).select("seq", "asked.*"),
                "seq",
                seen_intervals,
            )
        )
        all_intervals = union_by_name(
            [
                seen_intervals,
                to_unit_intervals(batch, "seq", isnull("asked").alias("is_filler")),
            ]
        )
        merged_intervals = merge_intervals(
            all_intervals, bool_and(is_true("is_filler")).alias("is_filler")
        )
        return {
            **process_batch(new_requests),
            SEEN_REQUESTS: merged_intervals.filter("first < last OR NOT is_filler"),
        }

    def get_commit_metadata(batch: DataFrame) -> dict[str, int | None]:
        max_page = greatest(F.max(page_of("seq")), lit(store.notes.get("last_page")))
        return {"last_page": batch.agg(max_page).first()[0]}

    projected = requests.select("seq", when(condition, struct(*fields)).alias("asked"))
    return build_store_job(
        projected,
        store,
        deduplicate_and_process,
        lambda: store.read(result_table),
        notes=get_commit_metadata,
    )
