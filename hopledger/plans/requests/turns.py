"""Request ordering and sequential id allocation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, when

from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.sources.schema import TABLES
from hopledger.sources.tables import Tables

# The id column of each table for which requests allocate ids.
ID_COLUMNS = {
    name: TABLES[name].key[0]
    for name in (
        "employee",
        "beer",
        "contract",
        "invoice_line",
        "payment",
        "transfer_line",
    )
}


def get_submission_order(
    tables: Tables, kind: str, seq_column: str = "seq"
) -> Ordering:
    """Return the ordering for DataFrames of one request kind, where `seq_column` holds the `seq` values."""
    requests = tables["request_log"].filter(col("kind") == kind)
    return Ordering.of(requests.select(col("seq").alias(seq_column)), [], [seq_column])


def get_call_headers(
    requests: DataFrame, header_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per call, with its lowest `seq` as `turn` and the `header_columns` from that row."""
    first_values = [min_by(name, "seq").alias(name) for name in header_columns]
    return requests.groupBy("call_id").agg(
        F.min("seq").alias("turn"), *first_values, *aggregates
    )


def flag_duplicate_claims(requests: DataFrame, key: str, is_valid: Column) -> DataFrame:
    """Add a `comes_late` flag, true when an earlier valid request has the same non-null key."""
    first_valid_seqs = (
        requests.filter(is_valid).groupBy(key).agg(F.min("seq").alias("_first_seq"))
    )
    is_duplicate = coalesce(col("seq") > col("_first_seq"), lit(False))
    return (
        skew_safe_join(requests, first_valid_seqs, key)
        .withColumn("comes_late", is_duplicate)
        .drop("_first_seq")
    )


def last_ids(tables: Tables, table_names: Iterable[str]) -> dict[str, int]:
    """Return each table's id high-water mark, or 0 if it has never had an id.

    A job that deletes rows records these as `last_ids` in its release notes, so that deleted ids are never reused.
    """
    id_dfs = {
        name: tables[name]
        .select(lit(name), TABLES[name].key[0])
        .toDF("table_name", "id")
        for name in table_names
    }
    current_max_ids = dict(
        union_by_name(id_dfs.values()).groupBy("table_name").max("id").collect()
    )
    max_id_history = [
        current_max_ids,
        *(release.notes.get("last_ids", {}) for release in tables.history),
    ]
    return {
        name: max(
            (max_ids[name] for max_ids in max_id_history if name in max_ids), default=0
        )
        for name in id_dfs
    }


def allocate_ids(
    decisions: DataFrame,
    ordering: Ordering,
    max_ids: Mapping[str, int],
    id_counts: Mapping[str, Column],
) -> DataFrame:
    """Allocate consecutive ids to accepted requests.

    `id_counts` maps each table to the number of ids a request needs. The table's id column is set to the first
    id in the allocated range, or null for a rejected request.
    """
    accepted_counts = {
        name: when(isnull("reason"), count) for name, count in id_counts.items()
    }
    running_counts = with_running_aggregates(
        decisions,
        ordering,
        **{f"_{name}": running_sum(count) for name, count in accepted_counts.items()},
    )
    first_ids = {
        TABLES[name].key[0]: max_ids[name] + col(f"_{name}") - count + 1
        for name, count in accepted_counts.items()
    }
    return running_counts.withColumns(first_ids).drop(
        *[f"_{name}" for name in id_counts]
    )


def assign_ids_to_accepted(
    decisions: DataFrame,
    tables: Tables,
    kind: str,
    table_name: str,
    seq_column: str = "seq",
) -> DataFrame:
    """Assign the target table's next id to each accepted request of one kind, in submission order."""
    ordering = get_submission_order(tables, kind, seq_column)
    return allocate_ids(
        decisions, ordering, last_ids(tables, [table_name]), {table_name: lit(1)}
    )
