"""Resolve a batch whose requests reference records created by earlier requests in the same batch.

The first pass uses only stored records. Its journal shows which requests reference a new id, and which request
created it. The next pass adds those records, hides each from the requests that precede its creation, and recomputes
only the affected kinds. Once the dependency links reach a fixed point, every request has seen the same state as under
sequential processing. The number of passes therefore grows with the depth of the dependencies, not their count.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    when,
)

from hopledger.functions.logic import is_true
from hopledger.operators.changes import append_rows
from hopledger.operators.joins import skew_safe_join
from hopledger.plans.replay.decisions import (
    Decisions,
    recompute_decisions,
    decide_batch,
)
from hopledger.plans.replay.effects import ChangeSetBuilder
from hopledger.plans.replay.journal import build_journal
from hopledger.plans.requests.turns import ID_COLUMNS
from hopledger.session import run_concurrently
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Tables

# For each table, the request kinds that look up its records by id.
REFERENCING_KINDS = {
    "employee": ("dismiss", "payment"),
    "beer": ("buy", "sell", "place"),
    "contract": ("receipt", "payment", "schedule", "prepay", "ship", "cancel"),
    "invoice_line": ("line",),
}


def resolve_batch(
    tables: Tables, requests: DataFrame, last_ids: Mapping[str, int], today: date
) -> tuple[Decisions, DataFrame]:
    """Iterate until the batch's dependencies converge, and return the final decisions and journal."""
    decisions = decide_batch(tables, requests, today)
    journal = build_journal(tables, requests, decisions, last_ids)
    links = stage(_find_dependencies(requests, journal, last_ids))
    previous_links = links.limit(0)
    while changed_kinds := _find_changed_kinds(links, previous_links):
        creator_entries = journal.join(
            links.select(col("creator").alias("turn")), "turn", "left_semi"
        )
        extended_tables = _extended(
            tables,
            ChangeSetBuilder(
                tables, requests, decisions, stage(creator_entries), today
            ).created(),
        )
        masked_requests = _nullify_unissued_ids(requests, links, last_ids)
        decisions = recompute_decisions(
            decisions, extended_tables, masked_requests, changed_kinds
        )
        journal = build_journal(extended_tables, masked_requests, decisions, last_ids)
        previous_links = links
        links = stage(_find_dependencies(requests, journal, last_ids))
    return decisions, journal


def _references_unstored_id(table: str, last_ids: Mapping[str, int]) -> Column:
    return col("kind").isin(*REFERENCING_KINDS[table]) & (
        col(ID_COLUMNS[table]) > last_ids[table]
    )


def _find_dependencies(
    requests: DataFrame, journal: DataFrame, last_ids: Mapping[str, int]
) -> DataFrame:
    """Return one row per reference to a record created earlier in the batch, with the creating turn as `creator`."""

    def unpivot_ids(
        df: DataFrame,
        id_columns: Mapping[str, Column],
        *passthrough_columns: Column | str,
    ) -> DataFrame:
        id_map = create_map(
            *[
                expr
                for table, value in id_columns.items()
                for expr in (lit(table), value)
            ]
        )
        return df.select(
            *passthrough_columns, explode(id_map).alias("table_name", "id")
        ).dropna(subset=["id"])

    referenced_ids = {
        table: when(_references_unstored_id(table, last_ids), col(ID_COLUMNS[table]))
        for table in REFERENCING_KINDS
    }
    issued_ids = unpivot_ids(
        journal,
        {table: col(ID_COLUMNS[table]) for table in referenced_ids},
        col("turn").alias("creator"),
    )
    matches = skew_safe_join(
        unpivot_ids(requests, referenced_ids, "seq", "kind", "turn"),
        issued_ids,
        ["table_name", "id"],
        "inner",
    )
    return matches.filter("creator < turn").select(
        "seq", "kind", "table_name", "creator"
    )


def _find_changed_kinds(links: DataFrame, previous_links: DataFrame) -> list[str]:
    symmetric_diff = (
        links.union(previous_links).groupBy(*links.columns).count().filter("count = 1")
    )
    return [row.kind for row in symmetric_diff.select("kind").distinct().collect()]


def _extended(tables: Tables, new_records: Mapping[str, DataFrame]) -> Tables:
    staged = zip(
        new_records, run_concurrently(tables.spark, stage, new_records.values())
    )
    return tables.replacing(
        **{name: append_rows(tables[name], df) for name, df in staged}
    )


def _nullify_unissued_ids(
    requests: DataFrame, links: DataFrame, last_ids: Mapping[str, int]
) -> DataFrame:
    """Set each id not yet issued as of the request's `turn` to null, so that lookups find no match."""
    with_links = requests.join(
        links.groupBy("seq").agg(collect_set("table_name").alias("linked")),
        "seq",
        "left",
    )

    def mask_unissued_id(table: str) -> Column:
        is_unissued = _references_unstored_id(table, last_ids) & ~is_true(
            array_contains("linked", table)
        )
        return when(~is_unissued, col(ID_COLUMNS[table]))

    return stage(
        with_links.withColumns(
            {ID_COLUMNS[table]: mask_unissued_id(table) for table in REFERENCING_KINDS}
        ).drop("linked")
    )
