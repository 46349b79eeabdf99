"""Track purchase contract completion from streams of receipts and payments.

Entries may arrive out of order, and a backdated entry can change a contract's closing date. Daily totals are therefore
stored per contract, and each micro-batch re-evaluates the affected contracts from those totals alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.operators.changes import update_rows
from hopledger.operators.joins import union_by_name
from hopledger.plans.purchasing.closing import (
    OBLIGATION_KEY,
    evaluate_purchase_completion,
    build_purchase_entries,
    build_purchase_obligations,
)
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, Tables, open_tables
from hopledger.streaming.runtime import StreamJob, build_store_job, stream_table
from hopledger.streaming.state import init_opening_state

TERMS = StoredTable(
    "purchase_term",
    "contract_id long, is_payment boolean, beer_id long, needed decimal(38,3)",
    key=("contract_id",),
)
SEEN_ENTRIES = StoredTable(
    "seen_entry",
    "is_payment boolean, id long, beer_id long",
    key=("is_payment", "id", "beer_id"),
)
DAILY_TOTALS = StoredTable(
    "purchase_day",
    "contract_id long, is_payment boolean, beer_id long, day date, amount decimal(38,3)",
    key=("contract_id",),
)
CLOSINGS = StoredTable(
    "purchase_closing",
    "contract_id long, received_on date, paid_on date, closed_on date, "
    "excess_qty decimal(38,3), paid_after_usd decimal(38,2)",
    key=("contract_id",),
)


def purchase_closing(
    lines: DataFrame, payments: DataFrame, tables: Tables, folder: str
) -> StreamJob:
    """Build a job that maintains purchase contract closing dates. Drops duplicates, but never late data."""
    store = IncrementalStore(tables.spark, folder)
    obligations = build_purchase_obligations(tables)
    initial_closings = evaluate_purchase_completion(
        obligations, store.read(DAILY_TOTALS).limit(0)
    )
    opening_state = init_opening_state(
        tables,
        folder,
        ["contract", "contract_item"],
        {TERMS: obligations, CLOSINGS: initial_closings},
    )

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        new_entries = stage(
            batch.distinct().join(
                store.read(SEEN_ENTRIES, among=batch),
                list(SEEN_ENTRIES.key),
                "left_anti",
            )
        )
        grouped = union_by_name(
            [store.read(DAILY_TOTALS, among=new_entries), new_entries]
        ).groupBy(*OBLIGATION_KEY, "day")
        daily_totals = stage(grouped.agg(F.sum("amount").alias("amount")))
        closings = evaluate_purchase_completion(
            opening_state.read(TERMS, among=new_entries), daily_totals
        )
        return {
            SEEN_ENTRIES: new_entries,
            DAILY_TOTALS: daily_totals,
            CLOSINGS: closings,
        }

    def read_result() -> DataFrame:
        return update_rows(
            opening_state.read(CLOSINGS), store.read(CLOSINGS), "contract_id"
        )

    return build_store_job(
        build_purchase_entries(lines, payments), store, process_batch, read_result
    )


def stream_purchase_closing(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute each purchase contract's closing date from streams of receipts and payments, ignoring its stored flags.

    A contract is received on the first day by which all its items have arrived, paid on the first day by which its
    total is reached, and closed on the first day on which both hold. `excess_qty` is the quantity received beyond the
    order, and `paid_after_usd` is the amount paid on later days. Upserts changed contracts into `purchase_closing`,
    and returns all contracts.
    """
    tables = open_tables(spark, source)
    lines = stream_table(tables, "invoice_line")
    payments = stream_table(tables, "payment")
    return purchase_closing(
        lines, payments, tables, resolve_output_folder(spark, output_dir)
    ).catch_up()
