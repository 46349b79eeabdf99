"""Apply the receipt, payment and stock rules to a stream of requests.

Requests are processed in arrival order: by micro-batch, then by `seq` within a batch. Each micro-batch runs through
the same operators as the batch job, starting from the persisted state, so a skewed contract or stock key is still
spread over many tasks. Keyed Python state would confine it to one. Instead, the state and the source table aggregates
are bucketed by key, and a micro-batch reads only the buckets of the invoices, contracts and stock keys that it
references.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by

from hopledger.functions.logic import is_true
from hopledger.functions.money import coalesce_zero
from hopledger.operators.changes import update_rows
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ledger import compute_floored_balances
from hopledger.plans.inventory.movements import is_movement
from hopledger.plans.measures import CONTRACT_ITEM_KEY, STOCK_KEY, items_with_receipts
from hopledger.plans.outputs import filter_accepted
from hopledger.plans.requests.receiving import (
    LINE_FIELDS,
    decide_lines,
    get_invoice_headers,
    get_invoiced_beers,
)
from hopledger.plans.requests.settlement import (
    PAYMENT_FIELDS,
    decide_payments,
    get_purchase_accounts,
)
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, Tables, open_tables
from hopledger.streaming.feed import DEFAULT_BATCHES, replay_in_order
from hopledger.streaming.runtime import StreamJob
from hopledger.streaming.state import build_deduplicated_job, init_opening_state

# Opening state, derived from the source tables.
INVOICES = StoredTable(
    "invoice",
    "invoice_id long, contract_id long, warehouse_id long, invoice_date date",
    key=("invoice_id",),
)
INVOICED_BEERS = StoredTable(
    "invoiced_beer", "invoice_id long, beer_id long", key=("invoice_id", "beer_id")
)
ORDERED_ITEMS = StoredTable(
    "ordered_item",
    "contract_id long, beer_id long, ordered_qty decimal(12,3), received_qty decimal(38,3)",
    key=tuple(CONTRACT_ITEM_KEY),
)
OPENING_ACCOUNTS = StoredTable(
    "opening_account",
    "contract_id long, total_amount_usd decimal(14,2), is_paid boolean, paid_usd decimal(38,2)",
    key=("contract_id",),
)
INSTALMENTS = StoredTable(
    "instalment",
    "contract_id long, item_no int, kind string",
    key=("contract_id", "item_no"),
)
EMPLOYEES = StoredTable("employee", "employee_id long", key=("employee_id",))
OPENING_STOCK = StoredTable(
    "opening_stock",
    "warehouse_id long, beer_id long, quantity decimal(12,3)",
    key=tuple(STOCK_KEY),
)

# Decision outputs and the state carried between micro-batches.
ADMITTED_TOTALS = StoredTable(
    "admitted_total",
    "contract_id long, beer_id long, received_qty decimal(38,3)",
    key=tuple(CONTRACT_ITEM_KEY),
)
LINE_DECISIONS = StoredTable(
    "line_decision",
    "seq long, contract_id long, beer_id long, reason string, received_after decimal(38,3)",
)
ADMITTED_LINES = StoredTable(
    "admitted_line",
    "invoice_id long, beer_id long, contract_id long, warehouse_id long, invoice_date date, "
    "quantity decimal(12,3), price_usd decimal(12,2), price_rub decimal(14,2), recorded_at timestamp",
    key=("invoice_id", "beer_id"),
)
PAYMENT_DECISIONS = StoredTable(
    "payment_decision",
    "seq long, contract_id long, reason string, paid_usd decimal(38,2), settles boolean",
)
CONTRACT_ACCOUNTS = StoredTable(
    "contract_account",
    "contract_id long, paid_usd decimal(38,2), is_paid boolean",
    key=("contract_id",),
)
STOCK_BALANCES = StoredTable(
    "stock_balance",
    "warehouse_id long, beer_id long, balance decimal(38,3), movement_count long, short_issues long, last_seq long",
    key=("warehouse_id", "beer_id"),
)


def receipt_guard(requests: DataFrame, tables: Tables, folder: str) -> StreamJob:
    """Build a job that accepts or rejects incoming invoice lines. Previously accepted lines count as received."""
    store = IncrementalStore(tables.spark, folder)
    existing_lines = get_invoiced_beers(tables)
    opening_tables = {
        INVOICES: get_invoice_headers(existing_lines),
        INVOICED_BEERS: existing_lines.select(*INVOICED_BEERS.key).distinct(),
        ORDERED_ITEMS: items_with_receipts(tables),
    }
    opening_state = init_opening_state(
        tables, folder, ["invoice_line", "contract_item"], opening_tables
    )
    total_received = F.sum("received_qty").alias("received_qty")

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        headers = opening_state.read(INVOICES, among=batch)
        admitted_keys = store.read(ADMITTED_LINES, among=batch).select(
            *INVOICED_BEERS.key
        )
        invoiced = union_by_name(
            [headers, opening_state.read(INVOICED_BEERS, among=batch), admitted_keys]
        )
        item_keys = stage(
            skew_safe_join(batch, headers, "invoice_id", "inner").select(
                *CONTRACT_ITEM_KEY
            )
        )
        prior_totals = store.read(ADMITTED_TOTALS, among=item_keys)
        by_item = union_by_name(
            [opening_state.read(ORDERED_ITEMS, among=item_keys), prior_totals]
        ).groupBy(*CONTRACT_ITEM_KEY)
        items = by_item.agg(F.max("ordered_qty").alias("ordered_qty"), total_received)

        decisions = stage(decide_lines(batch, invoiced, items))
        accepted = filter_accepted(decisions).withColumnRenamed(
            "quantity", "received_qty"
        )
        totals = (
            union_by_name([prior_totals, accepted])
            .groupBy(*CONTRACT_ITEM_KEY)
            .agg(total_received)
        )
        return {
            LINE_DECISIONS: decisions,
            ADMITTED_LINES: filter_accepted(decisions),
            ADMITTED_TOTALS: totals,
        }

    return build_deduplicated_job(
        requests,
        col("kind") == "line",
        LINE_FIELDS,
        store,
        process_batch,
        LINE_DECISIONS,
    )


def payment_settlement(requests: DataFrame, tables: Tables, folder: str) -> StreamJob:
    """Build a job that accepts or rejects incoming supplier payments. A settled contract rejects all later ones."""
    store = IncrementalStore(tables.spark, folder)
    opening_tables = {
        OPENING_ACCOUNTS: get_purchase_accounts(tables),
        INSTALMENTS: tables.instalments("kind"),
        EMPLOYEES: tables["employee"],
    }
    opening_state = init_opening_state(
        tables, folder, ["contract", "payment", "plan_item", "employee"], opening_tables
    )

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        opening_accounts, instalments, employees = (
            opening_state.read(table, among=batch) for table in opening_tables
        )
        accounts = update_rows(
            opening_accounts, store.read(CONTRACT_ACCOUNTS, among=batch), "contract_id"
        )
        decisions = stage(
            decide_payments(
                tables.replacing(plan_item=instalments, employee=employees),
                batch,
                accounts,
            )
        )
        by_contract = filter_accepted(decisions).groupBy("contract_id")
        updates = by_contract.agg(
            F.max("paid_usd").alias("paid_usd"), bool_or("settles").alias("is_paid")
        )
        return {PAYMENT_DECISIONS: decisions, CONTRACT_ACCOUNTS: updates}

    return build_deduplicated_job(
        requests,
        col("kind") == "payment",
        PAYMENT_FIELDS,
        store,
        process_batch,
        PAYMENT_DECISIONS,
    )


def stock_balance(requests: DataFrame, tables: Tables, folder: str) -> StreamJob:
    """Build a job that maintains the balance of each stock key with movements, starting from `warehouse_stock`."""
    store = IncrementalStore(tables.spark, folder)
    opening_state = init_opening_state(
        tables, folder, ["warehouse_stock"], {OPENING_STOCK: tables["warehouse_stock"]}
    )

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        opening_stock = opening_state.read(OPENING_STOCK, among=batch)
        prior_balances = store.read(STOCK_BALANCES, among=batch)
        stock_by_key = union_by_name([opening_stock, prior_balances]).groupBy(
            *STOCK_KEY
        )
        opening_balances = stock_by_key.agg(
            coalesce(F.max("balance"), F.max("quantity")).alias("opening")
        )
        ledger = compute_floored_balances(
            batch.withColumnRenamed("quantity", "delta"),
            opening_balances,
            STOCK_KEY,
            ["seq"],
        )
        is_short = (col("delta") < 0) & ~is_true(
            col("balance_before") + col("delta") >= 0
        )
        entries = ledger.select(
            *STOCK_KEY,
            col("balance_after").alias("balance"),
            lit(1).alias("movement_count"),
            is_short.cast("int").alias("short_issues"),
            col("seq").alias("last_seq"),
            col("seq").alias("seq_in_batch"),
        )
        balances_by_key = union_by_name([prior_balances, entries]).groupBy(*STOCK_KEY)
        return {
            STOCK_BALANCES: balances_by_key.agg(
                max_by("balance", "seq_in_batch").alias("balance"),
                *[
                    coalesce_zero(F.sum(name)).alias(name)
                    for name in ("movement_count", "short_issues")
                ],
                F.max("last_seq").alias("last_seq"),
            )
        }

    return build_deduplicated_job(
        requests,
        is_movement(),
        [*STOCK_KEY, "quantity"],
        store,
        process_batch,
        STOCK_BALANCES,
    )


def stream_receipt_guard(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Accept or reject invoice lines as they arrive, using the rules of `admit_receipt_lines`.

    Replays the stored requests in order, appends each decision to `line_decision` and returns that table.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    return replay_in_order(
        tables,
        "line",
        folder,
        batches,
        lambda feed: receipt_guard(feed, tables, folder),
    )


def stream_payment_settlement(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Accept or reject supplier payments as they arrive, using the rules of `settle_payments`.

    Replays the stored requests in order, appends each decision to `payment_decision` and returns that table.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    return replay_in_order(
        tables,
        "payment",
        folder,
        batches,
        lambda feed: payment_settlement(feed, tables, folder),
    )


def stream_stock_balance(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Update warehouse balances from a stream of movements, using the rules of `stock_ledger`.

    Replays the stored requests in order, upserts into `stock_balance` and returns that table. `short_issues`
    counts the stock issues whose requested quantity exceeded the available balance.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    return replay_in_order(
        tables,
        "move",
        folder,
        batches,
        lambda feed: stock_balance(feed, tables, folder),
    )
