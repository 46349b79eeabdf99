"""Incremental sales aggregates over a stream of shipment lines, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from hopledger.business import PAUSE_DAYS
from hopledger.functions.dates import utc_date
from hopledger.functions.logic import is_true
from hopledger.functions.money import shipment_line_amount, coalesce_zero
from hopledger.operators.joins import union_by_name
from hopledger.plans import measures
from hopledger.plans.measures import sales_rub
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.tables import Source, Tables, open_tables
from hopledger.streaming.runtime import StreamJob, build_store_job, stream_table

LINE_KEY = ["document_id", "beer_id"]
ENTRY_DEADLINE_DAYS = 30

DAILY_SALES = StoredTable(
    "daily_warehouse_sales",
    "warehouse_id long, transfer_date date, line_count long, qty_sold decimal(38,3), sales decimal(38,5), "
    "late_lines long",
    key=("warehouse_id", "transfer_date"),
)
LATE_LINES = StoredTable(
    "late_line",
    "document_id long, beer_id long, contract_id long, item_no int, warehouse_id long, sales_manager_id long, "
    "transfer_date date, quantity decimal(12,3), actual_price decimal(14,2), recorded_at timestamp",
)
BUYING_SESSIONS = StoredTable(
    "buying_spell",
    "venue_id long, first_date date, last_date date, line_count long, sales decimal(38,5)",
    key=("venue_id",),
)


def build_daily_sales_job(
    lines: DataFrame, folder: str, deadline_days: int = ENTRY_DEADLINE_DAYS
) -> StreamJob:
    """Build a job that aggregates lines by warehouse and day, and routes late lines to a separate table."""
    store = IncrementalStore(lines.sparkSession, folder)
    is_late = datediff(utc_date("recorded_at"), "transfer_date") > deadline_days
    metrics = {
        "line_count": (~is_late).cast("int"),
        "qty_sold": when(~is_late, col("quantity")),
        "sales": when(~is_late, shipment_line_amount()),
        "late_lines": is_late.cast("int"),
    }

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        combined = union_by_name(
            [batch.withColumns(metrics), store.read(DAILY_SALES, among=batch)]
        )
        totals = combined.groupBy(*DAILY_SALES.key).agg(
            *[coalesce_zero(F.sum(name)).alias(name) for name in metrics]
        )
        return {DAILY_SALES: totals, LATE_LINES: batch.filter(is_late)}

    def read_result() -> DataFrame:
        return store.read(DAILY_SALES).select(
            *DAILY_SALES.key, "line_count", "qty_sold", sales_rub(), "late_lines"
        )

    return build_store_job(
        lines.dropDuplicates(LINE_KEY), store, process_batch, read_result
    )


def stream_daily_sales(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deadline_days: int = ENTRY_DEADLINE_DAYS
) -> DataFrame:
    """Upsert sales per warehouse and day into `daily_warehouse_sales`, and return that table.

    A line recorded more than `deadline_days` after its shipment counts only towards `late_lines`, and is written to
    `late_line`. Lateness depends on the line's own dates, not on processing time.
    """
    lines = stream_table(open_tables(spark, source), "transfer_line")
    return build_daily_sales_job(
        lines, resolve_output_folder(spark, output_dir), deadline_days
    ).catch_up()


def _merge_sessions(intervals: DataFrame, pause_days: int) -> DataFrame:
    """Merge each venue's date intervals that overlap or are at most `pause_days` apart."""
    venue_window = Window.partitionBy("venue_id").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        venue_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = is_true(datediff("first_date", prev_max_date) > pause_days)
    return (
        intervals.withColumn("opens_spell", is_new_session.cast("int"))
        .withColumn("spell", F.sum("opens_spell").over(venue_window))
        .groupBy("venue_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("line_count").alias("line_count"),
            F.sum("sales").alias("sales"),
        )
    )


def customer_spells(
    lines: DataFrame, tables: Tables, folder: str, pause_days: int = PAUSE_DAYS
) -> StreamJob:
    """Build a job that sessionizes lines by venue. Lines are pre-aggregated by day to bound the window size."""
    store = IncrementalStore(tables.spark, folder)

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        day = col("transfer_date")
        daily_sales = (
            measures.with_venue_id(batch, tables)
            .groupBy("venue_id", day.alias("first_date"), day.alias("last_date"))
            .agg(
                count("*").alias("line_count"),
                F.sum(shipment_line_amount()).alias("sales"),
            )
        )
        return {
            BUYING_SESSIONS: _merge_sessions(
                union_by_name(
                    [daily_sales, store.read(BUYING_SESSIONS, among=daily_sales)]
                ),
                pause_days,
            )
        }

    def read_result() -> DataFrame:
        return store.read(BUYING_SESSIONS).select(
            "venue_id", "first_date", "last_date", "line_count", sales_rub()
        )

    projected = lines.select(
        *LINE_KEY, "contract_id", "transfer_date", "quantity", "actual_price"
    )
    return build_store_job(
        projected.dropDuplicates(LINE_KEY), store, process_batch, read_result
    )


def stream_customer_spells(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pause_days: int = PAUSE_DAYS
) -> DataFrame:
    """Maintain each venue's buying sessions in `buying_spell`, and return that table.

    A gap of more than `pause_days` ends a session. A backdated line may extend a session or merge two.
    """
    tables = open_tables(spark, source)
    lines = stream_table(tables, "transfer_line")
    return customer_spells(
        lines, tables, resolve_output_folder(spark, output_dir), pause_days
    ).catch_up()
