"""Join a stream of shipments with a stream of customer payments.

Spark's built-in stream-stream join processes all rows of a key in one task and, without a watermark, never evicts
them from the state store. Instead, both sides are persisted in tables and each micro-batch is joined to them, which
lets adaptive query execution split a skewed contract. The rows are partitioned by month, so a batch reads only the
partitions that can match, scans them once, and keeps only the rows for its own contracts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, explode, lit, trunc

from hopledger.functions.dates import month_start
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, open_tables
from hopledger.streaming.runtime import StreamJob, build_store_job, stream_table

PREPAYMENT_WINDOW_DAYS = 180

# A shipment line is identified by its document and beer, a paid plan item by its payment and item number.
DEDUP_KEY = ["is_payment", "id", "part"]

SEEN_ROWS = StoredTable(
    "seen_row",
    "is_payment boolean, id long, part long, contract_id long, item_no int, day date, month_start date",
    partition_by=("month_start",),
)
MATCHES = StoredTable(
    "prepayment_match",
    "document_id long, beer_id long, payment_id long, contract_id long, item_no int, days_ahead int",
)


def _union_lines_and_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    payment_items = payments.filter(col("kind") == "incoming").withColumn(
        "item_no", explode("item_nos")
    )
    sides = (
        lines.select(
            lit(False), "document_id", "beer_id", *PLAN_ITEM_KEY, "transfer_date"
        ),
        payment_items.select(
            lit(True),
            "payment_id",
            col("item_no").cast("long"),
            *PLAN_ITEM_KEY,
            "payment_date"
        ),
    )
    return union_by_name(
        side.toDF(*DEDUP_KEY, *PLAN_ITEM_KEY, "day") for side in sides
    ).dropna()


def _match_prepayments(
    line_source: DataFrame, payment_source: DataFrame, window_days: int
) -> DataFrame:
    lines = line_source.filter("NOT is_payment").withColumnsRenamed(
        {"id": "document_id", "part": "beer_id"}
    )
    payments = (
        payment_source.filter("is_payment")
        .select(*PLAN_ITEM_KEY, "id", "day")
        .toDF(*PLAN_ITEM_KEY, "payment_id", "paid")
    )
    joined = skew_safe_join(lines, payments, PLAN_ITEM_KEY, "inner").withColumn(
        "days_ahead", datediff("day", "paid")
    )
    return joined.filter(col("days_ahead").between(0, window_days))


def _in_match_window(batch: DataFrame, window_days: int) -> Column:
    start, end = batch.agg(
        date_sub(F.min("day"), window_days), date_add(F.max("day"), window_days)
    ).first()
    start = lit(start).cast("date")
    end = lit(end).cast("date")
    return col("month_start").between(trunc(start, "month"), end) & col("day").between(
        start, end
    )


def build_prepayment_match_job(
    lines: DataFrame,
    payments: DataFrame,
    folder: str,
    window_days: int = PREPAYMENT_WINDOW_DAYS,
) -> StreamJob:
    """Build a job that appends a match as soon as both the shipment line and its payment have arrived."""
    store = IncrementalStore(lines.sparkSession, folder)

    def process_batch(batch: DataFrame) -> dict[StoredTable, DataFrame]:
        in_window = (
            store.read(SEEN_ROWS)
            .filter(_in_match_window(batch, window_days))
            .drop("month_start")
        )
        seen_rows = stage(
            skew_safe_join(
                in_window,
                batch.select("contract_id").distinct(),
                "contract_id",
                "left_semi",
            )
        )
        new_rows = stage(batch.distinct().join(seen_rows, DEDUP_KEY, "left_anti"))
        matches = [
            _match_prepayments(
                new_rows, union_by_name([new_rows, seen_rows]), window_days
            ),
            _match_prepayments(seen_rows, new_rows, window_days),
        ]
        return {
            SEEN_ROWS: new_rows.select("*", month_start("day")),
            MATCHES: union_by_name(matches),
        }

    return build_store_job(
        _union_lines_and_payments(lines, payments),
        store,
        process_batch,
        lambda: store.read(MATCHES),
    )


def stream_prepayment_match(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    window_days: int = PREPAYMENT_WINDOW_DAYS
) -> DataFrame:
    """Match shipments with the customer payments that cover them, regardless of arrival order.

    A payment covers a line if it lists the line's plan item and is dated up to `window_days` before it.
    Appends each match once to `prepayment_match`, and returns that table.
    """
    tables = open_tables(spark, source)
    lines = stream_table(tables, "transfer_line")
    payments = stream_table(tables, "payment")
    return build_prepayment_match_job(
        lines, payments, resolve_output_folder(spark, output_dir), window_days
    ).catch_up()
