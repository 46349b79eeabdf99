"""Incrementally maintain a table of daily sales per beer as new shipments arrive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from hopledger.functions.money import shipment_line_amount
from hopledger.operators.joins import skew_safe_join
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.tables import Source, Tables, open_tables

BASE_LOAD_CUTOFF = datetime(2026, 9, 1, tzinfo=UTC)

# If all lines for a key are deleted, its row remains with a line count of 0.
DAILY_KEY = ["beer_id", "transfer_date"]
DAILY_BEER_SALES = StoredTable(
    "daily_beer_sales",
    "beer_id long, transfer_date date, line_count long, qty_sold decimal(38,3), sales_rub decimal(38,5), "
    "first_entry timestamp, last_entry timestamp",
    key=tuple(DAILY_KEY),
)
ADDITIVE_MEASURES = ("line_count", "qty_sold", "sales_rub")

# Shipment files already included in the totals. All rows share one key, so each merge replaces the whole list.
MERGED_FILES = StoredTable(
    "merged_file",
    "table_name string, path string, bytes long, modified timestamp",
    key=("table_name",),
)


def _aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    deduplicated_lines = lines.select(
        "document_id", *DAILY_KEY, "quantity", "actual_price", "recorded_at"
    ).distinct()
    return deduplicated_lines.groupBy(*DAILY_KEY).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("qty_sold"),
        F.sum(shipment_line_amount()).alias("sales_rub"),
        F.min("recorded_at").alias("first_entry"),
        F.max("recorded_at").alias("last_entry"),
    )


def merge_new_files(store: IncrementalStore, tables: Tables) -> None:
    """Recompute the totals for every (beer, date) key found in shipment files that have not been merged yet.

    Changes are detected by file rather than by `recorded_at`, so back-dated lines are included, and duplicates of
    merged lines are not double-counted. If a merged file is missing, lines may have been deleted, so every stored
    key is recomputed. Only changed rows are upserted.
    """
    lines = tables["transfer_line"]
    stored_totals = store.read(DAILY_BEER_SALES)
    mtime_column = "_metadata.file_modification_time"
    file_metadata = lines.select(
        lit("transfer_line"), "_metadata.file_path", "_metadata.file_size", mtime_column
    )
    merged_files = store.read(MERGED_FILES)
    current_files = stage(file_metadata.toDF(*merged_files.columns).distinct())
    (min_new_mtime,) = (
        current_files.subtract(merged_files).agg(unix_micros(F.min("modified"))).first()
    )
    has_missing_files = not merged_files.subtract(current_files).isEmpty()
    if min_new_mtime is None and not has_missing_files:
        return

    # Filtering on file metadata lets Spark prune whole files.
    incoming_keys = lines.filter(
        col(mtime_column) >= timestamp_micros(lit(min_new_mtime).cast("long"))
    ).select(*DAILY_KEY)
    affected_keys = stage(
        (
            incoming_keys.union(stored_totals.select(*DAILY_KEY))
            if has_missing_files
            else incoming_keys
        ).distinct()
    )
    (min_date,) = affected_keys.agg(F.min("transfer_date")).first()
    recomputed_totals = _aggregate_daily_sales(
        skew_safe_join(
            lines.filter(col("transfer_date") >= lit(min_date)),
            affected_keys,
            DAILY_KEY,
            "left_semi",
        )
    )
    totals = affected_keys.join(recomputed_totals, DAILY_KEY, "left").fillna(
        0, subset=["line_count"]
    )
    store.commit(
        {
            DAILY_BEER_SALES: totals.subtract(
                store.read(DAILY_BEER_SALES, affected_keys)
            ),
            MERGED_FILES: current_files,
        }
    )


def merge_late_sales(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    base_before: datetime = BASE_LOAD_CUTOFF,
) -> DataFrame:
    """Merge new and late-arriving shipments into the stored daily sales per beer.

    An empty store is first initialised from the lines recorded before `base_before`. Returns the merged table, where
    `merge_action` indicates whether the later lines 'inserted' a row, 'updated' it or left it 'unchanged'.
    """
    tables = open_tables(spark, source)
    store = IncrementalStore(spark, resolve_output_folder(spark, output_dir))
    cutoff = lit(base_before if base_before.tzinfo else base_before.replace(tzinfo=UTC))
    if not store.notes:
        base_totals = _aggregate_daily_sales(
            tables["transfer_line"].filter(col("recorded_at") < cutoff)
        )
        store.commit(
            {DAILY_BEER_SALES: base_totals, MERGED_FILES: store.read(MERGED_FILES)}
        )
    with temporary_tables(spark):
        merge_new_files(store, tables)
    merge_action = when(col("last_entry") < cutoff, "unchanged").when(
        col("first_entry") >= cutoff, "inserted"
    )
    daily_sales = store.read(DAILY_BEER_SALES).filter("line_count > 0")
    return daily_sales.select(
        *DAILY_KEY,
        *ADDITIVE_MEASURES,
        merge_action.otherwise("updated").alias("merge_action"),
    )
