"""Store shipment lines in layouts optimised for report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from hopledger.business import PERIOD_START
from hopledger.functions.dates import month_start
from hopledger.plans import measures
from hopledger.plans.maintenance.contract_layout import (
    SALES_BY_CONTRACT,
    ContractLayout,
)
from hopledger.plans.measures import reported_units, sales_rub, sales_totals
from hopledger.sources.releases import find_latest_release_with, read_published
from hopledger.sources.tables import Source, Tables, open_tables

SALES_BY_MONTH = "sales_by_month"
RECENT_SALES = "recent_sales"
LAYOUTS = (RECENT_SALES, SALES_BY_MONTH, SALES_BY_CONTRACT)

CLUSTER_ORDER = ("month_start", "transfer_date", "document_id", "beer_id")
EXTRACT_COLUMNS = (
    "document_id",
    "beer_id",
    "transfer_date",
    "contract_id",
    "venue_id",
    "quantity",
    "actual_price",
)


def cluster_sales_by_month(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated shipment lines clustered by date and document, and return a summary per month.

    Publishes `sales_by_month`, partitioned by month with files sorted by date, document and beer. Range
    partitioning keeps file sizes even, so a high-volume month gets more files rather than larger ones.
    """
    tables = open_tables(spark, source)
    lines = tables.shipments().select("*", month_start("transfer_date"))
    clustered_lines = lines.repartitionByRange(*CLUSTER_ORDER).sortWithinPartitions(
        *CLUSTER_ORDER
    )
    with tables.publishing(output_dir, job="cluster_sales_by_month") as release:
        stored_lines = release.write(
            SALES_BY_MONTH, clustered_lines, partition_by=["month_start"]
        )
    monthly_totals = stored_lines.groupBy("month_start").agg(
        count("*").alias("line_count"),
        count_distinct("document_id").alias("document_count"),
        F.min("transfer_date").alias("first_date"),
        F.max("transfer_date").alias("last_date"),
        *sales_totals(),
    )
    summary_columns = ("line_count", "document_count", "first_date", "last_date")
    return monthly_totals.select(
        "month_start", *summary_columns, reported_units("qty_sold"), sales_rub()
    )


def read_sales_between(
    spark: SparkSession, output_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the lines written by `cluster_sales_by_month` in an inclusive date range, using partition pruning."""
    partition_filter = col("month_start").between(
        lit(start_date.replace(day=1)), lit(end_date)
    )
    date_filter = col("transfer_date").between(lit(start_date), lit(end_date))
    return (
        read_published(spark, output_dir, SALES_BY_MONTH)
        .filter(partition_filter & date_filter)
        .drop("month_start")
    )


def write_recent_sales_extract(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period_start: date = PERIOD_START,
) -> DataFrame:
    """Publish and return `recent_sales`, the deduplicated shipment lines since `period_start` with their venue.

    The extract has only the columns that the stock and customer reports need. `venue_id` is null for lines without
    a delivery contract.
    """
    tables = open_tables(spark, source)
    lines = tables.shipments(
        "transfer_date",
        "contract_id",
        "quantity",
        "actual_price",
        where=measures.shipped_since(period_start),
    )
    extract = measures.with_venue_id(lines, tables, "left").select(*EXTRACT_COLUMNS)
    metadata = {"job": "write_recent_sales_extract", "period_start": str(period_start)}
    return tables.publish(output_dir, {RECENT_SALES: extract}, **metadata).read(
        RECENT_SALES
    )


def read_sales_since(
    tables: Tables, period_start: date, layout_dir: str | None, *columns: str
) -> DataFrame:
    """Read deduplicated shipment lines since `period_start`, with at least the given `columns` of `EXTRACT_COLUMNS`.

    Reads the source tables if `layout_dir` is None. Otherwise reads the snapshot written there by
    `cluster_sales_by_month`, `write_recent_sales_extract` or `store_sales_by_contract`. Snapshots are already
    deduplicated, which avoids a full shuffle.
    """
    in_period = measures.shipped_since(period_start)
    if layout_dir is None:
        source_columns = [
            "contract_id" if name == "venue_id" else name for name in columns
        ]
        lines = tables.shipments(*source_columns, where=in_period)
    elif RECENT_SALES in (
        release := find_latest_release_with(tables.spark, layout_dir, *LAYOUTS)
    ):
        if period_start < date.fromisoformat(release.notes["period_start"]):
            raise ValueError(
                f"the extract in {layout_dir} lacks the sales before {release.notes['period_start']}"
            )
        return release.read(RECENT_SALES).filter(in_period)
    elif SALES_BY_CONTRACT in release:
        lines = (
            ContractLayout(release).lines_with_venue()
            if "venue_id" in columns
            else release.read(SALES_BY_CONTRACT)
        )
        return lines.filter(in_period)
    else:
        lines = release.read(SALES_BY_MONTH).filter(
            in_period & (col("month_start") >= period_start.replace(day=1))
        )
    return (
        measures.with_venue_id(lines, tables, "left")
        if "venue_id" in columns
        else lines
    )
