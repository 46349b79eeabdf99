"""Publish the management reports as one consistent set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from hopledger.business import PERIOD_START, TODAY
from hopledger.functions.money import coalesce_zero, cast_quantity
from hopledger.operators.joins import union_by_name
from hopledger.plans.reports import management
from hopledger.sources.tables import Source, open_tables

INPUT_TABLES = (
    "beer",
    "partner",
    "warehouse_stock",
    "contract",
    "contract_item",
    "plan_item",
    "payment",
    "invoice_line",
    "transfer_line",
)

# The column summed for each report's control total, which lets consumers verify completeness.
CONTROL_COLUMNS = {
    "stock_cover": "qty_sold",
    "product_profitability": "qty_sold",
    "payables_calendar": "overdue_rub",
    "product_supply_profile": "total_stock",
    "customer_activity": "qty_sold",
}


def publish_report_pack(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period_start: date = PERIOD_START,
    today: date = TODAY,
) -> DataFrame:
    """Publish all five management reports atomically, and return a row count and control total for each.

    Each report is written to its own folder with its row order preserved. The pack becomes visible only when
    all five are written, so an interrupted run is safe to retry.
    """
    tables = open_tables(spark, source).verified(*INPUT_TABLES)
    reports = {
        "stock_cover": management.stock_cover(
            spark, tables, period_start=period_start, today=today
        ),
        "product_profitability": management.product_profitability(spark, tables),
        "payables_calendar": management.payables_calendar(spark, tables, today=today),
        "product_supply_profile": management.product_supply_profile(spark, tables),
        "customer_activity": management.customer_activity(
            spark, tables, period_start=period_start
        ),
    }
    date_metadata = {"period_start": str(period_start), "today": str(today)}
    release = tables.publish(
        output_dir, reports, job="publish_report_pack", **date_metadata
    )
    control_values = union_by_name(
        release.read(name).select(
            lit(name).alias("report_name"), cast_quantity(column).alias("figure")
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    report_names = spark.range(1).select(
        explode(lit(list(CONTROL_COLUMNS))).alias("report_name")
    )
    return (
        union_by_name([control_values, report_names])
        .groupBy("report_name")
        .agg(
            count("figure").alias("row_count"),
            coalesce_zero(F.sum("figure")).alias("control_total"),
        )
    )
