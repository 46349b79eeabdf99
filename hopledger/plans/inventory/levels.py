"""Stock level reports: totals, reconciliation, history, utilization, reordering and backlog allocation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from hopledger.business import PERIOD_START, TODAY, count_period_days
from hopledger.functions.dates import month_index, month_start
from hopledger.functions.money import (
    clamp_non_negative,
    ceiling_ratio,
    round_money,
    coalesce_zero,
    percent,
    rounded_ratio,
    cast_quantity,
)
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.plans import measures
from hopledger.plans.measures import PLAN_ITEM_KEY, STOCK_KEY, reported_units
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, open_tables


def _units_sum(name: str) -> Column:
    return cast_quantity(coalesce_zero(F.sum(name))).alias(name)


def stock_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each beer's total stock, the number of warehouses stocking it and its largest warehouse balance."""
    return (
        open_tables(spark, source)["warehouse_stock"]
        .groupBy("beer_id")
        .agg(
            cast_quantity(F.sum("quantity")).alias("total_stock"),
            count_if(col("quantity") > 0).alias("warehouse_count"),
            F.max("quantity").alias("largest_qty"),
        )
    )


def stock_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find the (warehouse, beer) pairs whose stored balance differs from receipts minus shipments."""
    tables = open_tables(spark, source)
    entries = union_by_name(
        [
            tables.receipts("warehouse_id", "quantity").withColumnRenamed(
                "quantity", "received_qty"
            ),
            tables.shipments("warehouse_id", "quantity").withColumnRenamed(
                "quantity", "shipped_qty"
            ),
            tables["warehouse_stock"].withColumnRenamed("quantity", "stored_qty"),
        ]
    )
    return (
        entries.groupBy(*STOCK_KEY)
        .agg(
            _units_sum("received_qty"),
            _units_sum("shipped_qty"),
            F.max("stored_qty").alias("stored_qty"),
        )
        .withColumn(
            "difference_qty",
            coalesce_zero("stored_qty") - col("received_qty") + col("shipped_qty"),
        )
        .filter("difference_qty != 0")
    )


def month_end_stock(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Reconstruct each beer's month-end stock, from its first movement until today.

    Balances start at 0 and use only receipts and shipments. Months without movements are forward-filled.
    """
    tables = open_tables(spark, source)
    receipts = tables.receipts(
        "invoice_date", "quantity", where=col("invoice_date") <= lit(today)
    )
    shipments = tables.shipments(
        "transfer_date", "quantity", where=col("transfer_date") <= lit(today)
    )
    movements = union_by_name(
        [
            receipts.select(
                "beer_id",
                month_start("invoice_date"),
                col("quantity").alias("received_qty"),
            ),
            shipments.select(
                "beer_id",
                month_start("transfer_date"),
                col("quantity").alias("shipped_qty"),
            ),
        ]
    )
    month_window = Window.partitionBy("beer_id").orderBy("month_start")
    next_active_month = coalesce(
        lead(month_index("month_start")).over(month_window), month_index(lit(today)) + 1
    )
    active_months = (
        movements.groupBy("beer_id", "month_start")
        .agg(_units_sum("received_qty"), _units_sum("shipped_qty"))
        .withColumn(
            "closing_qty",
            F.sum(col("received_qty") - col("shipped_qty")).over(month_window),
        )
        .withColumn("quiet_months", next_active_month - month_index("month_start") - 1)
    )
    is_active = col("months_on") == 0
    return active_months.withColumn(
        "months_on", explode(sequence(lit(0), "quiet_months"))
    ).select(
        "beer_id",
        add_months("month_start", "months_on").alias("month_start"),
        *[
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in ("received_qty", "shipped_qty")
        ],
        "closing_qty",
    )


def warehouse_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Report each warehouse's capacity utilization and its stock value at weighted average purchase cost."""
    tables = open_tables(spark, source)
    unit_cost = rounded_ratio("received_value", "received_qty").alias("unit_cost")
    warehouse_totals = (
        skew_safe_join(
            tables["warehouse_stock"],
            measures.receipts_per_beer(tables).select("beer_id", unit_cost),
            "beer_id",
        )
        .groupBy("warehouse_id")
        .agg(
            F.sum("quantity").alias("stock_qty"),
            count_if(col("quantity") > 0).alias("beer_count"),
            F.sum(col("quantity") * col("unit_cost")).alias("stock_value"),
        )
    )
    return (
        tables["warehouse"]
        .join(warehouse_totals, "warehouse_id", "left")
        .select(
            "warehouse_id",
            reported_units("stock_qty"),
            coalesce_zero("beer_count").alias("beer_count"),
            cast_quantity(col("capacity") - coalesce_zero("stock_qty")).alias(
                "free_qty"
            ),
            percent(coalesce_zero("stock_qty"), "capacity").alias("used_pct"),
            round_money(coalesce_zero("stock_value")).alias("stock_value_rub"),
        )
    )


def reorder_suggestions(
    spark: SparkSession,
    source: Source,
    *,
    period_start: date = PERIOD_START,
    today: date = TODAY,
    cover_days: int = 90,
) -> DataFrame:
    """Suggest reorder quantities so that stock plus open orders last `cover_days` at the period's daily sales rate."""
    period_days = count_period_days(period_start, today)
    tables = open_tables(spark, source)
    shipments = tables.shipments(
        "quantity", where=col("transfer_date").between(lit(period_start), lit(today))
    )
    open_contracts = tables.purchase_contracts("is_completed").filter(
        ~col("is_completed")
    )
    on_order = skew_safe_join(
        measures.items_with_receipts(tables), open_contracts, "contract_id", "left_semi"
    ).select(
        "beer_id",
        clamp_non_negative(col("ordered_qty") - col("received_qty")).alias(
            "on_order_qty"
        ),
    )
    stock = tables["warehouse_stock"].withColumnRenamed("quantity", "total_stock")
    positions = (
        union_by_name(
            [shipments.withColumnRenamed("quantity", "qty_sold"), stock, on_order]
        )
        .groupBy("beer_id")
        .agg(*map(_units_sum, ("qty_sold", "total_stock", "on_order_qty")))
    )
    scaled_shortfall = (
        col("qty_sold") * cover_days
        - (col("total_stock") + col("on_order_qty")) * period_days
    )
    return (
        tables["beer"]
        .select("beer_id", "brewery_id")
        .join(positions, "beer_id")
        .withColumn("suggested_qty", ceiling_ratio(scaled_shortfall, period_days))
        .filter("qty_sold > 0 AND suggested_qty > 0")
    )


def allocate_stock_to_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each beer's stock to its open planned deliveries in due date order and report any shortfall.

    Open quantities are derived from shipments, not from the manually set flags. Undated deliveries come last.
    """
    tables = open_tables(spark, source)
    backlog = stage(
        measures.deliveries_with_shipments(tables)
        .select(
            *PLAN_ITEM_KEY,
            "beer_id",
            "due_date",
            cast_quantity(col("quantity") - col("shipped_qty")).alias("open_qty"),
            isnull("due_date").alias("undated"),
        )
        .filter("beer_id IS NOT NULL AND open_qty > 0")
    )
    priority_order = Ordering.of(
        backlog, ["beer_id"], ["undated", "due_date", *PLAN_ITEM_KEY]
    )
    backlog_with_stock = skew_safe_join(
        with_running_aggregates(backlog, priority_order, asked=running_sum("open_qty")),
        measures.stock_per_beer(tables),
        "beer_id",
    )
    available_qty = clamp_non_negative(
        col("total_stock") - col("asked") + col("open_qty")
    )
    allocated_qty = least("open_qty", available_qty)
    return backlog_with_stock.select(
        *PLAN_ITEM_KEY,
        "beer_id",
        "due_date",
        "open_qty",
        allocated_qty.alias("allocated_qty"),
        (col("open_qty") - allocated_qty).alias("short_qty"),
    )
