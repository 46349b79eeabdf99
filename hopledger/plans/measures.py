"""Aggregations and lookups shared by several jobs. Intermediate amounts are not rounded."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lag, lit

from hopledger.functions.money import (
    shipment_line_amount,
    round_money,
    coalesce_zero,
    cast_quantity,
)
from hopledger.operators.joins import skew_safe_join
from hopledger.sources.tables import Tables

CONTRACT_ITEM_KEY = ["contract_id", "beer_id"]
PLAN_ITEM_KEY = ["contract_id", "item_no"]
STOCK_KEY = ["warehouse_id", "beer_id"]


def shipped_since(start_date: date) -> Column:
    """Return a filter for shipments on or after `start_date`. There is no upper bound, so post-dated lines match."""
    return col("transfer_date") >= lit(start_date)


def sales_totals() -> list[Column]:
    """Return the aggregate expressions for `sales` (unrounded) and `qty_sold` over shipment lines."""
    return [
        F.sum(shipment_line_amount()).alias("sales"),
        F.sum("quantity").alias("qty_sold"),
    ]


def sales_rub() -> Column:
    """Return `sales` rounded to the nearest kopeck for reporting, with nulls replaced by 0."""
    return round_money(coalesce_zero("sales")).alias("sales_rub")


def reported_units(column_name: str) -> Column:
    """Cast a quantity column for reporting, with nulls replaced by 0."""
    return cast_quantity(coalesce_zero(column_name)).alias(column_name)


def stock_per_beer(tables: Tables) -> DataFrame:
    """Return `total_stock` per beer across all warehouses."""
    return (
        tables["warehouse_stock"]
        .groupBy("beer_id")
        .agg(F.sum("quantity").alias("total_stock"))
    )


def sales_per_beer(tables: Tables, where: Column | None = None) -> DataFrame:
    """Aggregate shipment lines into `sales`, `qty_sold`, `line_count` and `price_sum` per beer."""
    lines = tables.shipments("quantity", "actual_price", where=where)
    return lines.groupBy("beer_id").agg(
        *sales_totals(),
        count("*").alias("line_count"),
        F.sum("actual_price").alias("price_sum")
    )


def receipts_per_beer(tables: Tables) -> DataFrame:
    """Return `received_qty` and `received_value` (roubles) per beer. Value over quantity is the weighted unit cost."""
    lines = tables.receipts("quantity", "price_rub")
    return lines.groupBy("beer_id").agg(
        F.sum("quantity").alias("received_qty"),
        F.sum(col("quantity") * col("price_rub")).alias("received_value"),
    )


def items_with_receipts(tables: Tables) -> DataFrame:
    """Return every contract item with its `ordered_qty`, `price` and `received_qty` to date."""
    received_totals = (
        tables.receipts("contract_id", "quantity")
        .groupBy(*CONTRACT_ITEM_KEY)
        .agg(F.sum("quantity").alias("got"))
    )
    items = (
        tables["contract_item"]
        .withColumnRenamed("quantity", "ordered_qty")
        .join(received_totals, CONTRACT_ITEM_KEY, "left")
    )
    return items.withColumn("received_qty", coalesce_zero("got")).drop("got")


def contract_values(tables: Tables) -> DataFrame:
    """Return `items_value` for each contract that has items, in the contract's currency."""
    items_value = F.sum(col("quantity") * col("price"))
    return (
        tables["contract_item"]
        .groupBy("contract_id")
        .agg(items_value.alias("items_value"))
    )


def paid_per_purchase(tables: Tables) -> DataFrame:
    """Return `paid_usd` for each contract that has outgoing payments."""
    return (
        tables.payments("outgoing", "amount")
        .groupBy("contract_id")
        .agg(F.sum("amount").alias("paid_usd"))
    )


def paid_plan_items(tables: Tables, kind: str) -> DataFrame:
    """Return the plan items referenced by payments of the given `kind`, with their `first_payment_date`."""
    payment_items = tables.payments(
        kind, "payment_date", explode("item_nos").alias("item_no")
    )
    return payment_items.groupBy(*PLAN_ITEM_KEY).agg(
        F.min("payment_date").alias("first_payment_date")
    )


def deliveries_with_shipments(tables: Tables) -> DataFrame:
    """Return every planned delivery with its `shipped_qty` to date, counting only the planned beer."""
    lines = tables.shipments(*PLAN_ITEM_KEY, "quantity")
    shipped_totals = lines.groupBy(*PLAN_ITEM_KEY, "beer_id").agg(
        F.sum("quantity").alias("shipped_qty")
    )
    planned_deliveries = tables.planned_deliveries("beer_id", "quantity", "due_date")
    return planned_deliveries.join(
        shipped_totals, [*PLAN_ITEM_KEY, "beer_id"], "left"
    ).withColumn("shipped_qty", coalesce_zero("shipped_qty"))


def with_venue_id(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add the `venue_id` of each row's delivery contract. The default inner join drops unmatched rows."""
    return skew_safe_join(
        df,
        tables.delivery_contracts(col("partner_id").alias("venue_id")),
        "contract_id",
        how,
    )


def venue_purchases(
    tables: Tables, *columns: str | Column, before: date | None = None
) -> DataFrame:
    """Return `venue_id` with the given shipment `columns`, for queries that ignore quantity and frequency.

    Rows are deduplicated per contract before the join to reduce the shuffle, so a venue may still have duplicates.
    """
    lines = tables["transfer_line"].filter(col("quantity") > 0)
    if before:
        lines = lines.filter(col("transfer_date") < lit(before))
    return with_venue_id(lines.select("contract_id", *columns).distinct(), tables).drop(
        "contract_id"
    )


def daily_venue_sales(tables: Tables, where: Column) -> DataFrame:
    """Return `sales` and `qty_sold` per venue and `transfer_date`."""
    lines = tables.shipments(
        "contract_id", "transfer_date", "quantity", "actual_price", where=where
    )
    return (
        with_venue_id(lines, tables)
        .groupBy("venue_id", "transfer_date")
        .agg(*sales_totals())
    )


def with_gap_days(daily_df: DataFrame) -> DataFrame:
    """Add `gap_days`, the days since the venue's previous row. One row per day keeps window partitions bounded."""
    previous_date = lag("transfer_date").over(
        Window.partitionBy("venue_id").orderBy("transfer_date")
    )
    return daily_df.withColumn("gap_days", datediff("transfer_date", previous_date))
