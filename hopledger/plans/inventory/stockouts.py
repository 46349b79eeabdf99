"""Stockout periods per warehouse and beer, derived from receipts and shipments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    lag,
    lead,
    lit,
    max_by,
)

from hopledger.business import TODAY
from hopledger.functions.money import clamp_non_negative, coalesce_zero, cast_quantity
from hopledger.operators.joins import union_by_name
from hopledger.plans.measures import STOCK_KEY
from hopledger.sources.tables import Source, open_tables


def stockout_spells(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Find each stockout period per warehouse and beer, with its duration and the quantity shipped without stock.

    Balances start at 0 and use lines with a positive quantity up to today. Within a day, receipts are applied before
    shipments, and any shortfall is not carried forward. A stockout runs from a day that closes at 0 to the next day
    with a positive closing balance. An ongoing stockout has a null `restock_date` and its duration includes today.
    """
    tables = open_tables(spark, source)

    def get_signed_movements(table_name: str, date_col: str, sign: int) -> DataFrame:
        is_eligible = (col("quantity") > 0) & (col(date_col) <= lit(today))
        lines = tables.unique_rows(
            table_name, "warehouse_id", date_col, "quantity", where=is_eligible
        )
        return lines.select(
            *STOCK_KEY,
            col(date_col).alias("day"),
            (sign * col("quantity")).alias("net")
        )

    movements = union_by_name(
        [
            get_signed_movements("invoice_line", "invoice_date", 1),
            get_signed_movements("transfer_line", "transfer_date", -1),
        ]
    )
    # Aggregating to one row per day bounds the window partition size. The cumulative shortfall is the negated
    # running minimum of the unclamped balance, floored at 0.
    running_window = Window.partitionBy(*STOCK_KEY).orderBy("day")
    daily_balances = (
        movements.groupBy(*STOCK_KEY, "day")
        .agg(F.sum("net").alias("net"))
        .withColumn("plain", F.sum("net").over(running_window))
        .withColumn("lacked", clamp_non_negative(-F.min("plain").over(running_window)))
        .withColumn("in_stock", col("plain") + col("lacked") > 0)
        .withColumns(
            {
                "spell": count_if("in_stock").over(running_window),
                "shortfall": col("lacked")
                - coalesce_zero(lag("lacked").over(running_window)),
                "next_day": lead("day").over(running_window),
            }
        )
    )
    stockout_groups = daily_balances.filter("NOT in_stock").groupBy(*STOCK_KEY, "spell")
    start_date = F.min("day")
    restock_date = max_by("next_day", "day")
    return stockout_groups.agg(
        start_date.alias("start_date"),
        restock_date.alias("restock_date"),
        datediff(coalesce(restock_date, date_add(lit(today), 1)), start_date).alias(
            "days_out"
        ),
        cast_quantity(F.sum("shortfall")).alias("shortfall_qty"),
    ).drop("spell")
