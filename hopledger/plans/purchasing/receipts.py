"""Goods receipt totals and price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct

from hopledger.functions.money import round_money_half_even
from hopledger.operators.joins import skew_safe_join
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import (
    running_last,
    with_running_aggregates,
    running_sum,
)
from hopledger.sources.schema import AMOUNT
from hopledger.sources.tables import Source, open_tables


def invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Total each goods receipt and report the difference between converting its USD total and converting per unit.

    `total_rub` uses the purchase contract's exchange rate and is null if there is none. Rounding is half-even.
    """
    tables = open_tables(spark, source)
    lines = tables.receipts("contract_id", "quantity", "price_usd", "price_rub")
    totals = lines.groupBy("invoice_id", "contract_id").agg(
        count("*").alias("line_count"),
        round_money_half_even(F.sum(col("quantity") * col("price_usd"))).alias(
            "total_usd"
        ),
        round_money_half_even(F.sum(col("quantity") * col("price_rub"))).alias(
            "lines_rub"
        ),
    )
    total_rub = round_money_half_even(col("total_usd") * col("exchange_rate"))
    return skew_safe_join(
        totals, tables.purchase_contracts("exchange_rate"), "contract_id"
    ).select(
        "invoice_id",
        "contract_id",
        "line_count",
        "total_usd",
        total_rub.alias("total_rub"),
        "lines_rub",
        (total_rub - col("lines_rub")).alias("difference_rub"),
    )


def receipt_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each beer's receipts by date in both directions, with the price change and days since the previous one."""
    tables = open_tables(spark, source)
    lines = tables.receipts("invoice_date", "price_usd")
    ranked = with_running_aggregates(
        lines,
        Ordering.of(
            tables["invoice_line"], ["beer_id"], ["invoice_date", "invoice_id"]
        ),
        rank_from_first=running_sum(lit(1)),
        previous=running_last(
            struct("invoice_date", "price_usd"), include_current=False
        ),
    )
    return skew_safe_join(
        ranked, lines.groupBy("beer_id").count(), "beer_id", "inner"
    ).select(
        "beer_id",
        "invoice_id",
        "invoice_date",
        "price_usd",
        "rank_from_first",
        (col("count") + 1 - col("rank_from_first")).alias("rank_from_last"),
        (col("price_usd") - col("previous.price_usd"))
        .cast(AMOUNT)
        .alias("price_change_usd"),
        datediff("invoice_date", "previous.invoice_date").alias("days_since_previous"),
    )
