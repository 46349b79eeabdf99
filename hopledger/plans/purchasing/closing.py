"""Compute the dates on which purchase contracts were received, paid and closed.

A contract is modelled as a set of obligations: one per ordered beer and one for its total amount. Entries may be
negative, so a fulfilled obligation can reopen, and a contract closes only on a day when all are fulfilled at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from hopledger.functions.logic import is_true
from hopledger.functions.money import (
    clamp_non_negative,
    round_money,
    coalesce_zero,
    sum_where,
    cast_quantity,
)
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.sources.tables import Tables

OBLIGATION_KEY = ["contract_id", "is_payment", "beer_id"]

# Sentinel `beer_id` for payments. The column is part of the obligation key, so it cannot be null.
NO_BEER_ID = 0


def build_purchase_entries(invoice_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Union invoice lines and outgoing payments as `id`, obligation key, `day` and `amount`. Supports streaming."""
    outgoing = payments.filter(col("kind") == "outgoing")
    entry_dfs = (
        invoice_lines.select(
            "invoice_id",
            "contract_id",
            lit(False),
            "beer_id",
            "invoice_date",
            cast_quantity("quantity"),
        ),
        outgoing.select(
            "payment_id",
            "contract_id",
            lit(True),
            lit(NO_BEER_ID),
            "payment_date",
            cast_quantity("amount"),
        ),
    )
    return union_by_name(
        df.toDF("id", *OBLIGATION_KEY, "day", "amount") for df in entry_dfs
    )


def build_purchase_obligations(tables: Tables) -> DataFrame:
    """Return each purchase contract's obligations with the amount `needed`. A null total is never fulfilled."""
    purchases = tables.purchase_contracts("total_amount_usd")
    items = skew_safe_join(
        tables["contract_item"], purchases, "contract_id", "left_semi"
    )
    obligation_dfs = (
        items.select("contract_id", lit(False), "beer_id", cast_quantity("quantity")),
        purchases.select(
            "contract_id", lit(True), lit(NO_BEER_ID), cast_quantity("total_amount_usd")
        ),
    )
    return union_by_name(df.toDF(*OBLIGATION_KEY, "needed") for df in obligation_dfs)


def evaluate_purchase_completion(
    obligations: DataFrame, daily_amounts: DataFrame
) -> DataFrame:
    """Return one completion row per contract in `obligations`, given the `amount` per obligation and `day`.

    Reports the first dates the contract was received, paid and both, the excess quantity received, and the USD amount
    dated after it was paid. Each window partition has one row per day, so its size is bounded by the date range.
    """
    # Obligation rows have a null day, so they sort first and set the initial open state before any entry.
    obligation_window = Window.partitionBy(*OBLIGATION_KEY).orderBy("day")
    surplus = coalesce_zero(F.sum("amount").over(obligation_window)) - F.max(
        "needed"
    ).over(obligation_window)
    states = union_by_name(
        [obligations.withColumn("is_term", lit(True)), daily_amounts]
    ).withColumns(
        {
            "open": (
                is_true(F.max("is_term").over(obligation_window))
                & ~is_true(surplus >= 0)
            ).cast("int"),
            "excess": clamp_non_negative(surplus),
        }
    )
    deltas = states.withColumns(
        {
            name: col(name) - coalesce_zero(lag(name).over(obligation_window))
            for name in ("open", "excess")
        }
    )

    is_payment = col("is_payment")
    contract_window = Window.partitionBy("contract_id").orderBy("day")
    daily_totals = deltas.groupBy("contract_id", "day").agg(
        count("is_term").alias("terms"),
        sum_where(~is_payment, "open").alias("open_items"),
        sum_where(is_payment, "open").alias("open_totals"),
        sum_where(~is_payment, "excess").alias("excess"),
        sum_where(is_payment, "amount").alias("paid"),
    )
    daily_totals = daily_totals.withColumns(
        {
            name: F.sum(name).over(contract_window)
            for name in ("terms", "open_items", "open_totals")
        }
    )
    is_received = (col("terms") > 1) & (col("open_items") == 0)
    is_paid = col("open_totals") == 0

    def min_day_where(condition: Column) -> Column:
        return F.min(when(condition, col("day")))

    daily_status = daily_totals.filter("terms > 0").withColumn(
        "paid_since", min_day_where(is_paid).over(contract_window)
    )
    return daily_status.groupBy("contract_id").agg(
        min_day_where(is_received).alias("received_on"),
        min_day_where(is_paid).alias("paid_on"),
        min_day_where(is_received & is_paid).alias("closed_on"),
        cast_quantity(F.sum("excess")).alias("excess_qty"),
        round_money(sum_where(col("day") > col("paid_since"), "paid")).alias(
            "paid_after_usd"
        ),
    )
