"""Allocate customer prepayments to planned deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    sort_array,
)

from hopledger.functions.money import round_money
from hopledger.operators.drawing import allocate_supplies_in_order
from hopledger.operators.joins import skew_safe_join
from hopledger.plans.measures import CONTRACT_ITEM_KEY, PLAN_ITEM_KEY
from hopledger.plans.outputs import publish_result
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, open_tables


@removes_staging
def allocate_prepayments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Allocate customer payment amounts, oldest payment first, to the planned deliveries that they reference.

    The amount due for a delivery is quantity times contract price, where both are positive. A payment is applied to its
    deliveries in item number order, producing a row for each with `allocated_rub` and `owed_after_rub`. Any remainder
    is an extra row with a null `item_no`, and does not carry over. Publishes the allocations to deliveries as
    `payment_allocation`, and the deliveries with an outstanding balance as `unpaid_delivery`.
    """
    tables = open_tables(spark, source)
    deliveries_df = tables.planned_deliveries("beer_id", "quantity").filter(
        "quantity > 0"
    )
    priced_df = skew_safe_join(
        deliveries_df,
        tables["contract_item"].filter("price > 0").drop("quantity"),
        CONTRACT_ITEM_KEY,
        "inner",
    )
    amounts_due_df = stage(
        priced_df.select(
            *PLAN_ITEM_KEY, round_money(col("quantity") * col("price")).alias("due_rub")
        )
    )

    payments_df = tables.payments("incoming", "payment_date", "amount", "item_nos")
    payment_items_df = payments_df.select(
        "payment_id", "contract_id", explode("item_nos").alias("item_no")
    )
    # The collected set is a subset of the payment's existing `item_nos` array, so its size is bounded.
    grouped_items = skew_safe_join(
        payment_items_df,
        amounts_due_df.select(*PLAN_ITEM_KEY),
        PLAN_ITEM_KEY,
        "left_semi",
    ).groupBy("payment_id")
    eligible_items_df = grouped_items.agg(
        sort_array(collect_set("item_no")).alias("visits")
    )
    demands_df = payments_df.drop("item_nos").join(
        eligible_items_df, "payment_id", "left"
    )
    allocations_df = allocate_supplies_in_order(
        demands_df.withColumnsRenamed({"contract_id": "pool", "amount": "need"}),
        amounts_due_df.toDF("pool", "supply", "left"),
        ["payment_date", "payment_id"],
        every_visit=True,
    ).select(
        "payment_id",
        col("supply").cast("int").alias("item_no"),
        col("pool").alias("contract_id"),
        round_money("taken").alias("allocated_rub"),
        round_money("left_after").alias("owed_after_rub"),
    )

    matched_df = allocations_df.filter(isnotnull("item_no"))
    balances_df = amounts_due_df.join(
        matched_df.groupBy(*PLAN_ITEM_KEY).agg(
            F.min("owed_after_rub").alias("owed_rub")
        ),
        PLAN_ITEM_KEY,
        "left",
    )
    unpaid_df = balances_df.withColumn(
        "owed_rub", coalesce("owed_rub", "due_rub")
    ).filter("owed_rub > 0")
    return publish_result(
        allocations_df,
        tables,
        output_dir,
        job="allocate_prepayments",
        written={"payment_allocation": matched_df, "unpaid_delivery": unpaid_df},
    )
