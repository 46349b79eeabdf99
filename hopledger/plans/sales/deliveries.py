"""Completion and punctuality reports for delivery plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, lit

from hopledger.business import TODAY
from hopledger.functions.dates import month_start
from hopledger.functions.logic import is_true
from hopledger.functions.money import sum_where
from hopledger.operators.changes import update_rows
from hopledger.operators.joins import skew_safe_join
from hopledger.plans import measures
from hopledger.plans.completion import correct_contract_flags, with_completion
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.plans.outputs import publish_result
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, open_tables


@removes_staging
def delivery_completion(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Determine which delivery contracts are fully shipped and paid, and correct their manually set flags.

    A plan item is shipped once its beer's shipments reach its quantity, and paid once any incoming payment
    references it. A contract without a plan is neither. Publishes `contract` and `plan_item` with corrected flags.
    """
    tables = open_tables(spark, source)
    is_shipped = is_true(isnotnull("beer_id") & (col("shipped_qty") >= col("quantity")))
    items = stage(
        measures.deliveries_with_shipments(tables)
        .join(measures.paid_plan_items(tables, "incoming"), PLAN_ITEM_KEY, "left")
        .select(
            *PLAN_ITEM_KEY,
            is_shipped.alias("is_completed"),
            isnotnull("first_payment_date").alias("is_paid"),
        )
    )
    item_counts = items.groupBy("contract_id").agg(
        count("*").alias("plan_items"),
        count_if("is_completed").alias("shipped_items"),
        count_if("is_paid").alias("paid_items"),
    )
    planned_count = col("plan_items")
    contracts = (
        tables.delivery_contracts("is_paid", "is_completed")
        .join(item_counts, "contract_id", "left")
        .fillna(0)
    )
    progress = contracts.withColumns(
        {
            "fully_shipped": (planned_count > 0)
            & (col("shipped_items") == planned_count),
            "fully_paid": (planned_count > 0) & (col("paid_items") == planned_count),
        }
    )
    status = with_completion(progress, goods_done="fully_shipped")
    corrected_tables = {
        "contract": correct_contract_flags(tables, status),
        "plan_item": update_rows(
            tables["plan_item"], items.drop("is_paid"), PLAN_ITEM_KEY
        ),
    }
    return publish_result(
        status, tables, output_dir, job="delivery_completion", written=corrected_tables
    )


def delivery_punctuality(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Count the on-time, late and open deliveries due by today, per sales manager and month.

    A delivery is fulfilled on the day its cumulative shipped quantity reaches the planned quantity.
    """
    tables = open_tables(spark, source)
    item_key = [*PLAN_ITEM_KEY, "beer_id"]
    has_positive_qty = col("quantity") > 0
    due_deliveries = tables.planned_deliveries(
        "beer_id", "quantity", "due_date"
    ).filter(has_positive_qty & isnotnull("beer_id") & (col("due_date") <= lit(today)))
    shipment_lines = tables.shipments(
        *item_key,
        "transfer_date",
        "quantity",
        where=has_positive_qty & (col("transfer_date") <= lit(today)),
    )
    # Pre-aggregate to one row per item and day, so the number of days bounds the rows per key in the window and join.
    daily_totals = shipment_lines.groupBy(*item_key, "transfer_date").agg(
        F.sum("quantity").alias("that_day")
    )
    daily_totals = daily_totals.withColumn(
        "so_far",
        F.sum("that_day").over(Window.partitionBy(*item_key).orderBy("transfer_date")),
    )

    key_conditions = [col(f"due.{name}") == col(f"day.{name}") for name in item_key]
    is_fulfillment_day = (col("so_far") >= col("quantity")) & (
        col("so_far") - col("that_day") < col("quantity")
    )
    delivery_delays = (
        due_deliveries.alias("due")
        .join(daily_totals.alias("day"), [*key_conditions, is_fulfillment_day], "left")
        .select(
            "due.contract_id",
            month_start("due_date"),
            datediff("transfer_date", "due_date").alias("delay"),
        )
    )
    delay = col("delay")
    return (
        skew_safe_join(
            delivery_delays,
            tables.delivery_contracts("manager_id"),
            "contract_id",
            "inner",
        )
        .groupBy("manager_id", "month_start")
        .agg(
            count("*").alias("due_items"),
            count_if(delay <= 0).alias("on_time_items"),
            count_if(delay > 0).alias("late_items"),
            count_if(delay.isNull()).alias("open_items"),
            sum_where(delay > 0, delay).alias("total_days_late"),
        )
    )
