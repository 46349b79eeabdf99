"""Purchase contract jobs: payment plans, progress tracking, completion and supplier metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    least,
    lit,
    median,
    when,
)

from hopledger.business import INSTALMENT_DAYS
from hopledger.functions.logic import is_true
from hopledger.functions.money import (
    round_money,
    coalesce_zero,
    overflows_type,
    percent,
    cast_quantity,
)
from hopledger.operators.joins import skew_safe_join
from hopledger.plans import documents, measures
from hopledger.plans.completion import correct_contract_flags, with_completion
from hopledger.plans.measures import CONTRACT_ITEM_KEY, reported_units
from hopledger.plans.outputs import (
    OVERFLOW,
    QUARANTINE_PREFIX,
    publish_changes,
    publish_result,
)
from hopledger.sources.schema import AMOUNT, USD
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, open_tables


def plan_instalments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    due_days: Sequence[int] = INSTALMENT_DAYS,
    copy_tables: bool = True,
) -> DataFrame:
    """Generate equal instalments for every purchase contract that has a positive total but no plan.

    Instalments are due `due_days` after the contract date. Publishes `plan_item` with the new rows appended; rows
    that overflow its amount column are written to `quarantined_plan_item` instead.
    """
    tables = open_tables(spark, source)
    contracts = tables.purchase_contracts(
        "contract_date", col("total_amount_usd").alias("total_usd")
    )
    planned_ids = tables["plan_item"].select("contract_id").distinct()
    unplanned = contracts.filter(col("total_usd") > 0).join(
        planned_ids, "contract_id", "left_anti"
    )
    instalments = documents.instalments(unplanned, due_days)
    is_overflow = overflows_type("amount_usd", USD)
    result = instalments.select(
        "contract_id", "item_no", "due_date", col("amount_usd").cast(AMOUNT)
    )
    publish_changes(
        tables,
        output_dir,
        job="plan_instalments",
        written={
            f"{QUARANTINE_PREFIX}plan_item": result.filter(is_overflow).withColumn(
                "outcome", lit(OVERFLOW)
            )
        },
        added={"plan_item": instalments.filter(~is_overflow)},
        copy_tables=copy_tables,
    )
    return result


def contract_receipt_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Report the received quantity, warehouse count and remaining quantity for each purchase contract item."""
    tables = open_tables(spark, source)
    lines = tables.receipts("contract_id", "warehouse_id", "quantity")
    receipt_totals = lines.groupBy(*CONTRACT_ITEM_KEY).agg(
        F.sum("quantity").alias("received_qty"),
        count("*").alias("receipt_count"),
        count_distinct("warehouse_id").alias("warehouse_count"),
    )
    ordered_items = skew_safe_join(
        tables["contract_item"], tables.purchase_contracts(), "contract_id", "left_semi"
    )
    received_qty = coalesce_zero("received_qty")
    remaining_qty = col("quantity") - received_qty
    progress = (
        when(remaining_qty < 0, "over")
        .when(remaining_qty == 0, "complete")
        .when(received_qty > 0, "partial")
    )
    return ordered_items.join(receipt_totals, CONTRACT_ITEM_KEY, "left").select(
        *CONTRACT_ITEM_KEY,
        col("quantity").alias("ordered_qty"),
        reported_units("received_qty"),
        cast_quantity(remaining_qty).alias("remaining_qty"),
        coalesce_zero("receipt_count").alias("receipt_count"),
        coalesce_zero("warehouse_count").alias("warehouse_count"),
        progress.otherwise("none").alias("progress"),
    )


def contract_payment_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Report the amount paid, last payment date and remaining balance for each purchase contract."""
    tables = open_tables(spark, source)
    grouped_payments = tables.payments("outgoing", "amount", "payment_date").groupBy(
        "contract_id"
    )
    payment_totals = grouped_payments.agg(
        F.sum("amount").alias("paid"),
        count("*").alias("count"),
        F.max("payment_date").alias("last"),
    )
    return (
        tables.purchase_contracts("total_amount_usd")
        .join(payment_totals, "contract_id", "left")
        .select(
            "contract_id",
            "total_amount_usd",
            round_money(coalesce_zero("paid")).alias("paid_usd"),
            round_money(col("total_amount_usd") - coalesce_zero("paid")).alias(
                "remaining_usd"
            ),
            coalesce_zero("count").alias("payment_count"),
            col("last").alias("last_payment_date"),
        )
    )


@removes_staging
def purchase_completion(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Determine which purchase contracts are fully received and paid, and correct their manually set flags.

    Over-delivery of one beer does not offset a shortfall of another, and a contract without items is never received.
    Publishes `contract` with the corrected flags.
    """
    tables = open_tables(spark, source)
    short_item_count = count_if(col("received_qty") < col("ordered_qty"))
    open_items = (
        measures.items_with_receipts(tables)
        .groupBy("contract_id")
        .agg(short_item_count.alias("short_items"))
    )
    progress = (
        tables.purchase_contracts("total_amount_usd", "is_paid", "is_completed")
        .join(open_items, "contract_id", "left")
        .join(measures.paid_per_purchase(tables), "contract_id", "left")
        .select(
            "contract_id",
            "is_paid",
            "is_completed",
            coalesce_zero("short_items").alias("open_items"),
            round_money(coalesce_zero("paid_usd")).alias("paid_usd"),
            is_true(col("short_items") == 0).alias("fully_received"),
            is_true(coalesce_zero("paid_usd") >= col("total_amount_usd")).alias(
                "fully_paid"
            ),
        )
    )
    status = stage(with_completion(progress, goods_done="fully_received"))
    return publish_result(
        status,
        tables,
        output_dir,
        job="purchase_completion",
        written={"contract": correct_contract_flags(tables, status)},
    )


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare breweries by ordered volume, fill rate, contract price compliance and lead time.

    Over-delivery is excluded from the delivered quantity. Lead time runs from the contract date to the first receipt.
    """
    tables = open_tables(spark, source)
    lines = tables.receipts("contract_id", "invoice_date", "quantity", "price_usd")
    ordered_items = tables["contract_item"].withColumnRenamed("quantity", "ordered_qty")
    per_item = (
        skew_safe_join(lines, ordered_items, CONTRACT_ITEM_KEY, "inner")
        .groupBy(*CONTRACT_ITEM_KEY)
        .agg(
            F.sum("quantity").alias("received_qty"),
            count_if(col("price_usd") != col("price")).alias("off_price_lines"),
            F.min("invoice_date").alias("first_receipt"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("ordered_qty", "delivered_qty", "off_price_lines")
    ]
    per_contract = (
        ordered_items.join(per_item, CONTRACT_ITEM_KEY, "left")
        .withColumn(
            "delivered_qty", least("ordered_qty", coalesce_zero("received_qty"))
        )
        .groupBy("contract_id")
        .agg(*sum_exprs, F.min("first_receipt").alias("first_receipt"))
    )
    # The exact median keeps one counter per distinct lead time in days, so its aggregation buffer stays small.
    median_lead_days = median(datediff("first_receipt", "contract_date"))
    per_brewery = (
        tables.purchase_contracts("partner_id", "contract_date")
        .join(per_contract, "contract_id", "left")
        .groupBy("partner_id")
        .agg(
            count("*").alias("contract_count"),
            *sum_exprs,
            median_lead_days.cast("decimal(12,1)").alias("median_lead_days"),
        )
    )
    return (
        tables.breweries()
        .join(per_brewery, "partner_id", "left")
        .select(
            col("partner_id").alias("brewery_id"),
            coalesce_zero("contract_count").alias("contract_count"),
            reported_units("ordered_qty"),
            reported_units("delivered_qty"),
            percent("delivered_qty", "ordered_qty").alias("fill_pct"),
            coalesce_zero("off_price_lines").alias("off_price_lines"),
            "median_lead_days",
        )
    )
