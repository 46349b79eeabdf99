"""Financial reports for management and accounting."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    isnull,
    lit,
    when,
)

from hopledger.business import TODAY
from hopledger.functions.dates import month_start
from hopledger.functions.money import shipment_line_amount, round_money, coalesce_zero
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.sources.tables import Source, open_tables

# Maximum days overdue per aging bucket, inclusive; anything older falls into OLDEST_AGING_BUCKET.
AGING_BUCKETS = {"not_due": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGING_BUCKET = "over_90"


def _money_sum(name: str) -> Column:
    return round_money(coalesce_zero(F.sum(name))).alias(name)


def monthly_financials(spark: SparkSession, source: Source) -> DataFrame:
    """Build the monthly financial report in roubles: cash in and out, goods received and sales.

    Outgoing payments are converted at their own exchange rate. Those without one are excluded from the totals and
    counted in `unrated_payments`.
    """
    tables = open_tables(spark, source)
    cash_in_df = tables.payments(
        "incoming", month_start("payment_date"), col("amount").alias("cash_in_rub")
    )
    cash_out_df = tables.payments(
        "outgoing",
        month_start("payment_date"),
        (col("amount") * col("exchange_rate")).alias("cash_out_rub"),
        isnull("exchange_rate").alias("unrated"),
    )
    receipts_df = tables.receipts("invoice_date", "quantity", "price_rub").select(
        month_start("invoice_date"),
        (col("quantity") * col("price_rub")).alias("received_rub"),
    )
    sales_df = tables.shipments("transfer_date", "quantity", "actual_price").select(
        month_start("transfer_date"), shipment_line_amount().alias("sales_rub")
    )
    monthly_df = (
        union_by_name([cash_in_df, cash_out_df, receipts_df, sales_df])
        .groupBy("month_start")
        .agg(
            *map(
                _money_sum, ("cash_in_rub", "cash_out_rub", "received_rub", "sales_rub")
            ),
            count_if("unrated").alias("unrated_payments"),
        )
        .withColumn("net_cash_rub", col("cash_in_rub") - col("cash_out_rub"))
    )
    month_ordering = Ordering.uncut(monthly_df, [], ["month_start"])
    return with_running_aggregates(
        monthly_df, month_ordering, cumulative_cash_rub=running_sum("net_cash_rub")
    ).select(
        "month_start",
        "cash_in_rub",
        "cash_out_rub",
        "net_cash_rub",
        "cumulative_cash_rub",
        "received_rub",
        "sales_rub",
        "unrated_payments",
    )


def payables_aging(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Aggregate each supplier's outstanding payables into aging buckets by days overdue.

    Each payment up to `today` is applied in full to the first instalment it references. An overpayment of
    one instalment does not carry over to another.
    """
    tables = open_tables(spark, source)
    payments_df = tables.payments(
        "outgoing", get("item_nos", 0).alias("item_no"), "amount", "payment_date"
    )
    paid_df = (
        payments_df.filter(col("payment_date") <= lit(today))
        .groupBy(*PLAN_ITEM_KEY)
        .agg(F.sum("amount").alias("paid"))
    )
    outstanding_df = (
        tables.instalments("due_date", "amount_usd")
        .dropna()
        .join(paid_df, PLAN_ITEM_KEY, "left")
        .withColumn("open_usd", col("amount_usd") - coalesce_zero("paid"))
        .filter(col("open_usd") > 0)
    )
    overdue_days = datediff(lit(today), "due_date")
    aging_bucket = coalesce(
        *[
            when(overdue_days <= max_days, name)
            for name, max_days in AGING_BUCKETS.items()
        ],
        lit(OLDEST_AGING_BUCKET),
    )
    contracts_df = tables.purchase_contracts(
        col("partner_id").alias("brewery_id"), "exchange_rate"
    )
    return (
        skew_safe_join(outstanding_df, contracts_df, "contract_id", "inner")
        .withColumn("open_rub", col("open_usd") * col("exchange_rate"))
        .groupBy("brewery_id", aging_bucket.alias("age_band"))
        .agg(
            count("*").alias("instalment_count"),
            _money_sum("open_usd"),
            _money_sum("open_rub"),
        )
    )


def exchange_gain_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the realised FX gain in roubles, negative for a loss, from paying at a rate other than the contract's.

    Returns one row per supplier and payment month. Payments and contracts without a positive rate are excluded.
    """
    tables = open_tables(spark, source)
    payments_df = tables.payments(
        "outgoing", "payment_date", "amount", "exchange_rate"
    ).filter("exchange_rate > 0")
    contracts_df = tables.purchase_contracts(
        col("partner_id").alias("brewery_id"), col("exchange_rate").alias("agreed_rate")
    ).filter("agreed_rate > 0")
    return (
        skew_safe_join(payments_df, contracts_df, "contract_id", "inner")
        .groupBy("brewery_id", month_start("payment_date"))
        .agg(
            count("*").alias("payment_count"),
            round_money(F.sum("amount")).alias("paid_usd"),
            round_money(F.sum(col("amount") * col("agreed_rate"))).alias(
                "contracted_rub"
            ),
            round_money(F.sum(col("amount") * col("exchange_rate"))).alias("paid_rub"),
        )
        .withColumn("gain_rub", col("contracted_rub") - col("paid_rub"))
    )
