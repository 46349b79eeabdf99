"""Month-end financial position: inventory value, receivables and payables.

A contract or a beer has rows only for the months in which it has activity. Each row holds a delta to the company's
totals, and the deltas are summed cumulatively by month, which avoids expanding every key to every month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lag,
    last_day,
    lit,
    sequence,
    when,
)

from hopledger.business import TODAY
from hopledger.functions.dates import month_index
from hopledger.functions.money import (
    clamp_non_negative,
    shipment_line_amount,
    round_money,
    coalesce_zero,
    rounded_ratio,
)
from hopledger.operators.joins import union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.plans.catalogue.prices import get_effective_rates
from hopledger.sources.scratch import stage, stage_result
from hopledger.sources.tables import Source, open_tables

TOTAL_COLUMNS = (
    "stock_rub",
    "receivable_rub",
    "prepaid_rub",
    "payable_usd",
    "advanced_usd",
)


def month_end_position(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Compute closing stock value, receivables and payables for every month from the first entry through `today`.

    Balances are computed per contract, so one partner's debt never offsets another's advance. Stock is valued at each
    beer's weighted average purchase cost to date. Net dollar payables are converted at the last rate posted by month end.
    """
    tables = open_tables(spark, source)
    cutoff_date = last_day(lit(today))

    def select_entries(
        df: DataFrame, date_col: str, key_col: str, **values: Column
    ) -> DataFrame:
        value_cols = [value.alias(name) for name, value in values.items()]
        return df.filter(col(date_col) <= cutoff_date).select(
            key_col, last_day(date_col).alias("month_end"), *value_cols
        )

    def get_payment_entries(kind: str) -> DataFrame:
        payments_df = tables.payments(kind, "payment_date", "amount")
        return select_entries(
            payments_df, "payment_date", "contract_id", due=-col("amount")
        )

    def compute_total_deltas() -> DataFrame:
        quantity = col("quantity")
        due = col("due")
        received = col("received")
        receipts_df = stage(
            tables.receipts(
                "contract_id", "invoice_date", "quantity", "price_usd", "price_rub"
            )
        )
        shipments_df = stage(
            tables.shipments("contract_id", "transfer_date", "quantity", "actual_price")
        )
        payable_entries = [
            select_entries(
                receipts_df,
                "invoice_date",
                "contract_id",
                due=quantity * col("price_usd"),
            ),
            get_payment_entries("outgoing"),
        ]
        receivable_entries = [
            select_entries(
                shipments_df, "transfer_date", "contract_id", due=shipment_line_amount()
            ),
            get_payment_entries("incoming"),
        ]
        stock_entries = [
            select_entries(
                receipts_df,
                "invoice_date",
                "beer_id",
                received=quantity,
                cost=quantity * col("price_rub"),
            ),
            select_entries(shipments_df, "transfer_date", "beer_id", shipped=quantity),
        ]
        stock_value = when(
            received > 0,
            clamp_non_negative(received - col("shipped"))
            * rounded_ratio("cost", received),
        )
        delta_dfs = [
            _compute_monthly_deltas(
                stock_entries, stock_rub=coalesce_zero(stock_value)
            ),
            _compute_monthly_deltas(
                receivable_entries,
                receivable_rub=clamp_non_negative(due),
                prepaid_rub=clamp_non_negative(-due),
            ),
            _compute_monthly_deltas(
                payable_entries,
                payable_usd=clamp_non_negative(due),
                advanced_usd=clamp_non_negative(-due),
            ),
        ]
        return (
            union_by_name(delta_dfs)
            .groupBy("month_end")
            .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
        )

    deltas_df = stage_result(spark, compute_total_deltas)
    first_month_df = deltas_df.agg(F.min("month_end").alias("first"))
    month_offsets_df = first_month_df.withColumn(
        "months",
        explode(sequence(lit(0), month_index(cutoff_date) - month_index("first"))),
    )
    months_df = month_offsets_df.select(
        last_day(add_months("first", "months")).alias("month_end")
    )
    rates_df = get_effective_rates(tables, months_df.toDF("day")).selectExpr(
        "day AS month_end", "posting.rate AS exchange_rate"
    )
    calendar_df = months_df.join(deltas_df, "month_end", "left").join(
        rates_df, "month_end"
    )
    cumulative_df = with_running_aggregates(
        calendar_df,
        Ordering.uncut(calendar_df, [], ["month_end"]),
        **{name: running_sum(name) for name in TOTAL_COLUMNS}
    )
    closing_balances_df = cumulative_df.select(
        "month_end",
        *[round_money(name).alias(name) for name in TOTAL_COLUMNS],
        "exchange_rate"
    )
    net_payable = round_money(
        (col("payable_usd") - col("advanced_usd")) * col("exchange_rate")
    )
    return closing_balances_df.withColumn("net_payable_rub", net_payable).orderBy(
        "month_end"
    )


def _compute_monthly_deltas(
    entry_dfs: list[DataFrame], **balances: Column
) -> DataFrame:
    """Compute the monthly change in each key's `balances`, which are expressions over its entries' cumulative sums."""
    entries_df = union_by_name(entry_dfs)
    key_col, _, *value_cols = entries_df.columns
    monthly_df = entries_df.groupBy(key_col, "month_end").agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in value_cols]
    )
    month_window = Window.partitionBy(key_col).orderBy("month_end")
    balances_df = monthly_df.withColumns(
        {name: F.sum(name).over(month_window) for name in value_cols}
    ).withColumns(balances)
    return balances_df.select(
        "month_end",
        *[
            (col(name) - coalesce_zero(lag(name).over(month_window))).alias(name)
            for name in balances
        ]
    )
