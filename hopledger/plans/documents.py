"""Build the source table rows that record a completed purchase or sale.

Used for both booked orders and generated test data. DataFrames may have extra columns; they are
conformed to the table schemas when they are published.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, lit, posexplode, sequence

from hopledger.business import INSTALMENT_DAYS
from hopledger.functions.money import round_money_half_even
from hopledger.functions.pricing import instalment_amount, convert_usd_to_rub

INVOICE_HEADER_COLUMNS = (
    "invoice_id",
    "contract_id",
    "warehouse_id",
    "invoice_date",
    "total_usd",
    "total_rub",
)


def instalments(
    contracts_df: DataFrame, due_days: Sequence[int] = INSTALMENT_DAYS
) -> DataFrame:
    """Build a schedule of equal instalments for contracts with a `contract_date` and a `total_usd`."""
    exploded_df = contracts_df.select(
        "*", posexplode(lit(list(due_days))).alias("_position", "_days")
    )
    return exploded_df.withColumns(
        {
            "item_no": col("_position") + 1,
            "kind": lit("instalment"),
            "due_date": date_add("contract_date", "_days"),
            "amount_usd": instalment_amount("total_usd", len(due_days)),
        }
    ).drop("_position", "_days")


def _build_closed_contracts(orders_df: DataFrame, kind: str) -> DataFrame:
    return orders_df.withColumns(
        {"kind": lit(kind), "is_paid": lit(True), "is_completed": lit(True)}
    )


def build_purchase_rows(
    orders_df: DataFrame,
    lines_df: DataFrame,
    payment_date: Column,
    purchase_type: Column,
) -> dict[str, DataFrame]:
    """Build the contracts, items, instalments, payments and receipt lines for paid and received purchases.

    `orders_df` has the contract columns, `total_usd`, `accountant_id`, `recorded_at`, the receipt's
    `invoice_id`, `warehouse_id` and `invoice_date`, and the `payment_id` of the first instalment. `lines_df` has
    the same columns plus `beer_id`, `quantity` and `price_usd`. `payment_date` and `purchase_type` are evaluated
    per instalment.
    """
    instalments_df = instalments(orders_df)
    payments_df = instalments_df.withColumns(
        {
            "payment_id": col("payment_id") + col("item_no") - 1,
            "kind": lit("outgoing"),
            "item_nos": array("item_no"),
            "payment_date": payment_date,
            "amount": col("amount_usd"),
            "purchase_type": purchase_type,
        }
    )
    return {
        "contract": _build_closed_contracts(orders_df, "purchase").withColumnRenamed(
            "total_usd", "total_amount_usd"
        ),
        "contract_item": lines_df.withColumnRenamed("price_usd", "price"),
        "plan_item": instalments_df,
        "payment": payments_df,
        "invoice_line": lines_df.withColumn(
            "price_rub", convert_usd_to_rub("price_usd", "exchange_rate")
        ),
    }


def build_invoice_headers(orders_df: DataFrame) -> DataFrame:
    """Build one goods receipt header per purchase. The rouble total is converted from the dollar total, not per line."""
    totals = {
        "total_usd": round_money_half_even("total_usd"),
        "total_rub": round_money_half_even(col("total_usd") * col("exchange_rate")),
    }
    return orders_df.withColumns(totals).select(*INVOICE_HEADER_COLUMNS)


def build_sale_rows(orders_df: DataFrame, lines_df: DataFrame) -> dict[str, DataFrame]:
    """Build the contracts, items, plan items, prepayments and shipment lines for paid and shipped sales.

    `orders_df` has the contract columns, `line_count`, and the payment columns with the amount as
    `prepayment_rub`. `lines_df` has the shipment line columns with the price as `price_rub`, and the
    plan item's `due_date`; `item_no` numbers an order's lines from 1.
    """
    payments_df = orders_df.withColumns(
        {
            "kind": lit("incoming"),
            "item_nos": sequence(lit(1), col("line_count").cast("int")),
            "amount": col("prepayment_rub"),
        }
    )
    return {
        "contract": _build_closed_contracts(orders_df, "delivery"),
        "contract_item": lines_df.withColumnRenamed("price_rub", "price"),
        "plan_item": lines_df.withColumns(
            {"kind": lit("delivery"), "is_completed": lit(True)}
        ),
        "payment": payments_df,
        "transfer_line": lines_df.withColumnRenamed("price_rub", "actual_price"),
    }


def build_plan_headers(contracts_df: DataFrame, completed: bool) -> DataFrame:
    """Build one delivery plan header per contract."""
    return contracts_df.select("contract_id", lit(completed).alias("is_completed"))
