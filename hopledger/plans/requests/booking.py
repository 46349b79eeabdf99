"""Book purchase and sales orders, creating a contract and all related records for each submission.

An order with an amount that overflows its column is still included in the result, but none of its records are
persisted: the whole order is written to the rejected requests with reason 'overflow'.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    isnotnull,
    lit,
    when,
)

from hopledger.business import (
    ACCOUNTANT_ID,
    INSTALMENT_DAYS,
    PURCHASE_MANAGER_ID,
    SALES_MANAGER_ID,
)
from hopledger.functions import pricing
from hopledger.functions.logic import first_matching_condition, any_null_or_non_positive
from hopledger.functions.money import (
    MONEY_TYPE,
    clamp_non_negative,
    round_money,
    round_money_half_even,
    overflows_type,
    cast_quantity,
)
from hopledger.operators.joins import skew_safe_join, flag_key_exists
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import (
    number_rows,
    with_running_aggregates,
    running_sum,
)
from hopledger.plans import documents
from hopledger.plans.catalogue.prices import latest_purchase_prices, reprice_catalogue
from hopledger.plans.inventory.movements import (
    add_to_stock,
    apply_stock_balances,
    to_stock_table,
    subtract_from_stock,
)
from hopledger.plans.measures import STOCK_KEY
from hopledger.plans.outputs import (
    REJECTED_REQUESTS_TABLE,
    filter_accepted,
    reject_overflows,
    publish_result,
    get_rejected_call_rows,
)
from hopledger.plans.requests.turns import (
    get_call_headers,
    last_ids,
    get_submission_order,
    allocate_ids,
)
from hopledger.sources.schema import AMOUNT, USD
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

SALE_HEADER_COLUMNS = (
    "request_date",
    "recorded_at",
    "partner_id",
    "employee_id",
    "warehouse_id",
)
SALE_ITEM_COLUMNS = ("call_id", "beer_id", "quantity")
PURCHASE_HEADER_COLUMNS = (*SALE_HEADER_COLUMNS, "exchange_rate")
PURCHASE_ITEM_COLUMNS = (*SALE_ITEM_COLUMNS, "price_usd")


def _validate_orders(
    tables: Tables,
    requests: DataFrame,
    partners: DataFrame,
    header_cols: Sequence[str],
    price_col: str,
    *positive_cols: str
) -> DataFrame:
    """Return one decision per order, with its `line_count`, `total_qty`, `value` and `top_price`."""
    items = flag_key_exists(requests, tables["beer"].select("beer_id"), "beer_known")
    orders = get_call_headers(
        items,
        header_cols,
        count("*").alias("line_count"),
        count_distinct("beer_id").alias("beer_count"),
        bool_and("beer_known").alias("beers_known"),
        bool_or(any_null_or_non_positive(*positive_cols)).alias("has_bad_line"),
        F.sum("quantity").alias("total_qty"),
        F.sum(col("quantity") * col(price_col)).alias("value"),
        F.max(price_col).alias("top_price"),
    )
    orders = flag_key_exists(orders, partners, "partner_known")
    orders = flag_key_exists(
        orders, tables["warehouse"].select("warehouse_id"), "warehouse_known"
    )
    reason = first_matching_condition(
        partner_not_found=~col("partner_known"),
        warehouse_not_found=~col("warehouse_known"),
        beer_not_found=~col("beers_known"),
        duplicate_line=col("beer_count") < col("line_count"),
        invalid_value=col("has_bad_line"),
    )
    aggregate_cols = ("line_count", "total_qty", "value", "top_price")
    return orders.select(
        "call_id", "turn", *header_cols, *aggregate_cols, reason.alias("reason")
    )


def decide_purchase_orders(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return one decision per purchase order, with its `total_usd` and a `too_large` overflow flag."""
    orders = _validate_orders(
        tables,
        requests,
        tables.breweries(),
        PURCHASE_HEADER_COLUMNS,
        "price_usd",
        "quantity",
        "price_usd",
    )
    instalment = pricing.instalment_amount(round_money_half_even("value"))
    max_cost_rub = pricing.convert_usd_to_rub("top_price", "exchange_rate")
    return orders.withColumns(
        {
            "reason": coalesce(
                "reason",
                when(any_null_or_non_positive("exchange_rate"), "invalid_value"),
            ),
            "total_usd": round_money_half_even("value"),
            "too_large": overflows_type(instalment, USD)
            | overflows_type(pricing.wholesale_price(max_cost_rub), AMOUNT),
        }
    ).drop("value", "top_price")


def decide_sales_orders(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return one decision per sales order, with its `prepayment_rub` and a `too_large` overflow flag.

    `requests` must include a `price_rub` column.
    """
    orders = _validate_orders(
        tables, requests, tables.venues(), SALE_HEADER_COLUMNS, "price_rub", "quantity"
    )
    amount_cols = {
        "prepayment_rub": round_money("value"),
        "too_large": overflows_type(round_money("value"), AMOUNT),
    }
    return orders.withColumns(amount_cols).drop("value", "top_price")


def build_purchase_records(
    requests: DataFrame, orders: DataFrame, accountant_id: int
) -> dict[str, DataFrame]:
    """Build the new table rows and `invoice` headers for accepted purchase orders with allocated ids.

    Goods are received on the order date, and each instalment is paid on its due date.
    """
    contracts = orders.withColumns(
        {
            "manager_id": coalesce("employee_id", lit(PURCHASE_MANAGER_ID)),
            "accountant_id": lit(accountant_id),
            "contract_date": col("request_date"),
            "invoice_date": col("request_date"),
        }
    )
    lines = skew_safe_join(
        requests.select(*PURCHASE_ITEM_COLUMNS), contracts, "call_id", "inner"
    )
    new_rows = documents.build_purchase_rows(
        contracts, lines, payment_date=col("due_date"), purchase_type=lit("initiative")
    )
    return {**new_rows, "invoice": documents.build_invoice_headers(contracts)}


def build_sale_records(
    requests: DataFrame, orders: DataFrame, accountant_id: int
) -> dict[str, DataFrame]:
    """Build the new table rows and `delivery_plan` headers for accepted sales orders with allocated ids.

    The contract, payment, due and shipment dates are all set to the order date.
    """
    manager_id = coalesce("employee_id", lit(SALES_MANAGER_ID))
    date_cols = dict.fromkeys(
        ("contract_date", "payment_date", "due_date", "transfer_date"),
        col("request_date"),
    )
    contracts = orders.withColumns(
        {
            "manager_id": manager_id,
            "sales_manager_id": manager_id,
            "accountant_id": lit(accountant_id),
            **date_cols,
        }
    )
    items = number_rows(
        requests.select("seq", *SALE_ITEM_COLUMNS, "price_rub"),
        ["seq"],
        "item_no",
        keys=["call_id"],
    )
    lines = skew_safe_join(items, contracts, "call_id", "inner")
    lines = stage(
        lines.withColumn("document_id", col("document_id") + col("item_no") - 1)
    )
    return {
        **documents.build_sale_rows(contracts, lines),
        "delivery_plan": documents.build_plan_headers(contracts, completed=True),
    }


@removes_staging
def book_purchase_orders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    accountant_id: int = ACCOUNTANT_ID
) -> DataFrame:
    """Book purchase orders from contract to goods receipt, and return one row per booked order.

    A valid order has a known brewery and warehouse, known beers without duplicates, and a positive exchange rate,
    quantities and prices. Publishes a closed contract, two instalments with their payments and a full goods
    receipt per order; `warehouse_stock` with the received quantities added; `beer` repriced from each beer's
    latest order; and the rejected orders.
    """
    tables = open_tables(spark, source)
    requests = stage(
        tables.requests("buy", *PURCHASE_HEADER_COLUMNS, *PURCHASE_ITEM_COLUMNS)
    )
    id_counts = {
        "contract": lit(1),
        "invoice_line": lit(1),
        "payment": lit(len(INSTALMENT_DAYS)),
    }
    submission_order = get_submission_order(tables, "buy", "turn")
    decisions = stage(
        allocate_ids(
            decide_purchase_orders(tables, requests),
            submission_order,
            last_ids(tables, id_counts),
            id_counts,
        )
    )

    final_decisions = reject_overflows(decisions)
    new_rows = build_purchase_records(
        requests, filter_accepted(final_decisions), accountant_id
    )
    output_tables = {
        "invoice": new_rows.pop("invoice"),
        **apply_stock_balances(
            tables,
            stage(add_to_stock(tables["warehouse_stock"], new_rows["invoice_line"])),
        ),
        "beer": reprice_catalogue(
            tables, latest_purchase_prices(new_rows["contract_item"])
        )["beer"],
        REJECTED_REQUESTS_TABLE: get_rejected_call_rows(requests, final_decisions),
    }

    first_due_days, second_due_days = INSTALMENT_DAYS
    result = filter_accepted(decisions).select(
        "call_id",
        "contract_id",
        "total_usd",
        round_money_half_even(col("total_usd") * col("exchange_rate")).alias(
            "total_rub"
        ),
        pricing.instalment_amount("total_usd").cast(MONEY_TYPE).alias("instalment_usd"),
        date_add("request_date", first_due_days).alias("first_due"),
        date_add("request_date", second_due_days).alias("second_due"),
        cast_quantity("total_qty").alias("received_qty"),
    )
    return publish_result(
        result,
        tables,
        output_dir,
        job="book_purchase_orders",
        written=output_tables,
        added=new_rows,
        handled=requests,
    )


@removes_staging
def book_sales_orders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    accountant_id: int = ACCOUNTANT_ID
) -> DataFrame:
    """Book sales orders from contract to shipment, and return their lines with the stock remaining after each.

    A valid order has a known venue and warehouse, known beers without duplicates, and positive quantities. Lines
    are priced at wholesale and ship in full regardless of available stock. Publishes the closed contract and plan,
    one prepayment per order and one shipment per line; `warehouse_stock` with the shipped quantities subtracted;
    and the rejected orders.
    """
    tables = open_tables(spark, source)
    prices = tables["beer"].select(
        "beer_id", pricing.selling_price().alias("price_rub")
    )
    requests = stage(
        skew_safe_join(
            tables.requests("sell", *SALE_HEADER_COLUMNS, *SALE_ITEM_COLUMNS),
            prices,
            "beer_id",
        )
    )
    id_counts = {
        "contract": lit(1),
        "payment": lit(1),
        "transfer_line": col("line_count"),
    }
    submission_order = get_submission_order(tables, "sell", "turn")
    decisions = stage(
        allocate_ids(
            decide_sales_orders(tables, requests),
            submission_order,
            last_ids(tables, id_counts),
            id_counts,
        )
    )

    final_decisions = reject_overflows(decisions)
    stock = tables["warehouse_stock"]
    new_rows = build_sale_records(
        requests, filter_accepted(final_decisions), accountant_id
    )
    output_tables = {
        "delivery_plan": new_rows.pop("delivery_plan"),
        "warehouse_stock": to_stock_table(
            subtract_from_stock(stock, new_rows["transfer_line"])
        ),
        REJECTED_REQUESTS_TABLE: get_rejected_call_rows(requests, final_decisions),
    }

    lines = skew_safe_join(
        requests.select(*SALE_ITEM_COLUMNS, "price_rub"),
        filter_accepted(decisions),
        "call_id",
        "inner",
    )
    running_totals = with_running_aggregates(
        lines, Ordering.of(lines, STOCK_KEY, ["turn"]), issued=running_sum("quantity")
    )
    remaining_stock = when(
        isnotnull("stored"), clamp_non_negative(col("stored") - col("issued"))
    )
    result = skew_safe_join(
        running_totals, stock.withColumnRenamed("quantity", "stored"), STOCK_KEY
    ).select(
        "call_id",
        "beer_id",
        "contract_id",
        "quantity",
        "price_rub",
        "prepayment_rub",
        cast_quantity(remaining_stock).alias("stock_after"),
    )
    return publish_result(
        result,
        tables,
        output_dir,
        job="book_sales_orders",
        written=output_tables,
        added=new_rows,
        handled=requests,
    )
