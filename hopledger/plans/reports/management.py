"""Management reports: stock cover, profitability, payables, supply and customer activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    count_distinct,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hopledger.business import PAUSE_DAYS, PERIOD_START, TODAY, count_period_days
from hopledger.functions import profit
from hopledger.functions.money import (
    round_money,
    coalesce_zero,
    rounded_ratio,
    sum_where,
)
from hopledger.operators.joins import skew_safe_join
from hopledger.plans import measures
from hopledger.plans.maintenance.layout import read_sales_since
from hopledger.plans.measures import PLAN_ITEM_KEY, reported_units, sales_rub
from hopledger.sources.tables import Source, open_tables

# Russian report labels: yes, no, "not determined", and the abbreviation for days.
YES = "Да"
NO = "Нет"
NOT_DETERMINED = "не определено"
DAYS_SUFFIX = " дн."


def _format_yes_no(condition: Column) -> Column:
    return when(condition, YES).otherwise(NO)


def stock_cover(
    spark: SparkSession,
    source: Source,
    *,
    period_start: date = PERIOD_START,
    today: date = TODAY,
    sales_layout: str | None = None,
) -> DataFrame:
    """Report each beer's sales in the period, its stock, and its days of cover at that sales rate.

    The forecast is a string: a number of days, '0' for a beer that is sold out, or "not determined" for one
    without sales. Rows are sorted by sales, descending. To read the sales from an extract or from the table
    clustered by month, pass its output folder as `sales_layout`.
    """
    period_days = count_period_days(period_start, today)
    tables = open_tables(spark, source)
    qty_sold = coalesce_zero("qty_sold")
    stock = coalesce_zero("total_stock")
    days_of_cover = concat(
        rounded_ratio(stock * period_days, qty_sold, places=0).cast("string"),
        lit(DAYS_SUFFIX),
    )
    forecast = (
        when(qty_sold == 0, NOT_DETERMINED)
        .when(stock == 0, "0")
        .otherwise(days_of_cover)
    )
    sales_lines = read_sales_since(
        tables, period_start, sales_layout, "quantity", "actual_price"
    )
    return (
        tables["beer"]
        .join(
            sales_lines.groupBy("beer_id").agg(*measures.sales_totals()),
            "beer_id",
            "left",
        )
        .join(measures.stock_per_beer(tables), "beer_id", "left")
        .orderBy(coalesce_zero("sales").desc(), "beer_id")
        .select(
            "beer_name",
            "beer_id",
            sales_rub(),
            reported_units("qty_sold"),
            reported_units("total_stock"),
            forecast.alias("forecast"),
        )
    )


def product_profitability(
    spark: SparkSession, source: Source, *, cost_basis: str = "unit"
) -> DataFrame:
    """Report each beer's cost, profit, average price, efficiency and margin over all dates.

    Cost is the quantity-weighted rouble price of the beer's receipts; the average selling price is an unweighted
    mean over sales lines. As the company defines this report, gross profit subtracts the cost of a single unit, and
    efficiency divides by it. `cost_basis="total"` uses the cost of all units sold for both.
    """
    if cost_basis not in ("unit", "total"):
        raise ValueError(f"cost_basis must be 'unit' or 'total', not {cost_basis!r}")
    per_unit = cost_basis == "unit"
    tables = open_tables(spark, source)
    totals = (
        tables["beer"]
        .join(measures.sales_per_beer(tables), "beer_id", "left")
        .join(measures.receipts_per_beer(tables), "beer_id", "left")
    )
    return (
        profit.with_cost_fraction(totals)
        .orderBy(desc("sales"), "beer_id")
        .select(
            "beer_name",
            "beer_id",
            reported_units("qty_sold"),
            profit.unit_cost().alias("unit_cost_rub"),
            profit.total_cost().alias("total_cost_rub"),
            sales_rub(),
            profit.gross_profit(per_unit).alias("gross_profit_rub"),
            coalesce_zero(rounded_ratio("price_sum", "line_count")).alias(
                "avg_sell_price_rub"
            ),
            profit.return_on_cost(per_unit).alias("efficiency_pct"),
            profit.profit_margin().alias("margin_pct"),
        )
    )


def payables_calendar(
    spark: SparkSession, source: Source, *, today: date = TODAY, days: int = 3
) -> DataFrame:
    """Report each supplier's overdue amount and the amounts due today and on the following days.

    Amounts are in roubles at the contract's rate. Any payment for an instalment clears it, however small;
    `payables_aging` compares amounts instead. Suppliers are grouped by name, and those that are
    fully paid appear with zeros.
    """
    tables = open_tables(spark, source)
    instalments = tables.instalments("due_date", "amount_usd").join(
        measures.paid_plan_items(tables, "outgoing"), PLAN_ITEM_KEY, "left"
    )
    contracts = skew_safe_join(
        tables.purchase_contracts("partner_id", "exchange_rate"),
        tables.breweries(col("partner_name").alias("supplier_name")),
        "partner_id",
        "inner",
    )
    days_until_due = datediff("due_date", lit(today))

    def sum_unpaid(condition: Column) -> Column:
        return sum_where(
            isnull("first_payment_date") & condition,
            col("amount_usd") * col("exchange_rate"),
        )

    return (
        skew_safe_join(instalments, contracts, "contract_id", "inner")
        .groupBy("supplier_name")
        .agg(
            _format_yes_no(sum_unpaid(days_until_due < 0) > 0).alias("has_overdue"),
            round_money(sum_unpaid(days_until_due < 0)).alias("overdue_rub"),
            *[
                round_money(sum_unpaid(days_until_due == day)).alias(f"due_d{day}_rub")
                for day in range(days)
            ],
        )
        .orderBy("supplier_name")
    )


def product_supply_profile(
    spark: SparkSession, source: Source, *, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """Report each beer's stock, the number of venues with a contract for it, and its first and last receipt.

    The last price comes from the latest receipt, with ties broken by the highest invoice id.
    Rows are sorted by name; `collation="ru"` gives Russian alphabetical order.
    """
    tables = open_tables(spark, source)
    items_by_beer = measures.with_venue_id(tables["contract_item"], tables).groupBy(
        "beer_id"
    )
    receipts_by_beer = tables["invoice_line"].groupBy("beer_id")
    latest_receipt = F.max(struct("invoice_date", "invoice_id", "price_usd"))
    return (
        tables["beer"]
        .join(measures.stock_per_beer(tables), "beer_id", "left")
        .join(
            items_by_beer.agg(count_distinct("venue_id").alias("venue_count")),
            "beer_id",
            "left",
        )
        .join(
            receipts_by_beer.agg(
                F.min("invoice_date").alias("earliest"), latest_receipt.alias("latest")
            ),
            "beer_id",
            "left",
        )
        .select(
            "beer_name",
            "beer_id",
            reported_units("total_stock"),
            coalesce_zero("venue_count").alias("venue_count"),
            col("latest.invoice_date").alias("last_receipt_date"),
            col("earliest").alias("first_receipt_date"),
            col("latest.price_usd").alias("last_price_usd"),
        )
        .orderBy(collate("beer_name", collation), "beer_id")
    )


def customer_activity(
    spark: SparkSession,
    source: Source,
    *,
    period_start: date = PERIOD_START,
    gap_days: int = PAUSE_DAYS,
    sales_layout: str | None = None,
) -> DataFrame:
    """Report each active venue's sales in the period, and whether it had a gap longer than `gap_days`.

    Gaps are measured between consecutive sale dates; inactivity before the first or after the last is ignored.
    Rows are sorted by sales, descending. See `stock_cover` for `sales_layout`.
    """
    tables = open_tables(spark, source)
    sales_lines = read_sales_since(
        tables,
        period_start,
        sales_layout,
        "venue_id",
        "transfer_date",
        "quantity",
        "actual_price",
    )
    by_venue_and_date = sales_lines.filter(isnotnull("venue_id")).groupBy(
        "venue_id", "transfer_date"
    )
    daily_sales = measures.with_gap_days(
        by_venue_and_date.agg(*measures.sales_totals())
    )
    totals = daily_sales.groupBy("venue_id").agg(
        F.sum("sales").alias("sales"),
        F.sum("qty_sold").alias("qty_sold"),
        F.max("gap_days").alias("longest_gap"),
    )
    return (
        totals.join(
            tables.venues("partner_name").toDF("venue_id", "venue_name"), "venue_id"
        )
        .orderBy(desc("sales"), "venue_id")
        .select(
            "venue_id",
            "venue_name",
            sales_rub(),
            reported_units("qty_sold"),
            _format_yes_no(col("longest_gap") > gap_days).alias("had_long_gap"),
        )
    )
