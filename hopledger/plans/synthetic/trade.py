"""Generate synthetic purchases and sales that reference existing partners, beers and warehouses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, posexplode_outer, size

from hopledger.business import (
    ACCOUNTANT_ID,
    INSTALMENT_DAYS,
    PURCHASE_MANAGER_ID,
    PURCHASE_TYPES,
    SALES_MANAGER_ID,
)
from hopledger.functions import pricing
from hopledger.functions.dates import utc_midnight
from hopledger.functions.draws import SeededSampler
from hopledger.operators.changes import conform_to_schema
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.running import number_rows
from hopledger.plans import documents
from hopledger.plans.inventory.movements import to_stock_table, subtract_from_stock
from hopledger.plans.measures import STOCK_KEY
from hopledger.plans.outputs import publish_result
from hopledger.plans.synthetic.dimensions import DEFAULT_SEED, generate_ids
from hopledger.plans.synthetic.vocabulary import EXCHANGE_RATES
from hopledger.sources.schema import AMOUNT, QUANTITY, RATE, TABLES, USD
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

PURCHASE_ITEM_RANGE = (2, 4)
SALE_ITEM_RANGE = (2, 3)


def _generate_base_lines(
    tables: Tables,
    partners: DataFrame,
    count: int,
    item_range: tuple[int, int],
    sampler: SeededSampler,
) -> DataFrame:
    """Generate the lines of `count` contracts, each with a partner, a warehouse and distinct beers.

    Source ids are not contiguous, so a row number in id order is sampled and then joined back to the id.
    """
    dimensions = {
        "partner_id": partners,
        "warehouse_id": tables["warehouse"],
        "beer_id": tables["beer"].withColumn("price_rub", pricing.selling_price()),
    }
    id_index = union_by_name(
        df.withColumns({"pool": lit(id_col), "id": col(id_col)})
        for id_col, df in dimensions.items()
    )
    id_index = stage(
        number_rows(
            id_index.select("pool", "id", "price_rub"),
            ["id"],
            "position",
            keys=["pool"],
        )
    )
    sizes = dict.fromkeys(dimensions, 0) | dict(
        id_index.groupBy("pool").count().collect()
    )

    def resolve_ids(df: DataFrame, id_col: str, *extra_cols: str) -> DataFrame:
        lookup_df = id_index.filter(col("pool") == id_col).select(
            "position", col("id").alias(id_col), *extra_cols
        )
        return skew_safe_join(df, lookup_df, "position", "inner").drop("position")

    contracts = generate_ids(tables.spark, count, "contract_id")
    for id_col in ("partner_id", "warehouse_id"):
        contracts = resolve_ids(
            contracts.withColumn("position", sampler.whole(id_col, 1, sizes[id_col])),
            id_col,
        )
    beer_positions = sampler.different_wholes(
        "beers", sampler.whole("items", *item_range), sizes["beer_id"]
    )
    lines = contracts.withColumn("beers", beer_positions).select(
        "*", posexplode_outer("beers").alias("item_no", "position")
    )
    lines = lines.withColumns(
        {"item_no": col("item_no") + 1, "line_count": size("beers")}
    ).drop("beers")
    return resolve_ids(lines, "beer_id", "price_rub")


def _with_contract_total(lines: DataFrame, price_col: str, total_col: str) -> DataFrame:
    """Add the contract total to each line and stage the result. Generated contracts have few lines, so the window is small."""
    contract_total = F.sum(col("quantity") * col(price_col)).over(
        Window.partitionBy("contract_id")
    )
    return stage(lines.withColumn(total_col, contract_total.cast(AMOUNT)))


def _conform_tables(dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: conform_to_schema(df, TABLES[name].schema) for name, df in dfs.items()
    }


def draw_purchases(
    tables: Tables, count: int, seed: int, manager_id: int, accountant_id: int
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return synthetic purchase lines and the tables derived from them."""
    contract_sampler = SeededSampler(seed, "purchase", ["contract_id"])
    item_sampler = SeededSampler(seed, "purchase item", ["contract_id", "item_no"])
    contract_date = contract_sampler.day("signed", date(2023, 1, 1), date(2025, 12, 31))
    invoice_date = contract_sampler.days_after("received", contract_date, 45, 90)
    lines = _generate_base_lines(
        tables, tables.breweries(), count, PURCHASE_ITEM_RANGE, contract_sampler
    ).withColumns(
        {
            "manager_id": lit(manager_id),
            "accountant_id": lit(accountant_id),
            "invoice_id": col("contract_id"),
            "payment_id": (col("contract_id") - 1) * len(INSTALMENT_DAYS) + 1,
            "contract_date": contract_date,
            "invoice_date": invoice_date,
            "recorded_at": utc_midnight(invoice_date),
            "exchange_rate": contract_sampler.choice("rate", EXCHANGE_RATES).cast(RATE),
            "quantity": item_sampler.whole("quantity", 100, 2000).cast(QUANTITY),
            "price_usd": item_sampler.decimal("price", "1.50", "7").cast(USD),
        }
    )
    lines = _with_contract_total(lines, "price_usd", "total_usd")

    orders = lines.filter("item_no = 1").drop(
        "item_no", "beer_id", "quantity", "price_usd"
    )
    payment_date = item_sampler.days_after("paid", "due_date", -3, -1)
    purchase_dfs = documents.build_purchase_rows(
        orders, lines, payment_date, item_sampler.choice("type", PURCHASE_TYPES)
    )
    purchase_dfs["payment"] = purchase_dfs["payment"].withColumn(
        "recorded_at", utc_midnight("payment_date")
    )
    purchase_dfs["warehouse_stock"] = lines.groupBy(*STOCK_KEY).agg(
        F.sum("quantity").alias("quantity")
    )
    return lines, _conform_tables(purchase_dfs) | {
        "invoice": documents.build_invoice_headers(orders)
    }


def draw_sales(
    tables: Tables,
    count: int,
    seed: int,
    manager_id: int,
    accountant_id: int,
    last_contract_id: int = 0,
    last_payment_id: int = 0,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return synthetic sale lines and the tables derived from them. Contract and payment ids start after the given ids."""
    contract_sampler = SeededSampler(seed, "sale", ["contract_id"])
    item_sampler = SeededSampler(seed, "sale item", ["contract_id", "item_no"])
    start_date = contract_sampler.day("start", date(2024, 1, 1), date(2025, 12, 31))
    transfer_date = item_sampler.days_after("shipped", start_date, 10, 30)
    lines = _generate_base_lines(
        tables, tables.venues(), count, SALE_ITEM_RANGE, contract_sampler
    ).withColumns(
        {
            "manager_id": lit(manager_id),
            "sales_manager_id": lit(manager_id),
            "accountant_id": lit(accountant_id),
            "document_id": (col("contract_id") - 1) * max(SALE_ITEM_RANGE)
            + col("item_no"),
            "contract_date": start_date,
            "end_date": contract_sampler.days_after("end", start_date, 30, 180),
            "payment_date": contract_sampler.days_after("paid", start_date, -7, -1),
            "account_num": format_string("TEST-%d", "partner_id"),
            "due_date": item_sampler.days_after("planned", start_date, 5, 20),
            "transfer_date": transfer_date,
            "recorded_at": utc_midnight(transfer_date),
            "quantity": item_sampler.whole("quantity", 50, 500).cast(QUANTITY),
        }
    )
    offset_ids = {
        "contract_id": col("contract_id") + last_contract_id,
        "payment_id": col("contract_id") + last_payment_id,
    }
    lines = _with_contract_total(
        lines.withColumns(offset_ids), "price_rub", "prepayment_rub"
    )

    orders = lines.filter("item_no = 1").withColumn(
        "recorded_at", utc_midnight("payment_date")
    )
    return lines, _conform_tables(documents.build_sale_rows(orders, lines)) | {
        "delivery_plan": documents.build_plan_headers(orders, completed=True),
        "warehouse_stock": to_stock_table(
            subtract_from_stock(tables["warehouse_stock"], lines)
        ),
    }


@removes_staging
def generate_purchases(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    manager_id: int = PURCHASE_MANAGER_ID,
    accountant_id: int = ACCOUNTANT_ID,
) -> DataFrame:
    """Generate synthetic purchase contracts, by default as many as the source has, and return their lines.

    Publishes the contracts and items, two instalments per contract paid a few days early, one full receipt per
    contract, and the resulting stock. Ids start at 1, and output is deterministic for a given seed.
    """
    tables = open_tables(spark, source)
    count = tables.purchase_contracts().count() if count is None else count
    lines, purchase_dfs = draw_purchases(tables, count, seed, manager_id, accountant_id)
    result = lines.select(
        col("contract_id").alias("contract_no"),
        "beer_id",
        col("partner_id").alias("brewery_id"),
        "warehouse_id",
        "contract_date",
        "exchange_rate",
        "invoice_date",
        "quantity",
        "price_usd",
        "total_usd",
    )
    return publish_result(
        result,
        tables,
        output_dir,
        job="generate_purchases",
        written=purchase_dfs,
        seed=seed,
    )


@removes_staging
def generate_sales(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    manager_id: int = SALES_MANAGER_ID,
    accountant_id: int = ACCOUNTANT_ID,
) -> DataFrame:
    """Generate synthetic delivery contracts, by default as many as the source has, and return their lines.

    Publishes the contracts, items and plans, one full prepayment per contract, one shipment per plan item, and
    `warehouse_stock` net of those shipments. Ids start at 1, and output is deterministic for a given seed.
    """
    tables = open_tables(spark, source)
    count = tables.delivery_contracts().count() if count is None else count
    lines, sale_dfs = draw_sales(tables, count, seed, manager_id, accountant_id)
    result = lines.select(
        col("contract_id").alias("contract_no"),
        "beer_id",
        col("partner_id").alias("venue_id"),
        "warehouse_id",
        col("contract_date").alias("start_date"),
        "end_date",
        "payment_date",
        col("due_date").alias("planned_date"),
        "transfer_date",
        "quantity",
        "price_rub",
    )
    return publish_result(
        result, tables, output_dir, job="generate_sales", written=sale_dfs, seed=seed
    )
