"""Generate a complete synthetic data set: master data, then purchases, then sales."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, element_at, format_string, lit

from hopledger.business import (
    ACCOUNTANT_ID,
    INSTALMENT_DAYS,
    POSITIONS,
    PURCHASE_MANAGER_ID,
    SALES_MANAGER_ID,
)
from hopledger.functions.money import cast_quantity
from hopledger.operators.changes import conform_to_schema
from hopledger.operators.joins import union_by_name
from hopledger.plans.catalogue.prices import latest_purchase_prices, reprice_catalogue
from hopledger.plans.quality.constraints import write_validated
from hopledger.plans.synthetic.dimensions import (
    DEFAULT_SEED,
    resolve_dimension_sizes,
    draw_dimensions,
    generate_ids,
)
from hopledger.plans.synthetic.trade import draw_purchases, draw_sales
from hopledger.plans.synthetic.vocabulary import SURNAMES
from hopledger.sources.schema import TABLES
from hopledger.sources.scratch import temporary_tables
from hopledger.sources.tables import Source, Tables, open_tables

# Earlier than the date of any synthetic document.
START_DATE = date(2022, 1, 1)


def generate_data_set(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    breweries: int | None = None,
    venues: int | None = None,
    beers: int | None = None,
    warehouses: int | None = None,
    purchases: int | None = None,
    sales: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate all twelve tables as a valid synthetic data set and return row counts per table and kind.

    Sizes default to those of the source. Purchases reprice the catalogue and add stock; sales then use those prices
    and deduct stock. The data set is validated against every constraint before it is published, and the release
    directory can be the source of any job. Output is deterministic for a given seed.
    """
    source_tables = open_tables(spark, source)
    sizes = resolve_dimension_sizes(
        source_tables,
        {"brewery": breweries, "venue": venues, "beer": beers, "warehouse": warehouses},
    )
    purchases = (
        source_tables.purchase_contracts().count() if purchases is None else purchases
    )
    sales = source_tables.delivery_contracts().count() if sales is None else sales
    if ((purchases or sales) and not (sizes["beer"] and sizes["warehouse"])) or (
        sales and not sizes["venue"]
    ):
        raise ValueError("contracts need at least one partner, beer and warehouse")

    with temporary_tables(spark), source_tables.publishing(
        output_dir, job="generate_data_set", seed=seed
    ) as release:
        master_tables = Tables(spark, release.folder).replacing(
            **_generate_master_data(spark, sizes, seed)
        )
        lines, purchase_dfs = draw_purchases(
            master_tables, purchases, seed, PURCHASE_MANAGER_ID, ACCOUNTANT_ID
        )
        catalogue = reprice_catalogue(
            master_tables,
            latest_purchase_prices(lines.withColumnRenamed("price_usd", "price")),
        )
        stocked_tables = master_tables.replacing(
            beer=catalogue["beer"], warehouse_stock=purchase_dfs.pop("warehouse_stock")
        )
        last_ids = purchases, purchases * len(INSTALMENT_DAYS)
        _, sale_dfs = draw_sales(
            stocked_tables, sales, seed, SALES_MANAGER_ID, ACCOUNTANT_ID, *last_ids
        )

        transaction_dfs = {
            name: union_by_name(
                dfs[name] for dfs in (purchase_dfs, sale_dfs) if name in dfs
            )
            for name in purchase_dfs | sale_dfs
        }
        empty_request_log = conform_to_schema(
            spark.range(0), TABLES["request_log"].schema
        )
        written_tables = write_validated(
            release,
            {
                **stocked_tables.frames,
                **transaction_dfs,
                "request_log": empty_request_log,
            },
        )
    return _summarize_tables(written_tables)


def _generate_master_data(
    spark: SparkSession, sizes: Mapping[str, int], seed: int
) -> dict[str, DataFrame]:
    dimensions = draw_dimensions(spark, sizes, seed)
    partners = [
        dimensions["brewery"].selectExpr(
            "*", "'brewery' AS kind", "brewery_id AS partner_id"
        ),
        dimensions["venue"].selectExpr(
            "*", "'venue' AS kind", f"venue_id + {sizes['brewery']} AS partner_id"
        ),
    ]
    employee_index = col("employee_id").cast("int")
    employee_columns = {
        "position_code": element_at(lit(list(POSITIONS)), employee_index),
        "full_name": element_at(lit(list(SURNAMES)), employee_index),
        "passport_number": format_string("TEST-%d", employee_index),
        "hire_date": lit(START_DATE),
        "is_active": lit(True),
    }
    master_dfs = {
        "employee": generate_ids(spark, len(POSITIONS), "employee_id").withColumns(
            employee_columns
        ),
        "partner": union_by_name(partners)
        .withColumnRenamed("name", "partner_name")
        .join(dimensions["address"], "address_id"),
        "warehouse": dimensions["warehouse"].join(dimensions["address"], "address_id"),
        "beer": dimensions["beer"],
    }
    return {
        name: conform_to_schema(df, TABLES[name].schema)
        for name, df in master_dfs.items()
    }


def _summarize_tables(tables: Tables) -> DataFrame:
    items_with_kind = tables["contract_item"].join(
        tables["contract"].select("contract_id", "kind"), "contract_id"
    )
    tables = tables.replacing(contract_item=items_with_kind)
    tagged_dfs = (
        tables[name].select(lit(name).alias("table_name"), "*") for name in TABLES
    )
    combined_df = union_by_name(
        df.select("table_name", *{"kind", "quantity"} & set(df.columns))
        for df in tagged_dfs
    )
    grouped = combined_df.groupBy(
        "table_name", coalesce("kind", lit("all")).alias("kind")
    )
    return grouped.agg(
        count("*").alias("row_count"),
        cast_quantity(F.sum("quantity")).alias("total_qty"),
    )
