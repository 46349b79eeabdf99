"""Jobs that derive, refresh and publish catalogue prices."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from hopledger.business import RETAIL_MARKUP, WHOLESALE_MARKUP
from hopledger.functions import pricing
from hopledger.functions.logic import any_of
from hopledger.functions.money import MONEY_TYPE, round_money, overflows_type
from hopledger.operators.changes import conform_to_schema, update_rows
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import (
    running_last,
    with_running_aggregates,
    running_sum,
)
from hopledger.plans import measures
from hopledger.plans.outputs import OVERFLOW, QUARANTINE_PREFIX, publish_result
from hopledger.sources.schema import AMOUNT, TABLES
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

PURCHASE_PRICE_COLUMNS = ("last_price_usd", "last_price_rub", "wholesale_price_rub")


def price_ladder(
    spark: SparkSession,
    source: Source,
    *,
    exchange_rate: Decimal = Decimal("88.5"),
    wholesale_markup: Decimal = WHOLESALE_MARKUP,
    retail_markup: Decimal = RETAIL_MARKUP,
) -> DataFrame:
    """Derive each beer's rouble cost, wholesale price and retail price from its dollar price at `exchange_rate`.

    Each step is rounded half-even to kopecks before the next one uses it.
    """
    cost = pricing.convert_usd_to_rub(
        "last_price_usd", pricing.decimal_lit(exchange_rate)
    )
    wholesale = pricing.wholesale_price(cost, wholesale_markup)
    return open_tables(spark, source)["beer"].select(
        "beer_id",
        cost.cast(MONEY_TYPE).alias("cost_rub"),
        wholesale.cast(MONEY_TYPE).alias("wholesale_rub"),
        pricing.retail_price(wholesale, retail_markup)
        .cast(MONEY_TYPE)
        .alias("retail_rub"),
    )


def with_contract_rate(items_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the purchase contract's `exchange_rate` to each contract item, dropping items without one."""
    return skew_safe_join(
        items_df,
        tables.purchase_contracts("exchange_rate").dropna(),
        "contract_id",
        "inner",
    )


def latest_purchase_prices(items_df: DataFrame) -> DataFrame:
    """Derive each beer's prices from the `price` and `exchange_rate` of its last entered contract. Supports streaming."""
    price = max_by("price", "contract_id")
    rate = max_by("exchange_rate", "contract_id")
    cost = pricing.convert_usd_to_rub(price, rate)
    return items_df.groupBy("beer_id").agg(
        F.max("contract_id").alias("source_contract_id"),
        price.cast(AMOUNT).alias("last_price_usd"),
        cost.cast(MONEY_TYPE).alias("last_price_rub"),
        pricing.wholesale_price(cost).cast(MONEY_TYPE).alias("wholesale_price_rub"),
    )


def reprice_catalogue(tables: Tables, prices_df: DataFrame) -> dict[str, DataFrame]:
    """Update `beer` with the output of `latest_purchase_prices`. Retail prices are maintained manually and left unchanged.

    If any new price overflows its column type, the beer keeps all its stored prices and the new ones are quarantined.
    """
    has_overflow = any_of(
        overflows_type(name, TABLES["beer"].schema[name].dataType)
        for name in PURCHASE_PRICE_COLUMNS
    )
    return {
        "beer": update_rows(
            tables["beer"],
            prices_df.filter(~has_overflow).select("beer_id", *PURCHASE_PRICE_COLUMNS),
            "beer_id",
        ),
        f"{QUARANTINE_PREFIX}beer": prices_df.filter(has_overflow).withColumn(
            "outcome", lit(OVERFLOW)
        ),
    }


@removes_staging
def refresh_catalog_prices(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update each beer's purchase and wholesale prices from its last entered purchase contract.

    That is the contract with the highest id, regardless of date. A beer that was never purchased keeps its prices.
    The result uses wider types to hold every price. Publishes `beer`, and prices that overflow it as `quarantined_beer`.
    """
    tables = open_tables(spark, source)
    prices_df = stage(
        latest_purchase_prices(with_contract_rate(tables["contract_item"], tables))
    )
    widened_df = conform_to_schema(
        tables["beer"],
        StructType([*prices_df.schema, TABLES["beer"].schema["retail_price_rub"]]),
    )
    result_df = update_rows(widened_df, prices_df, "beer_id")
    return publish_result(
        result_df,
        tables,
        output_dir,
        job="refresh_catalog_prices",
        written=reprice_catalogue(tables, prices_df),
    )


def get_effective_rates(tables: Tables, days_df: DataFrame) -> DataFrame:
    """Return the latest dollar rate `posting` as of each `day`, inclusive.

    Days and postings are merged into one calendar, so the forward fill scans at most one row per day.
    """
    requested_df = tables["request_log"].filter(col("kind") == "rate")
    applied_df = tables.accumulated("rate_posting")
    postings_df = union_by_name(
        df for df in (requested_df, applied_df) if df is not None
    ).filter(col("exchange_rate") > 0)
    daily_rates_df = postings_df.groupBy(col("request_date").alias("day")).agg(
        max_by("exchange_rate", "seq").alias("rate")
    )
    calendar_df = (
        union_by_name([days_df, daily_rates_df])
        .groupBy("day")
        .agg(F.max("rate").alias("rate"))
    )
    latest_posting = running_last(when(isnotnull("rate"), struct("day", "rate")))
    return with_running_aggregates(
        calendar_df, Ordering.uncut(calendar_df, [], ["day"]), posting=latest_posting
    ).drop("rate")


def price_at_current_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sales contract line's price with the wholesale price at the effective rate on the contract date.

    The effective rate is the last one posted on or before that day, and is null before the first posting.
    """
    tables = open_tables(spark, source)
    contracts_df = tables.delivery_contracts(col("contract_date").alias("day"))
    contract_rates_df = skew_safe_join(
        contracts_df, get_effective_rates(tables, contracts_df.select("day")), "day"
    )
    items_df = skew_safe_join(
        tables["contract_item"], contract_rates_df, "contract_id", "inner"
    )
    wholesale = pricing.wholesale_price(
        pricing.convert_usd_to_rub("last_price_usd", "posting.rate")
    ).cast(MONEY_TYPE)
    return skew_safe_join(
        items_df, tables["beer"].select("beer_id", "last_price_usd"), "beer_id"
    ).select(
        "contract_id",
        "beer_id",
        col("posting.day").alias("rate_date"),
        col("posting.rate").alias("exchange_rate"),
        wholesale.alias("wholesale_rub"),
        (col("price") - wholesale).alias("price_gap_rub"),
    )


def price_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Quote every line of the submitted sales orders at the current wholesale price, without booking anything.

    A beer without a wholesale price gets the fallback price, and an unknown beer gets a null price.
    """
    tables = open_tables(spark, source)
    prices_df = tables["beer"].select(
        "beer_id",
        pricing.selling_price().alias("price_rub"),
        pricing.is_price_missing().alias("default_price"),
    )
    lines_df = skew_safe_join(
        tables.requests("sell", "call_id", "beer_id", "quantity"), prices_df, "beer_id"
    )
    return lines_df.withColumn(
        "value_rub", round_money(col("quantity") * col("price_rub"))
    )


def publish_price_list(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the beers in stock as `price_list`, numbered and sorted by name.

    A beer without a wholesale price is listed at the fallback price and flagged with `default_price`.
    """
    tables = open_tables(spark, source)
    in_stock_df = tables["beer"].join(
        measures.stock_per_beer(tables).filter("total_stock > 0"), "beer_id"
    )
    breweries_df = (
        tables["partner"]
        .select("partner_id", "partner_name")
        .toDF("brewery_id", "brewery_name")
    )
    name_ordering = Ordering.of(tables["beer"], [], ["beer_name", "beer_id"])
    lines_df = with_running_aggregates(
        skew_safe_join(in_stock_df, breweries_df, "brewery_id"),
        name_ordering,
        line_no=running_sum(lit(1)),
    ).select(
        "line_no",
        "beer_id",
        "beer_name",
        "brewery_name",
        measures.reported_units("total_stock"),
        pricing.selling_price().alias("price_rub"),
        pricing.is_price_missing().alias("default_price"),
    )
    release = tables.publish(
        output_dir,
        {"price_list": lines_df.orderBy("line_no")},
        job="publish_price_list",
    )
    return release.read("price_list")
