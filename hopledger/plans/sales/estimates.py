"""Approximate sales metrics from fixed-size sketches, which support map-side aggregation for any group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from hopledger.operators.joins import union_by_name
from hopledger.plans import measures
from hopledger.sources.tables import Source, open_tables

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
REACH_LOG_REGISTERS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_QUANTILES = {"p05_price": 0.05, "p50_price": 0.5, "p95_price": 0.95}

# This many counters per possible best seller keeps the frequent-items sketch's error under 5% of the threshold.
COUNTERS_PER_BEST_SELLER = 60
REPORTING_MARGIN = 0.9


def approx_product_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct venues that bought each beer, per year and over 'all' years.

    Publishes `reach_sketch`, with one HyperLogLog sketch per beer and year. `estimate_reach` can merge these
    for any set of years without rescanning the shipments.
    """
    tables = open_tables(spark, source)
    purchases = measures.venue_purchases(
        tables, "beer_id", year("transfer_date").alias("sale_year")
    )
    sketches = purchases.groupBy("beer_id", "sale_year").agg(
        hll_sketch_agg("venue_id", REACH_LOG_REGISTERS).alias("venues")
    )
    published_sketches = tables.publish(
        output_dir, {"reach_sketch": sketches}, job="approx_product_reach"
    ).read("reach_sketch")
    yearly_reach = published_sketches.select(
        "beer_id",
        col("sale_year").cast("string").alias("sales_period"),
        hll_sketch_estimate("venues").alias("venue_estimate"),
    )
    return union_by_name(
        [
            yearly_reach,
            estimate_reach(published_sketches).withColumn("sales_period", lit("all")),
        ]
    )


def estimate_reach(
    sketches: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Merge `reach_sketch` rows into a `venue_estimate` per beer for the given years, or all years by default."""
    selected_sketches = (
        sketches if years is None else sketches.filter(col("sale_year").isin(*years))
    )
    return selected_sketches.groupBy("beer_id").agg(
        hll_sketch_estimate(hll_union_agg("venues")).alias("venue_estimate")
    )


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quantiles of each beer's selling price, to detect discounts and data entry errors.

    Lines with a positive quantity and price are weighted equally. The count, minimum and maximum are exact.
    """
    is_valid_sale = (col("quantity") > 0) & (col("actual_price") > 0)
    lines = open_tables(spark, source).shipments("actual_price", where=is_valid_sale)
    quantiles = percentile_approx(
        "actual_price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lines.groupBy("beer_id").agg(
        count("*").alias("line_count"),
        F.min("actual_price").alias("min_price"),
        *[quantiles[index].alias(name) for index, name in enumerate(PRICE_QUANTILES)],
        F.max("actual_price").alias("max_price"),
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find the beers that make up at least `min_share` of a warehouse's shipment lines.

    There are no false negatives, but beers up to 15% below the threshold may also be returned.
    """
    reporting_threshold = min_share * REPORTING_MARGIN
    max_results = int(2 / min_share)
    num_counters = int(COUNTERS_PER_BEST_SELLER / min_share)
    top_beers = call_function(
        "approx_top_k", col("beer_id"), lit(max_results), lit(num_counters)
    )
    lines = open_tables(spark, source).shipments("warehouse_id")
    return (
        lines.groupBy("warehouse_id")
        .agg(top_beers.alias("leaders"), count("*").alias("warehouse_lines"))
        .select(
            "warehouse_id",
            inline("leaders").alias("beer_id", "line_estimate"),
            "warehouse_lines",
        )
        .filter(col("line_estimate") >= col("warehouse_lines") * reporting_threshold)
    )
