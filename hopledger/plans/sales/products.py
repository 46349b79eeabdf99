"""Product sales reports: revenue, margins, regional rankings, ABC classes and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    row_number,
    when,
    year,
)

from hopledger.business import PERIOD_START
from hopledger.functions import profit
from hopledger.functions.dates import month_start
from hopledger.functions.money import percent, rounded_ratio
from hopledger.operators.joins import skew_safe_join
from hopledger.operators.ordering import Ordering
from hopledger.operators.pairs import find_frequent_pairs
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.plans import measures
from hopledger.plans.measures import reported_units, sales_rub, sales_totals
from hopledger.session import get_shuffle_partitions
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, Tables, open_tables

UNKNOWN = "unknown"


def product_sales(
    spark: SparkSession, source: Source, *, period_start: date | None = None
) -> DataFrame:
    """Aggregate sales per shipped beer, over all dates or from `period_start` onwards.

    `avg_sell_price_rub` is a simple average over lines and `avg_unit_price_rub` is quantity-weighted, so a gap
    between the two indicates discounts on large lines. Beers missing from the catalogue are included.
    """
    period_filter = measures.shipped_since(period_start) if period_start else None
    return measures.sales_per_beer(open_tables(spark, source), period_filter).select(
        "beer_id",
        "line_count",
        reported_units("qty_sold"),
        sales_rub(),
        rounded_ratio("price_sum", "line_count").alias("avg_sell_price_rub"),
        rounded_ratio("sales", "qty_sold").alias("avg_unit_price_rub"),
    )


def monthly_product_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Report each beer's monthly profit against the full cost of the units sold.

    Unit cost is the quantity-weighted average rouble price of all the beer's receipts, or 0 if it has none.
    """
    tables = open_tables(spark, source)
    tables = _range_partition_by_beer(tables)
    lines = tables.shipments("transfer_date", "quantity", "actual_price")
    monthly_sales = lines.groupBy("beer_id", month_start("transfer_date")).agg(
        *sales_totals()
    )
    return profit.with_cost_fraction(
        monthly_sales.join(measures.receipts_per_beer(tables), "beer_id", "left")
    ).select(
        "beer_id",
        "month_start",
        reported_units("qty_sold"),
        sales_rub(),
        profit.total_cost().alias("total_cost_rub"),
        profit.gross_profit().alias("gross_profit_rub"),
        profit.return_on_cost().alias("efficiency_pct"),
        profit.profit_margin().alias("margin_pct"),
    )


def _range_partition_by_beer(tables: Tables) -> Tables:
    """Range-partition the line tables so that the task that deduplicates them can also pre-aggregate by beer.

    Hash partitioning would scatter a beer's lines, leaving nearly one partial aggregate per line to shuffle. Ranges
    co-locate them and still split a skewed beer or day across tasks, at the cost of a scan to sample the bounds.
    """
    # Both deduplication steps run in one task here, each with its own hash table, so halve the rows per task.
    num_partitions = 2 * get_shuffle_partitions(tables.spark)
    range_keys = {
        "transfer_line": ("beer_id", "transfer_date", "document_id"),
        "invoice_line": ("beer_id", "invoice_id"),
    }
    return tables.replacing(
        **{
            name: tables[name].repartitionByRange(num_partitions, *cols)
            for name, cols in range_keys.items()
        }
    )


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by year, country of origin and style, with subtotals and exact distinct venue counts.

    `rollup_depth` is how many of the three columns a row is grouped by; the others are null.
    """
    tables = open_tables(spark, source)
    countries = tables["partner"].select(
        col("partner_id").alias("brewery_id"), "country"
    )
    beer_origins = skew_safe_join(
        tables["beer"].select("beer_id", "brewery_id", "style"), countries, "brewery_id"
    )
    lines = tables.shipments("contract_id", "transfer_date", "quantity", "actual_price")
    enriched_lines = measures.with_venue_id(
        skew_safe_join(lines, beer_origins, "beer_id"), tables, "left"
    )

    # A rollup duplicates each row once per grouping level, so pre-aggregate the lines by venue.
    venue_totals = (
        enriched_lines.fillna(UNKNOWN, ["country", "style"])
        .groupBy(
            year("transfer_date").alias("sale_year"), "country", "style", "venue_id"
        )
        .agg(count("*").alias("line_count"), *sales_totals())
    )
    totals = venue_totals.rollup("sale_year", "country", "style").agg(
        (3 - bit_count(grouping_id())).alias("rollup_depth"),
        *[F.sum(name).alias(name) for name in ("line_count", "qty_sold", "sales")],
        count_distinct("venue_id").alias("venue_count"),
    )
    return totals.select(
        "rollup_depth",
        "sale_year",
        "country",
        "style",
        "line_count",
        reported_units("qty_sold"),
        sales_rub(),
        "venue_count",
    )


def top_products_by_city(
    spark: SparkSession,
    source: Source,
    *,
    period_start: date = PERIOD_START,
    top: int = 5
) -> DataFrame:
    """Find the period's best-selling beers, by revenue, in each city that has venues."""
    tables = open_tables(spark, source)
    cities = tables.venues("city").dropna()
    contracts = skew_safe_join(
        tables.delivery_contracts("partner_id"), cities, "partner_id", "inner"
    )
    lines = tables.shipments(
        "contract_id",
        "quantity",
        "actual_price",
        where=measures.shipped_since(period_start),
    )
    totals = (
        skew_safe_join(lines, contracts, "contract_id", "inner")
        .groupBy("city", "beer_id")
        .agg(*sales_totals(), count_distinct("partner_id").alias("venue_count"))
    )
    # Spark applies the rank limit before the shuffle, so a large city shuffles only a few rows per task.
    rank_window = Window.partitionBy("city").orderBy(desc("sales"), "beer_id")
    return (
        totals.withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .select(
            "city",
            "sales_rank",
            "beer_id",
            sales_rub(),
            reported_units("qty_sold"),
            "venue_count",
        )
    )


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    *,
    period_start: date = PERIOD_START,
    a_pct: int = 80,
    b_pct: int = 95
) -> DataFrame:
    """Rank beers by the period's revenue and classify each by the cumulative share of the beers ranked above it.

    A beer is 'A' if that share is below `a_pct`, 'B' if it is below `b_pct`, and 'C' otherwise.
    """
    sales = measures.sales_per_beer(
        open_tables(spark, source), measures.shipped_since(period_start)
    )
    positive_sales = stage(
        sales.select("beer_id", sales_rub()).filter(col("sales_rub") > 0)
    )
    with_sort_key = positive_sales.withColumn("_negated", -col("sales_rub"))
    ranked = with_running_aggregates(
        with_sort_key,
        Ordering.of(with_sort_key, [], ["_negated", "beer_id"]),
        sales_rank=running_sum(lit(1)),
        cumulative_rub=running_sum("sales_rub"),
    ).withColumn("revenue", positive_sales.agg(F.sum("sales_rub")).scalar())
    preceding_sales_x100 = (col("cumulative_rub") - col("sales_rub")) * 100
    revenue = col("revenue")
    return ranked.select(
        "beer_id",
        "sales_rank",
        "sales_rub",
        "cumulative_rub",
        percent("cumulative_rub", revenue).cast("decimal(5,2)").alias("cumulative_pct"),
        when(preceding_sales_x100 < revenue * a_pct, "A")
        .when(preceding_sales_x100 < revenue * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def products_ordered_together(
    spark: SparkSession, source: Source, *, min_contracts: int = 3
) -> DataFrame:
    """Find the pairs of beers that co-occur in at least `min_contracts` delivery contracts.

    `lift` is the ratio of observed co-occurrences to those expected if the beers were ordered independently.
    """
    tables = open_tables(spark, source)
    ordered_items = (
        tables["contract_item"]
        .filter(col("quantity") > 0)
        .select("contract_id", "beer_id")
    )
    baskets = stage(
        skew_safe_join(
            ordered_items, tables.delivery_contracts(), "contract_id", "left_semi"
        ).toDF("basket", "item")
    )
    item_counts = baskets.groupBy("item").count()

    pairs = find_frequent_pairs(baskets, min_contracts).toDF(
        "beer_a", "beer_b", "together_count"
    )
    pairs = skew_safe_join(
        pairs, item_counts.toDF("beer_a", "count_a"), "beer_a", "inner"
    )
    pairs = skew_safe_join(
        pairs, item_counts.toDF("beer_b", "count_b"), "beer_b", "inner"
    )
    basket_count = baskets.agg(count_distinct("basket")).scalar()
    count_product = col("count_a").cast("double") * col("count_b")
    return pairs.withColumn(
        "lift", col("together_count").cast("double") * basket_count / count_product
    )
