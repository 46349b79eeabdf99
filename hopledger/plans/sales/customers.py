"""Sales, payment and similarity analytics for venues. A venue is the partner on a delivery contract."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from hopledger.business import PERIOD_START
from hopledger.functions.dates import month_index, month_start
from hopledger.functions.money import (
    WHOLE_NUMBER_TYPE,
    shipment_line_amount,
    round_money,
    coalesce_zero,
    percent,
)
from hopledger.operators.components import connected_components, edges_by_shared_key
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.similarity import find_similar_sets
from hopledger.plans import measures
from hopledger.plans.measures import reported_units, sales_rub
from hopledger.sources.tables import Source, open_tables

MIN_PHONE_DIGITS = 7


def daily_customer_sales(
    spark: SparkSession, source: Source, *, period_start: date = PERIOD_START
) -> DataFrame:
    """Return each venue's daily sales in the period, with the days since its previous sale in the period."""
    daily_sales = measures.daily_venue_sales(
        open_tables(spark, source), measures.shipped_since(period_start)
    )
    return measures.with_gap_days(daily_sales).select(
        "venue_id",
        col("transfer_date").alias("sale_date"),
        sales_rub(),
        reported_units("qty_sold"),
        "gap_days",
    )


def customer_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each venue's daily statement: amount paid, amount shipped and running balance.

    A negative balance means that the venue owes money.
    """
    tables = open_tables(spark, source)
    payments = tables.payments(
        "incoming", col("payment_date").alias("entry_date"), col("amount").alias("paid")
    )
    shipments = tables.shipments(
        "contract_id", "transfer_date", "quantity", "actual_price"
    ).select(
        "contract_id",
        col("transfer_date").alias("entry_date"),
        shipment_line_amount().alias("shipped"),
    )
    daily_totals = (
        measures.with_venue_id(union_by_name([payments, shipments]), tables)
        .groupBy("venue_id", "entry_date")
        .agg(
            round_money(coalesce_zero(F.sum("paid"))).alias("paid_rub"),
            round_money(coalesce_zero(F.sum("shipped"))).alias("shipped_rub"),
        )
    )
    running_window = Window.partitionBy("venue_id").orderBy("entry_date")
    return daily_totals.withColumn(
        "balance_rub", F.sum(col("paid_rub") - col("shipped_rub")).over(running_window)
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly venue retention, with cohorts defined by the month of first purchase."""
    active_months = measures.venue_purchases(
        open_tables(spark, source), month_start("transfer_date")
    ).distinct()
    cohort_counts = (
        active_months.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("venue_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month_start") - month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_venues"))
    )
    # Every venue is active in its first month, so the maximum monthly count equals the cohort size.
    return cohort_counts.withColumn(
        "cohort_size", F.max("active_venues").over(Window.partitionBy("cohort_month"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_venues",
        percent(col("active_venues").cast(WHOLE_NUMBER_TYPE), "cohort_size")
        .cast("decimal(5,2)")
        .alias("retention_pct"),
    )


def _normalize_name(column: str) -> Column:
    return nullif(regexp_replace(trim(lower(column)), " +", " "), lit(""))


def duplicate_venue_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate venue records, using the lowest venue id in each group as its `group_id`.

    Records match on the digits of their phone number, or on name and city after normalizing case and spacing.
    Matching is transitive, and an unmatched record forms its own group.
    """
    venues = (
        open_tables(spark, source)
        .venues("partner_name", "city", "phone")
        .withColumnRenamed("partner_id", "node")
    )
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    phone_key = when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits)
    name_key = concat(
        length(_normalize_name("city")).cast("string"),
        lit(":"),
        _normalize_name("city"),
        _normalize_name("partner_name"),
    )
    match_keys = venues.select(
        "node", explode(array(phone_key, name_key)).alias("link")
    ).dropna()

    components = connected_components(edges_by_shared_key(match_keys))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return venues.join(
        skew_safe_join(components, groups, "component", "inner"), "node", "left"
    ).select(
        col("node").alias("venue_id"),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def similar_venues(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: Decimal = Decimal("0.5"),
    min_beers: int = 4
) -> DataFrame:
    """Find all pairs of venues with similar sets of contracted beers.

    Uses Jaccard similarity (intersection size over union size). Venues with fewer than `min_beers` beers
    are excluded, since very small sets match by chance.
    """
    tables = open_tables(spark, source)
    venue_beers = measures.with_venue_id(tables["contract_item"], tables).select(
        col("venue_id").alias("set_id"), col("beer_id").alias("element")
    )
    pairs = find_similar_sets(venue_beers, Fraction(str(min_similarity)), min_beers)
    return pairs.toDF("venue_a", "venue_b", "shared_beers", "similarity")
