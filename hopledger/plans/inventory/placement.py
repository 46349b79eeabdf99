"""Assign purchases to warehouses.

Goods bought on a venue's order should be stored near that venue, and all others near their brewery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when

from hopledger.functions.logic import (
    any_null,
    first_matching_condition,
    any_null_or_non_positive,
)
from hopledger.functions.money import from_thousandths, coalesce_zero, to_thousandths
from hopledger.operators.filling import allocate_to_nearest_sites
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.sites import SiteIndex
from hopledger.sources.scratch import stage
from hopledger.sources.sizes import stage_if_large
from hopledger.sources.tables import Source, Tables, open_tables

PLACEMENT_FIELDS = ("beer_id", "quantity", "purchase_type", "partner_id")


def get_warehouse_sites(tables: Tables) -> DataFrame:
    """Return the warehouses that have coordinates, with `site_id` and free capacity (`room`) in thousandths."""
    warehouse_totals = (
        tables["warehouse_stock"]
        .groupBy("warehouse_id")
        .agg(F.sum("quantity").alias("held"))
    )
    geocoded_warehouses = (
        tables["warehouse"]
        .dropna(subset=["latitude", "longitude"])
        .join(warehouse_totals, "warehouse_id", "left")
    )
    free_capacity = to_thousandths(col("capacity") - coalesce_zero("held")).alias(
        "room"
    )
    return geocoded_warehouses.select(
        col("warehouse_id").alias("site_id"), "latitude", "longitude", free_capacity
    )


def prepare_placement_requests(
    tables: Tables, requests: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the requests with their `amount` in thousandths, origin coordinates and any validation error (`fault`)."""
    with_brewery = skew_safe_join(
        requests, tables["beer"].select("beer_id", "brewery_id"), "beer_id"
    )
    origin_id = when(col("purchase_type") == "order", col("partner_id")).otherwise(
        col("brewery_id")
    )
    amount = to_thousandths(coalesce_zero("quantity")).alias("amount")
    purchases = with_brewery.select(
        "seq", *passthrough_cols, amount, origin_id.alias("partner_id")
    )
    with_coordinates = skew_safe_join(
        purchases,
        tables["partner"].select("partner_id", "latitude", "longitude"),
        "partner_id",
    )
    validation_error = first_matching_condition(
        bad_quantity=any_null_or_non_positive("amount"),
        no_origin=any_null("latitude", "longitude"),
    )
    return with_coordinates.withColumn("fault", validation_error).drop("partner_id")


def allocate_purchases_to_warehouses(
    tables: Tables, purchases: DataFrame, whole: bool
) -> DataFrame:
    """Allocate the output of `prepare_placement_requests` to warehouses, returning each part with its `outcome`.

    An invalid request yields a single part with its `fault` as the outcome.
    """
    valid_purchases = purchases.filter(isnull("fault")).withColumnRenamed("seq", "turn")
    parts = allocate_to_nearest_sites(
        valid_purchases, get_warehouse_sites(tables), whole
    ).select(
        col("turn").alias("seq"),
        "part_no",
        when(isnull("site_id"), "no_room").otherwise("placed").alias("outcome"),
        col("site_id").alias("warehouse_id"),
        from_thousandths("amount").alias("quantity"),
        from_thousandths("room_after").alias("room_after"),
    )
    return union_by_name(
        [
            parts,
            purchases.selectExpr("seq", "1 AS part_no", "fault AS outcome").dropna(),
        ]
    )


def nearest_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Find the nearest warehouse for each purchase, and the nearest one with enough free capacity.

    Requests are evaluated independently against current stock and reserve no capacity. Distances are great-circle.
    """
    tables = open_tables(spark, source)
    purchases = stage_if_large(
        prepare_placement_requests(tables, tables.requests("place", *PLACEMENT_FIELDS))
    )
    queries = purchases.select(
        "seq",
        "latitude",
        "longitude",
        explode(array(lit(None), "amount")).alias("amount"),
    )
    matches = SiteIndex.of(get_warehouse_sites(tables)).nearest(
        queries, ["seq", "amount"]
    )
    matches_by_request = union_by_name([purchases.select("seq"), matches]).groupBy(
        "seq"
    )
    requires_capacity = isnotnull("amount")
    return matches_by_request.agg(
        F.max(when(~requires_capacity, col("site_id"))).alias("nearest_id"),
        F.max(when(requires_capacity, col("site_id"))).alias("chosen_id"),
        F.max(when(requires_capacity, col("km"))).alias("distance_km"),
    )


def place_purchases_with_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each purchase in order, without splitting it, to the nearest warehouse with enough free capacity.

    Each placement consumes capacity. A later, smaller purchase may still fit where an earlier one did not.
    """
    tables = open_tables(spark, source)
    purchases = stage(
        prepare_placement_requests(tables, tables.requests("place", *PLACEMENT_FIELDS))
    )
    return allocate_purchases_to_warehouses(tables, purchases, whole=True).drop(
        "part_no", "quantity"
    )
