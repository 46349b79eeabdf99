"""Split inbound purchases and outbound deliveries across warehouses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
)

from hopledger.functions.geography import great_circle_km, geo_point
from hopledger.operators.drawing import allocate_supplies_in_order
from hopledger.operators.joins import skew_safe_join
from hopledger.plans import measures
from hopledger.plans.inventory.movements import to_stock_table, subtract_from_stock
from hopledger.plans.inventory.placement import (
    PLACEMENT_FIELDS,
    prepare_placement_requests,
    allocate_purchases_to_warehouses,
)
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.plans.outputs import publish_result
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

DELIVERY_PARTS = "delivery_part"


def _group_sites_by_pool(supplies: DataFrame) -> DataFrame:
    """Collect each pool's `sites`. The array is bounded by the warehouse count, which does not grow with sales."""
    return supplies.groupBy("pool").agg(
        collect_list(struct("supply", geo_point().alias("position"))).alias("sites")
    )


def _sort_sites_by_distance(sites_col: str, origin_col: str) -> Column:
    """Return warehouse ids sorted by distance from the origin, with unknown distances last and ties broken by id."""

    def sort_key(site: Column) -> Column:
        distance_km = coalesce(
            great_circle_km(col(origin_col), site["position"]), lit(float("inf"))
        )
        return struct(distance_km.alias("km"), site["supply"].alias("supply"))

    return sort_array(transform(sites_col, sort_key))["supply"].alias("visits")


@removes_staging
def split_purchases_over_warehouses(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split purchases, in request order, across the nearest warehouses, filling each before using the next.

    Returns a 'placed' part per warehouse used, and a final 'no_room' part for any remainder. A request without a
    positive quantity or origin coordinates is rejected entirely. Publishes `purchase_part` (the quantities each
    warehouse will receive) and `unplaced_purchase`. Stock is not updated until the goods arrive.
    """
    tables = open_tables(spark, source)
    requests = stage(
        prepare_placement_requests(
            tables, tables.requests("place", *PLACEMENT_FIELDS), "beer_id"
        )
    )
    parts = stage(
        allocate_purchases_to_warehouses(tables, requests, whole=False).join(
            requests.select("seq", "beer_id"), "seq"
        )
    )
    output_tables = {
        "purchase_part": parts.filter("outcome = 'placed'").drop("outcome"),
        "unplaced_purchase": parts.filter("outcome != 'placed'").drop(
            "warehouse_id", "room_after"
        ),
    }
    result = parts.drop("beer_id")
    return publish_result(
        result,
        tables,
        output_dir,
        job="split_purchases_over_warehouses",
        written=output_tables,
    )


def _get_outstanding_demand(tables: Tables) -> DataFrame:
    """Return open planned deliveries with their `need`, the quantity neither shipped nor sourced by an earlier run."""
    deliveries = measures.deliveries_with_shipments(tables).filter(isnotnull("beer_id"))
    covered_qty = col("shipped_qty")
    if (previous_parts := tables.accumulated(DELIVERY_PARTS)) is not None:
        already_sourced = previous_parts.groupBy(*PLAN_ITEM_KEY).agg(
            F.max("covered_qty").alias("sourced_qty")
        )
        deliveries = deliveries.join(already_sourced, PLAN_ITEM_KEY, "left")
        covered_qty = greatest("shipped_qty", "sourced_qty")
    return deliveries.withColumns(
        {"need": col("quantity") - covered_qty, "covered_qty": covered_qty}
    ).filter("need > 0")


@removes_staging
def source_deliveries(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Source every open planned delivery from the warehouses nearest to its venue, decrementing their stock.

    Deliveries are processed by due date, nulls last, regardless of flags or payments. Returns a part per warehouse
    used, and a final part with a null warehouse for any unmet demand. Publishes `delivery_part` (the quantities each
    warehouse will ship), `unmet_delivery` and the decremented `warehouse_stock`. A later run that reads this output
    sources only the remaining demand.
    """
    tables = open_tables(spark, source)
    available_stock = skew_safe_join(
        tables["warehouse_stock"].filter("quantity > 0"),
        tables["warehouse"],
        "warehouse_id",
        "inner",
    )
    supplies = available_stock.withColumnsRenamed(
        {"beer_id": "pool", "warehouse_id": "supply", "quantity": "left"}
    )
    partners = tables["partner"].select("partner_id", geo_point().alias("origin"))
    venues = skew_safe_join(
        tables["contract"].select("contract_id", "partner_id"), partners, "partner_id"
    )

    demand = skew_safe_join(
        _get_outstanding_demand(tables), venues, "contract_id"
    ).withColumnRenamed("beer_id", "pool")
    order_cols = ["undated", "due_date", *PLAN_ITEM_KEY]
    demand_with_sites = skew_safe_join(
        demand.withColumn("undated", isnull("due_date")),
        _group_sites_by_pool(supplies),
        "pool",
    )
    demand_with_sites = demand_with_sites.select(
        "pool",
        *order_cols,
        "need",
        "covered_qty",
        _sort_sites_by_distance("sites", "origin"),
    )
    column_mapping = {
        "pool": "beer_id",
        "supply": "warehouse_id",
        "taken": "quantity",
        "left_after": "stock_after",
    }
    parts = allocate_supplies_in_order(
        demand_with_sites, supplies, order_cols
    ).withColumnsRenamed(column_mapping)

    result_cols = [*PLAN_ITEM_KEY, "part_no", *column_mapping.values()]
    allocated_parts = parts.filter(isnotnull("warehouse_id"))
    covered_qty = col("covered_qty") + F.sum("quantity").over(
        Window.partitionBy(*PLAN_ITEM_KEY).orderBy("part_no")
    )
    output_tables = {
        DELIVERY_PARTS: allocated_parts.select(
            *result_cols, covered_qty.alias("covered_qty")
        ),
        "unmet_delivery": parts.filter(isnull("warehouse_id")).select(
            *PLAN_ITEM_KEY, "beer_id", "due_date", "quantity"
        ),
        "warehouse_stock": to_stock_table(
            subtract_from_stock(tables["warehouse_stock"], allocated_parts)
        ),
    }
    return publish_result(
        parts.select(*result_cols),
        tables,
        output_dir,
        job="source_deliveries",
        written=output_tables,
    )
