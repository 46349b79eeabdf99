"""Inventory costing by weighted average, moving average and FIFO. Each method costs a beer across all warehouses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from hopledger.functions.money import (
    clamp_non_negative,
    from_thousandths,
    round_money,
    coalesce_zero,
    rounded_ratio,
    to_thousandths,
    cast_quantity,
)
from hopledger.operators.joins import union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import (
    running_last,
    with_running_aggregates,
    running_sum,
)
from hopledger.plans import measures
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, Tables, open_tables


def weighted_unit_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each received beer's unit cost as the quantity-weighted average rouble price of its receipts.

    The profitability reports use this cost. It is null when the received quantities sum to zero.
    """
    return measures.receipts_per_beer(open_tables(spark, source)).select(
        "beer_id",
        measures.reported_units("received_qty"),
        round_money("received_value").alias("received_rub"),
        rounded_ratio("received_value", "received_qty").alias("unit_cost_rub"),
    )


def _build_stock_position(
    balance: Column, unit_cost: Column, cost_of_sales: Column, uncovered_qty: Column
) -> Column:
    return struct(
        cast_quantity(balance).alias("closing_qty"),
        unit_cost.cast("double").alias("unit_cost_rub"),
        cost_of_sales.cast("double").alias("cost_of_sales_rub"),
        cast_quantity(uncovered_qty).alias("uncovered_qty"),
    )


def _apply_daily_movements(position: Column, day: Column) -> Column:
    """Return the stock position after applying one day's receipts and then its shipments."""
    available_qty = position["closing_qty"] + day["received"]
    weighted_avg_cost = (
        position["closing_qty"] * position["unit_cost_rub"] + day["value"]
    ) / available_qty
    unit_cost = when(day["received"] > 0, weighted_avg_cost).otherwise(
        position["unit_cost_rub"]
    )
    issued_qty = least(day["shipped"], available_qty)
    return _build_stock_position(
        available_qty - issued_qty,
        unit_cost,
        position["cost_of_sales_rub"] + issued_qty * unit_cost,
        position["uncovered_qty"] + day["shipped"] - issued_qty,
    )


def moving_average_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Value each beer's closing stock and cost of sales using the moving average method.

    Each receipt updates the weighted average cost of the stock on hand. Shipments are costed at that average, and
    any quantity beyond the available stock is `uncovered_qty`. Within a day, receipts are applied before shipments.
    """
    tables = open_tables(spark, source)
    has_positive_qty = col("quantity") > 0
    receipts = tables.receipts(
        "invoice_date",
        "quantity",
        "price_rub",
        where=has_positive_qty & (col("price_rub") >= 0),
    ).select(
        "beer_id",
        col("invoice_date").alias("day"),
        col("quantity").alias("received"),
        (col("quantity") * col("price_rub")).alias("value"),
    )
    shipments = tables.shipments(
        "transfer_date", "quantity", where=has_positive_qty
    ).select(
        "beer_id", col("transfer_date").alias("day"), col("quantity").alias("shipped")
    )
    # A day's lines are equivalent to one receipt and one shipment. Pre-aggregating by day bounds the collected
    # array to one element per calendar day, however many lines a beer has.
    amount_cols = ("received", "value", "shipped")
    sum_exprs = [coalesce_zero(F.sum(name)).alias(name) for name in amount_cols]
    daily_totals = (
        union_by_name([receipts, shipments]).groupBy("beer_id", "day").agg(*sum_exprs)
    )
    history = sort_array(collect_list(struct("day", *amount_cols)))
    closing_position = aggregate(
        history, _build_stock_position(*[lit(0)] * 4), _apply_daily_movements
    )
    return (
        daily_totals.groupBy("beer_id")
        .agg(closing_position.alias("closing"))
        .select("beer_id", "closing.*")
    )


def _compute_cumulative_unit_ranges(tables: Tables) -> DataFrame:
    """Return each line's `size` and cumulative `end` in thousandths, summed per beer and movement direction."""

    def select_lines(
        table_name: str, day: str, document_col: str, *price_cols: str
    ) -> DataFrame:
        positive_lines = tables[table_name].filter(col("quantity") > 0)
        projected = positive_lines.select(
            "beer_id",
            lit(not price_cols),
            day,
            document_col,
            to_thousandths("quantity"),
            *price_cols
        )
        return projected.toDF(
            "beer_id", "is_shipment", "day", "document_id", "size", *price_cols
        )

    receipts = select_lines("invoice_line", "invoice_date", "invoice_id", "price_rub")
    movements = union_by_name(
        [receipts, select_lines("transfer_line", "transfer_date", "document_id")]
    )
    chronological_order = Ordering.of(
        movements, ["beer_id", "is_shipment"], ["day", "document_id"]
    )
    return with_running_aggregates(
        movements.distinct(), chronological_order, end=running_sum("size")
    ).drop("day")


def fifo_cost_of_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of each shipment line by matching it to receipts in FIFO order.

    The nth unit shipped of a beer is matched to the nth unit received, even if that receipt is dated later.

    Receipts and shipments are treated as intervals of cumulative quantity. From the start of a line to the next
    end of any line, one receipt overlaps one shipment, so a single ordered scan finds every match.
    """
    is_shipment = col("is_shipment")
    start = col("end") - col("size")
    ranges = stage(
        _compute_cumulative_unit_ranges(open_tables(spark, source))
    ).withColumn("place", 2 * start + is_shipment.cast("int"))
    segments = with_running_aggregates(
        ranges,
        Ordering.of(ranges, ["beer_id"], ["place"]),
        receipt_end=running_last(when(~is_shipment, col("end"))),
        receipt_price=running_last("price_rub"),
        shipment_end=running_last(when(is_shipment, col("end"))),
        shipment=running_last(when(is_shipment, col("document_id"))),
    ).filter(col("shipment_end") > start)

    matched_size = clamp_non_negative(
        least(coalesce_zero("receipt_end"), "shipment_end") - start
    )
    shipped_size = when(is_shipment, col("size"))
    return segments.groupBy(col("shipment").alias("document_id"), "beer_id").agg(
        from_thousandths(F.sum(matched_size)).alias("matched_qty"),
        from_thousandths(F.sum(shipped_size) - F.sum(matched_size)).alias(
            "unmatched_qty"
        ),
        count_if(matched_size > 0).alias("receipt_count"),
        round_money(
            coalesce_zero(F.sum(from_thousandths(matched_size) * col("receipt_price")))
        ).alias("cost_rub"),
    )
