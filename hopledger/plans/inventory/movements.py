"""Apply stock movement requests to balances: positive quantities are receipts and negative ones are issues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from hopledger.functions.logic import any_null
from hopledger.functions.money import (
    clamp_non_negative,
    coalesce_zero,
    overflows_type,
    cast_quantity,
)
from hopledger.operators.changes import conform_to_schema
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ledger import compute_floored_balances
from hopledger.plans.measures import STOCK_KEY, reported_units
from hopledger.plans.outputs import OVERFLOW, QUARANTINE_PREFIX, publish_result
from hopledger.sources.schema import QUANTITY, TABLES
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.sizes import stage_if_large
from hopledger.sources.tables import Source, Tables, open_tables


def is_movement() -> Column:
    """Return a predicate for 'move' requests with a non-null warehouse and beer and a non-zero quantity."""
    return (col("kind") == "move") & ~any_null(*STOCK_KEY) & (col("quantity") != 0)


def _get_movement_requests(tables: Tables, condition: Column) -> DataFrame:
    return tables.requests(
        "move", *STOCK_KEY, "quantity", where=is_movement() & condition
    )


def to_stock_table(balances: DataFrame) -> DataFrame:
    """Conform balances to the `warehouse_stock` schema."""
    return conform_to_schema(balances, TABLES["warehouse_stock"].schema)


def apply_stock_balances(tables: Tables, balances: DataFrame) -> dict[str, DataFrame]:
    """Build `warehouse_stock` from the balances. On overflow, keep the stored balance and quarantine the new one."""
    is_overflow = overflows_type("quantity", QUANTITY)
    quarantined = balances.filter(is_overflow).select(
        *STOCK_KEY, "quantity", lit(OVERFLOW).alias("outcome")
    )
    unchanged = skew_safe_join(
        tables["warehouse_stock"],
        quarantined.select(*STOCK_KEY),
        STOCK_KEY,
        "left_semi",
    )
    stock = to_stock_table(balances.filter(~is_overflow)).union(unchanged)
    return {
        "warehouse_stock": stock,
        f"{QUARANTINE_PREFIX}warehouse_stock": quarantined,
    }


def add_to_stock(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return all balances after adding the received quantities. New (warehouse, beer) pairs start at 0."""
    entries = union_by_name(
        [stock, receipts.select(*STOCK_KEY, col("quantity").alias("added_qty"))]
    )
    merged = entries.groupBy(*STOCK_KEY).agg(
        F.max("quantity").alias("stored"), F.sum("added_qty").alias("added_qty")
    )
    merge_action = (
        when(isnull("stored"), "inserted")
        .when(isnull("added_qty"), "unchanged")
        .otherwise("updated")
    )
    return merged.select(
        *STOCK_KEY,
        cast_quantity(coalesce_zero("stored") + coalesce_zero("added_qty")).alias(
            "quantity"
        ),
        reported_units("added_qty"),
        merge_action.alias("merge_action"),
    )


def subtract_from_stock(stock: DataFrame, issues: DataFrame) -> DataFrame:
    """Return all stored balances after subtracting the issued quantities (given as positive), flooring at 0."""
    issued_totals = issues.groupBy(*STOCK_KEY).agg(
        F.sum("quantity").alias("issued_qty")
    )
    remaining_qty = col("quantity") - col("issued_qty")
    return stock.join(issued_totals, STOCK_KEY, "left").select(
        *STOCK_KEY,
        cast_quantity(
            when(isnull("issued_qty"), col("quantity")).otherwise(
                clamp_non_negative(remaining_qty)
            )
        ).alias("quantity"),
        reported_units("issued_qty"),
        cast_quantity(clamp_non_negative(-remaining_qty)).alias("shortfall_qty"),
    )


@removes_staging
def upsert_stock_receipts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert all incoming movements into the stock balances and publish `warehouse_stock`.

    The result includes every balance at its full value. Those that overflow the table's quantity type are
    written to `quarantined_warehouse_stock`.
    """
    tables = open_tables(spark, source)
    receipts = _get_movement_requests(tables, col("quantity") > 0)
    merged = stage(add_to_stock(tables["warehouse_stock"], receipts))
    output_tables = apply_stock_balances(tables, merged)
    return publish_result(
        merged,
        tables,
        output_dir,
        job="upsert_stock_receipts",
        written=output_tables,
        handled=receipts,
    )


@removes_staging
def decrement_stock_issues(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Subtract all outgoing movements from the stock balances and publish `warehouse_stock`.

    An issue never makes a balance negative or inserts a new one. Any unfulfilled quantity is `shortfall_qty`.
    """
    tables = open_tables(spark, source)
    issues = _get_movement_requests(tables, col("quantity") < 0).withColumn(
        "quantity", -col("quantity")
    )
    updated_stock = stage(subtract_from_stock(tables["warehouse_stock"], issues))
    output_tables = {"warehouse_stock": to_stock_table(updated_stock)}
    return publish_result(
        updated_stock,
        tables,
        output_dir,
        job="decrement_stock_issues",
        written=output_tables,
        handled=issues,
    )


def stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the movements in order and return the running balance after each.

    Balances are floored at zero and shortfalls are not carried forward: from 10, applying -15 and +5 gives 0 and 5.
    A (warehouse, beer) pair with no stock record has a null balance until its first receipt.
    """
    tables = open_tables(spark, source)
    movements = stage_if_large(
        _get_movement_requests(tables, lit(True))
    ).withColumnRenamed("quantity", "delta")
    opening_balances = tables["warehouse_stock"].withColumnRenamed(
        "quantity", "opening"
    )
    return compute_floored_balances(
        movements, opening_balances, STOCK_KEY, ["seq"]
    ).drop("balance_before")
