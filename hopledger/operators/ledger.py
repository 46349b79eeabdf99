"""Running balances, increased by receipts and decreased by issues, with a floor of zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from hopledger.functions.money import clamp_non_negative, coalesce_zero, cast_quantity
from hopledger.operators.joins import skew_safe_join
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import (
    running_min,
    with_running_aggregates,
    running_sum,
)
from hopledger.sources.scratch import stage


def compute_floored_balances(
    movements_df: DataFrame,
    openings_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `balance_before` and `balance_after` to movements with a signed `delta`.

    `openings_df` provides each key's `opening` balance. A key without one has a null balance until its first
    receipt. Any part of an issue that exceeds the balance is discarded, so the balance equals the plain
    running sum minus the most negative value, if any, that the sum has reached at an issue.
    """
    delta = col("delta")
    ordering = Ordering.of(movements_df, keys, order_by)
    joined_df = skew_safe_join(movements_df, openings_df.select(*keys, "opening"), keys)
    if ordering.block_count == 1:
        prefix_df = _with_prefix_aggregates(
            joined_df, ordering, delta, (delta > 0).cast("int"), when(delta < 0, delta)
        )
    else:
        prefix_df = _with_blockwise_prefix_aggregates(joined_df, ordering)

    has_balance = isnotnull("opening") | (col("_receipts") > 0)
    balance_before = (
        coalesce_zero("opening")
        + col("_moved")
        - least(coalesce_zero("opening") + col("_deepest"), lit(0))
    )
    balance_after = when(delta > 0, balance_before + delta).when(
        has_balance, clamp_non_negative(balance_before + delta)
    )
    return prefix_df.select(
        *movements_df.columns,
        cast_quantity(when(has_balance, balance_before)).alias("balance_before"),
        cast_quantity(balance_after).alias("balance_after")
    )


def _with_prefix_aggregates(
    df: DataFrame,
    ordering: Ordering,
    net_change: Column,
    receipt_count: Column,
    min_running_sum: Column,
) -> DataFrame:
    """Add aggregates over the preceding rows: their sum, receipt count, and minimum running sum at an issue.

    Each input row supplies the same three values for itself, so it can represent one movement or a whole block.
    """
    inclusive_df = with_running_aggregates(
        df,
        ordering,
        _moved=running_sum(net_change),
        _receipts=running_sum(receipt_count),
    )
    exclusive_df = inclusive_df.withColumns(
        {
            "_moved": col("_moved") - net_change,
            "_receipts": col("_receipts") - receipt_count,
        }
    )
    return with_running_aggregates(
        exclusive_df,
        ordering,
        _deepest=running_min(col("_moved") + min_running_sum, include_current=False),
    )


def _with_blockwise_prefix_aggregates(
    movements_df: DataFrame, ordering: Ordering
) -> DataFrame:
    """Compute prefix aggregates within each block, then combine them with the carry-over from prior blocks."""
    delta = col("delta")
    carry = col("_carry")
    partition_cols = [*ordering.keys, "_part"]
    partitioned_df = movements_df.withColumn(
        "_part", when(ordering.is_split(), ordering.block())
    )
    local_ordering = Ordering.uncut(partitioned_df, partition_cols, ordering.by)
    local_prefix_df = stage(
        _with_prefix_aggregates(
            partitioned_df,
            local_ordering,
            delta,
            (delta > 0).cast("int"),
            when(delta < 0, delta),
        )
    )

    grouped = local_prefix_df.filter(isnotnull("_part")).groupBy(*partition_cols)
    block_stats_df = grouped.agg(
        F.sum(delta).alias("moved"),
        count_if(delta > 0).alias("receipts"),
        F.min(when(delta < 0, col("_moved") + delta)).alias("deepest"),
    )
    block_ordering = Ordering.uncut(block_stats_df, ordering.keys, ["_part"])
    carries_df = _with_prefix_aggregates(
        block_stats_df, block_ordering, col("moved"), col("receipts"), col("deepest")
    )
    # There are at most two carry rows per block boundary, so the broadcast does not grow with the data.
    broadcast_df = broadcast(carries_df.select(struct("*").alias("_carry")))
    return local_prefix_df.join(
        broadcast_df,
        [col(name).eqNullSafe(carry[name]) for name in partition_cols],
        "left",
    ).withColumns(
        {
            "_moved": coalesce_zero(carry["_moved"]) + col("_moved"),
            "_receipts": coalesce_zero(carry["_receipts"]) + col("_receipts"),
            "_deepest": least(
                carry["_deepest"], coalesce_zero(carry["_moved"]) + col("_deepest")
            ),
        }
    )
