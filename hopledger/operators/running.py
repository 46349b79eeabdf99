"""Skew-safe running aggregates and row numbers that spread a hot key across tasks.

Each block of an `Ordering` is scanned independently, then combined with its carry-in: the aggregate of the
same key over all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from hopledger.functions.money import as_column, coalesce_zero
from hopledger.operators.ordering import BLOCK, Ordering


@dataclass(frozen=True)
class RunningAggregate:
    """A value, its window function, and a function that merges an earlier and a later result; either may be null."""

    value: Column
    scan: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool = True
    depends_on_order: bool = False

    def of_block(self, sort_key: Column) -> Column:
        """Return the aggregate over a whole block, whose rows are ordered by `sort_key`."""
        if self.depends_on_order:
            return max_by(self.value, when(self.value.isNotNull(), sort_key))
        return self.scan(self.value)


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum that includes the current row and treats nulls as zero."""
    return RunningAggregate(
        coalesce_zero(value),
        F.sum,
        lambda earlier, later: coalesce_zero(earlier) + later,
    )


def running_min(value: Column | str, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative minimum that ignores nulls."""
    return RunningAggregate(as_column(value), F.min, least, include_current)


def running_last(value: Column | str, include_current: bool = True) -> RunningAggregate:
    """Define a forward fill of the last non-null value."""
    return RunningAggregate(
        as_column(value),
        lambda values: last(values, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
        include_current,
        depends_on_order=True,
    )


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate. The order columns must uniquely identify a row within its key."""
    # A key with no range boundary fits in one window partition, so its rows skip the block lookup.
    block_id = (
        when(ordering.is_split(), ordering.block())
        if ordering.keys
        else ordering.block()
    )
    block_window = Window.partitionBy(*ordering.keys, BLOCK).orderBy(*ordering.by)
    scanned_df = df.withColumn(BLOCK, block_id).withColumns(
        {
            name: agg.scan(agg.value).over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, 0 if agg.include_current else -1
                )
            )
            for name, agg in aggregates.items()
        }
    )
    if ordering.block_count == 1:
        return scanned_df.drop(BLOCK)

    carry_in = col("_carry")
    join_conditions = [
        col(BLOCK) == carry_in["_of_block"],
        *[col(key).eqNullSafe(carry_in[key]) for key in ordering.keys],
    ]
    # There are at most two carry-ins per range boundary, so the broadcast does not grow with the data.
    combined_df = scanned_df.join(
        broadcast(_compute_block_carry_ins(df, ordering, aggregates)),
        join_conditions,
        "left",
    ).withColumns(
        {
            name: agg.combine(carry_in[name], col(name))
            for name, agg in aggregates.items()
        }
    )
    return combined_df.drop(BLOCK, "_carry")


def _compute_block_carry_ins(
    df: DataFrame, ordering: Ordering, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each block of each split key, compute the key's aggregates over all preceding blocks."""
    sort_key = struct(*ordering.by) if len(ordering.by) > 1 else col(*ordering.by)
    subtotals_df = (
        df.filter(ordering.is_split())
        .groupBy(*ordering.keys, ordering.block().alias("_of_block"))
        .agg(*[agg.of_block(sort_key).alias(name) for name, agg in aggregates.items()])
    )
    exclusive_aggregates = {
        name: replace(agg, value=col(name), include_current=False)
        for name, agg in aggregates.items()
    }
    carry_ins_df = with_running_aggregates(
        subtotals_df,
        Ordering.uncut(subtotals_df, ordering.keys, ["_of_block"]),
        **exclusive_aggregates
    )
    return carry_ins_df.select(struct("*").alias("_carry"))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per key or across the whole DataFrame."""
    return with_running_aggregates(
        df, Ordering.of(df, keys, order_by), **{output_col: running_sum(lit(1))}
    )
