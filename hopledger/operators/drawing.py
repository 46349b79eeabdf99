"""Sequential allocation of limited supplies to claims, where a claim may be split across several supplies.

Claims are partitioned into ordered blocks, so a large pool spans many tasks. Each attempt allocates many blocks
speculatively in parallel from the current supplies. Prefix sums of their usage then identify each pool's first block
that over-allocated; all earlier blocks are final, and the pool's next attempt starts there. That attempt covers twice
as many blocks as the previous one finalized, so the total work is at most about three passes over the claims,
regardless of the number of blocks or exhausted supplies.
"""

from collections.abc import Iterator, Sequence
from decimal import localcontext
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, isnotnull, lit, size
from pyspark.sql.types import StructType

from hopledger.functions.money import coalesce_zero, cast_quantity
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import BLOCK, Ordering
from hopledger.session import register_pickle_by_value
from hopledger.sources.scratch import stage

register_pickle_by_value(__name__)

SUPPLY_KEY = ["pool", "supply"]
ALLOCATION_SCHEMA = (
    "part_no int, supply long, taken decimal(38,3), left_after decimal(38,3)"
)

# Maximum number of rows converted to Python objects at a time; the rest of the block stays in Arrow.
SLICE_ROWS = 2048


def allocate_supplies_in_order(
    claims: DataFrame, supplies: DataFrame, by: Sequence[str], every_visit: bool = False
) -> DataFrame:
    """Greedily allocate to each claim from its candidate supplies, ordering claims by the `by` columns.

    Claims have a `pool`, a `need` and `visits`, a list of distinct candidate supplies in that pool; `by` must uniquely
    identify a claim within its pool. Supplies have a `pool`, a numeric `supply` id and a non-negative quantity `left`.

    Returns one row per claim and supply used (or per candidate supply, with `every_visit`), containing the claim's
    other columns, a 1-based `part_no`, `supply`, `taken` and `left_after`. Any shortfall is reported as `taken` in a
    final row with a null `supply`.
    """
    claims = stage(claims.withColumn("need", cast_quantity("need")))
    row_weight = greatest(size("visits"), lit(1)) if every_visit else None
    ordering = Ordering.of(claims, ["pool"], by, weight=row_weight)
    pending_df = claims.withColumn(BLOCK, ordering.block())
    supplies = supplies.select(*SUPPLY_KEY, cast_quantity("left").alias("left"))
    if ordering.block_count == 1:
        return stage(_tried(pending_df, supplies, by, every_visit).drop(BLOCK))

    finalized_dfs, active_df, ranges_df = (
        [],
        pending_df,
        _initial_block_ranges(pending_df),
    )
    while True:
        attempt_df = stage(_tried(active_df, supplies, by, every_visit))
        usage_df = stage(_compute_supply_usage(attempt_df))
        ranges_df = stage(_with_first_open_block(ranges_df, usage_df))
        corrected_df = skew_safe_join(
            _filter_finalized_rows(attempt_df, ranges_df),
            usage_df.filter("used_earlier > 0"),
            [*SUPPLY_KEY, BLOCK],
        )
        corrected_df = corrected_df.withColumn(
            "left_after",
            cast_quantity(col("left_after") - coalesce_zero("used_earlier")),
        )
        finalized_dfs.append(corrected_df.select(*attempt_df.columns).drop(BLOCK))
        consumed_df = (
            _filter_finalized_rows(usage_df, ranges_df)
            .groupBy(*SUPPLY_KEY)
            .agg(F.sum("used").alias("used"))
        )

        ranges_df = _next_block_ranges(ranges_df)
        # Safe to collect: the session configuration bounds the number of blocks.
        blocks = [
            block
            for (block,) in ranges_df.selectExpr("explode(sequence(start, stop - 1))")
            .distinct()
            .collect()
        ]
        if not blocks:
            return stage(union_by_name(finalized_dfs))
        if len(finalized_dfs) == 1:
            # Partition by block so that partition pruning limits each attempt to the files of its own blocks.
            pending_df = stage(
                _filter_to_block_ranges(pending_df, ranges_df, "pool_stop").hint(
                    "rebalance", BLOCK
                ),
                partition_by=[BLOCK],
            )
        active_df = _filter_to_block_ranges(
            pending_df.filter(col(BLOCK).isin(blocks)), ranges_df, "stop"
        )
        active_supplies_df = skew_safe_join(
            supplies, ranges_df, "pool", "left_semi"
        ).join(consumed_df, SUPPLY_KEY, "left")
        supplies = stage(
            active_supplies_df.select(
                *SUPPLY_KEY,
                cast_quantity(col("left") - coalesce_zero("used")).alias("left"),
            )
        )


def _initial_block_ranges(claims: DataFrame) -> DataFrame:
    """Return the block range [`start`, `stop`) to attempt per multi-block pool; `stop` initially equals `pool_stop`."""
    stop_exprs = [(F.max(BLOCK) + 1).alias(name) for name in ("stop", "pool_stop")]
    return (
        claims.groupBy("pool")
        .agg(F.min(BLOCK).alias("start"), *stop_exprs)
        .filter("stop - start > 1")
    )


def _with_first_open_block(ranges_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Add `first_open`, the first block of each pool that is not finalized after an attempt."""
    overallocated_df = (
        usage_df.filter("used > 0 AND used_earlier > spare")
        .groupBy("pool")
        .agg(F.min(BLOCK).alias("first_open"))
    )
    return ranges_df.join(overallocated_df, "pool", "left").withColumn(
        "first_open", coalesce("first_open", "stop")
    )


def _next_block_ranges(ranges_df: DataFrame) -> DataFrame:
    stop_expr = "least(first_open + 2 * (first_open - start), pool_stop) AS stop"
    return ranges_df.filter("first_open < pool_stop").selectExpr(
        "pool", "first_open AS start", stop_expr, "pool_stop"
    )


def _filter_finalized_rows(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    return skew_safe_join(df, ranges_df.select("pool", "first_open"), "pool").filter(
        f"first_open IS NULL OR {BLOCK} < first_open"
    )


def _filter_to_block_ranges(
    claims: DataFrame, ranges_df: DataFrame, stop_col: str
) -> DataFrame:
    joined_df = skew_safe_join(
        claims,
        ranges_df.selectExpr("pool", "start AS _start", f"{stop_col} AS _stop"),
        "pool",
        "inner",
    )
    return joined_df.filter(f"{BLOCK} >= _start AND {BLOCK} < _stop").select(
        *claims.columns
    )


def _compute_supply_usage(attempt_df: DataFrame) -> DataFrame:
    """Aggregate per block and supply: quantity `used`, assumed remainder (`spare`) and prior usage (`used_earlier`)."""
    grouped = attempt_df.filter(isnotnull("supply")).groupBy(*SUPPLY_KEY, BLOCK)
    usage_df = grouped.agg(
        F.sum("taken").alias("used"), F.min("left_after").alias("spare")
    )
    prior_blocks_window = (
        Window.partitionBy(*SUPPLY_KEY)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return usage_df.withColumn(
        "used_earlier", coalesce_zero(F.sum("used").over(prior_blocks_window))
    )


def _tried(
    claims: DataFrame, supplies: DataFrame, by: Sequence[str], every_visit: bool
) -> DataFrame:
    """Speculatively allocate each block, ignoring the usage of prior blocks."""
    # Re-alias the columns with toDF so that Spark can distinguish them from the claims' columns in the cogroup.
    candidates_df = (
        claims.select(BLOCK, "pool", explode("visits"))
        .toDF(BLOCK, *SUPPLY_KEY)
        .distinct()
    )
    sort_keys = [(name, "ascending") for name in ("pool", *by)]

    def allocate_group(block_claims: pa.Table, block_supplies: pa.Table) -> pa.Table:
        with localcontext(prec=38):
            return _allocate_block(
                block_claims.sort_by(sort_keys, null_placement="at_start"),
                block_supplies,
                every_visit,
            )

    cogrouped = claims.groupBy(BLOCK).cogroup(
        skew_safe_join(candidates_df, supplies, SUPPLY_KEY, "inner").groupBy(BLOCK)
    )
    return cogrouped.applyInArrow(
        allocate_group,
        StructType(
            [*claims.drop("visits").schema, *StructType.fromDDL(ALLOCATION_SCHEMA)]
        ),
    )


def _allocate_block(
    claims: pa.Table, supplies: pa.Table, every_visit: bool
) -> pa.Table:
    """Allocate supplies to one block of claims, which must be sorted by pool and processing order."""
    quantity_type = pa.decimal128(38, 3)
    allocation_type = pa.struct(
        {
            "part_no": pa.int32(),
            "supply": pa.int64(),
            "taken": quantity_type,
            "left_after": quantity_type,
        }
    )
    passthrough = claims.drop_columns("visits").combine_chunks()

    def build_table(chunk: list[tuple[int, tuple]]) -> pa.Table:
        claim_rows = passthrough.take(
            pa.array([row_index for row_index, _ in chunk], pa.int64())
        )
        allocation_arrays = pa.array(
            [allocation for _, allocation in chunk], allocation_type
        ).flatten()
        return pa.table(
            [*claim_rows.columns, *allocation_arrays],
            [*claim_rows.column_names, *allocation_type.names],
        )

    allocations = _parts(claims, supplies, every_visit)
    tables = []
    while chunk := list(islice(allocations, SLICE_ROWS)):
        tables.append(build_table(chunk))
    return pa.concat_tables(tables or [build_table([])])


def _parts(
    claims: pa.Table, supplies: pa.Table, every_visit: bool
) -> Iterator[tuple[int, tuple]]:
    """Yield (claim row index, allocation) pairs, materializing only the current pool's supplies."""
    supplies_by_pool = groupby(
        _iter_tuples(supplies.sort_by("pool"), *SUPPLY_KEY, "left"), itemgetter(0)
    )
    current_pool, available = None, {}
    for row_index, (pool, demand, candidates) in enumerate(
        _iter_tuples(claims, "pool", "need", "visits")
    ):
        while candidates and pool != current_pool:
            current_pool, pool_supplies = next(supplies_by_pool)
            available = {supply: quantity for _, supply, quantity in pool_supplies}
        claim_allocations = []
        for supply in candidates or ():
            allocated = max(min(demand, available[supply]), 0)
            if allocated or every_visit:
                demand -= allocated
                available[supply] -= allocated
                claim_allocations.append((supply, allocated, available[supply]))
            if not demand and not every_visit:
                break
        if demand:
            claim_allocations.append((None, demand, None))
        for part_no, allocation in enumerate(claim_allocations, 1):
            yield row_index, (part_no, *allocation)


def _iter_tuples(table: pa.Table, *names: str) -> Iterator[tuple]:
    for batch in table.to_batches(SLICE_ROWS):
        yield from zip(*(batch[name].to_pylist() for name in names))
