"""First-come, first-served admission of claims against limited quotas.

A rejected claim consumes no quota, so each decision depends on the earlier ones and cannot be expressed
as a running sum. The blocks of an `Ordering` are evaluated speculatively in parallel, each assuming how
much the preceding blocks consume. Decisions are final where that assumption did not affect the result;
the other blocks are retried with an updated estimate. A pool's first pending block is always correct,
which guarantees termination. Only pools that span blocks and run out of quota ever need a retry.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, when
from pyspark.sql.types import StructType

from hopledger.functions.money import coalesce_zero, sum_where
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import BLOCK, Ordering
from hopledger.session import register_pickle_by_value
from hopledger.sources.scratch import stage

register_pickle_by_value(__name__)

QUOTA_KEY = ["pool", "resource"]


def admit_claims_in_order(claims_df: DataFrame) -> DataFrame:
    """Grant or reject claims in `turn` order.

    Each row requests an `amount` of a `resource` in a `pool`, whose initial capacity is `room`. Rows with
    the same `turn` belong to one pool and are granted atomically, only if all are `eligible` and all fit.
    Amounts and capacities are integers. An eligible turn lists each resource once, with a positive amount.

    Returns the rows with `granted` added and `room` replaced by `room_left`, the capacity just before their turn.
    """
    ordering = Ordering.of(claims_df, ["pool"], ["turn"])
    attempt_df = _decide_claims(
        claims_df.withColumns(
            {BLOCK: ordering.block(), "_assumed": lit(0).cast("long")}
        )
    )
    if ordering.block_count > 1:
        attempt_df = stage(attempt_df)
        attempt_df = union_by_name(
            [
                attempt_df.filter(~ordering.is_split()),
                *_reconcile_blocks(attempt_df.filter(ordering.is_split())),
            ]
        )
    return attempt_df.drop(BLOCK, "_assumed", "room")


def _reconcile_blocks(attempt_df: DataFrame) -> list[DataFrame]:
    """Retry invalid blocks of multi-block pools and return the finalized rows, one DataFrame per attempt."""
    finalized_dfs = []
    while True:
        validation_df = stage(_validate_blocks(attempt_df))
        joined_df = skew_safe_join(
            attempt_df, validation_df, [*QUOTA_KEY, BLOCK], "inner"
        )
        actual_capacity = col("room_left") + col("_assumed") - col("_before")
        finalized_dfs.append(
            joined_df.filter("_stands")
            .withColumn("room_left", actual_capacity)
            .select(attempt_df.columns)
        )
        if validation_df.filter(~col("_stands")).isEmpty():
            return finalized_dfs
        retry_df = joined_df.filter(~col("_stands")).withColumns(
            {
                "room": col("room") - col("_spent"),
                "_assumed": col("_before") - col("_spent"),
            }
        )
        attempt_df = stage(
            _decide_claims(
                retry_df.select(attempt_df.columns).drop("room_left", "granted")
            )
        )


def _validate_blocks(attempt_df: DataFrame) -> DataFrame:
    """Return, per quota and block, the usage of prior blocks, its finalized portion, and whether the block is valid."""
    prior_blocks_window = (
        Window.partitionBy(*QUOTA_KEY)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    usage_df = (
        attempt_df.groupBy(*QUOTA_KEY, BLOCK, "room", "_assumed")
        .agg(sum_where(col("granted"), "amount").alias("_used"))
        .withColumn("_before", coalesce_zero(F.sum("_used").over(prior_blocks_window)))
    )
    used = col("_used")
    prior_usage = col("_before")
    capacity = col("room")
    exceeds_capacity = (used > 0) & (prior_usage + used > capacity)
    may_have_over_rejected = prior_usage < least("_assumed", capacity)
    first_invalid_df = (
        usage_df.filter(exceeds_capacity | may_have_over_rejected)
        .groupBy("pool")
        .agg(F.min(BLOCK).alias("_doubt"))
    )
    is_valid = isnull("_doubt") | (col(BLOCK) < col("_doubt"))
    finalized_usage = coalesce_zero(
        F.sum(when(is_valid, used)).over(prior_blocks_window)
    )
    return skew_safe_join(usage_df, first_invalid_df, "pool").select(
        *QUOTA_KEY,
        BLOCK,
        prior_usage,
        is_valid.alias("_stands"),
        finalized_usage.alias("_spent")
    )


def _decide_claims(claims_df: DataFrame) -> DataFrame:
    schema = (
        StructType(list(claims_df.schema.fields))
        .add("room_left", "long")
        .add("granted", "boolean")
    )
    sorted_df = claims_df.repartition(BLOCK, "pool").sortWithinPartitions(
        BLOCK, "pool", "turn"
    )
    return sorted_df.mapInArrow(decide_sorted, schema.toNullable())


def decide_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grant or reject a stream of claims sorted by block, pool and turn.

    Only the current turn and the current pool's usage are retained between batches, regardless of block size.
    """
    usage, current_key = Counter(), None
    for batch in _align_batches_to_turns(batches):
        blocks, pools, resources, eligible = (
            batch[name].to_pylist() for name in (BLOCK, *QUOTA_KEY, "eligible")
        )
        initial_capacity = (
            batch["room"].to_numpy() - batch["_assumed"].to_numpy()
        ).tolist()
        amounts = batch["amount"].fill_null(0).to_numpy().tolist()
        turn_starts = _find_turn_starts(batch)

        remaining_capacity, granted = [], []
        for turn_rows in map(range, turn_starts, [*turn_starts[1:], len(batch)]):
            if current_key != (blocks[turn_rows.start], pools[turn_rows.start]):
                usage = Counter()
                current_key = (blocks[turn_rows.start], pools[turn_rows.start])
            is_granted = True
            for i in turn_rows:
                remaining_capacity.append(initial_capacity[i] - usage[resources[i]])
                is_granted = (
                    is_granted and eligible[i] and amounts[i] <= remaining_capacity[i]
                )
            granted += [is_granted] * len(turn_rows)
            if is_granted:
                for i in turn_rows:
                    usage[resources[i]] += amounts[i]
        output_batch = batch.append_column(
            "room_left", pa.array(remaining_capacity, pa.int64())
        )
        yield output_batch.append_column("granted", pa.array(granted, pa.bool_()))


def _align_batches_to_turns(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_turn_start = _find_turn_starts(batch)[-1]
        buffered = [batch.slice(last_turn_start)]
        if last_turn_start:
            yield batch.slice(0, last_turn_start)
    yield from buffered


def _find_turn_starts(batch: pa.RecordBatch) -> list[int]:
    return [0, *(np.flatnonzero(np.diff(batch["turn"].to_numpy())) + 1).tolist()]
