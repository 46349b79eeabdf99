"""Range-partition ordered rows into evenly sized blocks, regardless of key skew.

A window sends all rows of a key to one task. Order-dependent operators work on blocks instead: ranges of
(key, order) values, so that a hot key spans many blocks. The range boundaries are literals in the query plan,
which makes a row's block a pure function of the row and keeps it stable across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from hopledger.session import block_rows, get_shuffle_partitions
from hopledger.sources.sizes import is_small

BLOCK = "_block"

SAMPLES_PER_BLOCK = 16
BLOCKS_PER_PARTITION = 4
MIN_BLOCK_LIMIT = 4096


@dataclass(frozen=True)
class Ordering:
    """A range partitioning of rows grouped by `keys` and sorted ascending, nulls first, by the `by` columns.

    `cuts` holds the range boundaries, each with its `point` as JSON and the `key_hash` of that point's key.
    """

    keys: tuple[str, ...]
    by: tuple[str, ...]
    point_type: StructType
    cuts: tuple[Row, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        weight: Column | None = None,
    ) -> "Ordering":
        """Build an ordering with boundaries sampled from `df`. If `weight` is given, each row counts as that many rows.

        Boundaries affect only load balancing, never results, so they may be sampled from any
        cheaper DataFrame with the same column types and a similar distribution.
        """
        sort_keys_df = df.select(*keys, *order_by)
        weighted_df = (
            sort_keys_df
            if weight is None
            else df.select(*keys, *order_by, explode(sequence(lit(1), weight)))
        )
        return cls(
            tuple(keys),
            tuple(order_by),
            sort_keys_df.schema,
            (
                ()
                if is_small(sort_keys_df)
                else _compute_range_boundaries(weighted_df, keys, order_by)
            ),
        )

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordering":
        """Build a single-block ordering, for data with a bounded row count per key, such as one row per calendar day."""
        return cls(tuple(keys), tuple(order_by), df.select(*keys, *order_by).schema)

    @property
    def block_count(self) -> int:
        """The number of blocks. Block ids start at 0."""
        return len(self.cuts) + 1

    def block(self) -> Column:
        """Return the row's block id, found by binary search over the range boundaries."""
        boundaries = from_json(
            lit(f"[{','.join(boundary.point for boundary in self.cuts)}]"),
            ArrayType(self.point_type),
        )
        sort_key = struct(*self.keys, *self.by)
        steps = [2**power for power in reversed(range(self.block_count.bit_length()))]

        def search_step(offset: Column, step: Column) -> Column:
            return when(
                get(boundaries, offset + step - 1) <= sort_key, offset + step
            ).otherwise(offset)

        return aggregate(lit(steps), lit(0), search_step)

    def is_split(self) -> Column:
        """Return whether a range boundary falls on the row's key. All other keys lie within a single block."""
        if not self.keys or not self.cuts:
            return lit(bool(self.cuts))
        hashes = ", ".join(
            f"{key_hash}L" for key_hash in {boundary.key_hash for boundary in self.cuts}
        )
        return expr(
            f"xxhash64({', '.join(f'`{key}`' for key in self.keys)}) IN ({hashes})"
        )


def _compute_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Row, ...]:
    """Sample evenly spaced range boundaries. Their number is capped by the session config, regardless of data size."""
    spark = df.sparkSession
    target_rows = block_rows(spark)
    max_blocks = max(
        MIN_BLOCK_LIMIT, BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    uniform_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53

    sample_rate = min(1.0, SAMPLES_PER_BLOCK / target_rows)
    estimated_rows = (
        df.filter(uniform_hash < sample_rate)
        .agg(approx_count_distinct(uniform_hash))
        .first()[0]
        / sample_rate
    )
    num_blocks = min(round(estimated_rows / target_rows), max_blocks)
    if num_blocks <= 1:
        return ()

    sample_size = SAMPLES_PER_BLOCK * num_blocks
    sample_df = (
        df.filter(uniform_hash < sample_size / estimated_rows)
        .distinct()
        .orderBy(*df.columns)
        .limit(4 * sample_size)
    )
    key_hash = xxhash64(*keys) if keys else lit(0)
    samples = sample_df.select(
        to_json(struct(*keys, *order_by)).alias("point"), key_hash.alias("key_hash")
    ).collect()
    stride = max(1, len(samples) // num_blocks)
    return tuple(samples[stride::stride])
