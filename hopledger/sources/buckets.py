"""Tables hash-partitioned by key, so that point lookups read only a few files.

The bucket count grows with the table while the bucket size stays constant. Lookup cost is therefore independent of
table size, and the other buckets are pruned without being listed.
"""

from collections.abc import Mapping, Sequence
from math import ceil
from typing import TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from hopledger.session import block_rows
from hopledger.sources import files
from hopledger.sources.releases import Release
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.sizes import is_small

KEY_BUCKET = "key_bucket"


class BucketLayout(TypedDict):
    """A table's bucket count and the ids of its empty buckets, which have no directory."""

    count: int
    empty: list[int]


def write_by_key(
    release: Release, name: str, df: DataFrame, key_cols: Sequence[str]
) -> BucketLayout | None:
    """Write a table to a release with about `block_rows` rows per bucket. Small tables are written unpartitioned."""
    spark = release.spark
    with temporary_tables(spark):
        num_buckets = (
            1 if is_small(df) else ceil((df := stage(df)).count() / block_rows(spark))
        )
        if num_buckets <= 1:
            release.write(name, df)
            return None
        bucketed_df = df.withColumn(KEY_BUCKET, _bucket_id(key_cols, lit(num_buckets)))
        release.write(name, bucketed_df.hint("rebalance", KEY_BUCKET), [KEY_BUCKET])
    non_empty_buckets = {
        int(path.rpartition("=")[2])
        for path in files.glob_paths(spark, f"{release.path(name)}/{KEY_BUCKET}=*")
    }
    return BucketLayout(
        count=num_buckets, empty=sorted(set(range(num_buckets)) - non_empty_buckets)
    )


def get_bucket_paths(
    keys_df: DataFrame, layouts_by_path: Mapping[str, BucketLayout | None]
) -> list[str]:
    """Return the directories of the given tables that may contain the keys. Key types must match the stored types."""
    bucket_counts = sorted(
        {layout["count"] for layout in layouts_by_path.values() if layout}
    )
    if not bucket_counts:
        return list(layouts_by_path)
    keys_with_counts = keys_df.select("*", explode(lit(bucket_counts)).alias("_count"))
    key_buckets = (
        keys_with_counts.select("_count", _bucket_id(keys_df.columns, col("_count")))
        .distinct()
        .collect()
    )

    def prune_buckets(path: str, layout: BucketLayout | None) -> list[str]:
        matching_buckets = layout and {
            bucket for count, bucket in key_buckets if count == layout["count"]
        } - set(layout["empty"])
        # Listing the table once is cheaper than listing most of its buckets one by one.
        if not layout or 2 * len(matching_buckets) > layout["count"]:
            return [path]
        return [f"{path}/{KEY_BUCKET}={bucket}" for bucket in sorted(matching_buckets)]

    return [
        directory
        for path, layout in layouts_by_path.items()
        for directory in prune_buckets(path, layout)
    ]


def _bucket_id(key_cols: Sequence[str], num_buckets: Column) -> Column:
    return pmod(xxhash64(*key_cols), num_buckets)
