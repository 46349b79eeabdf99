"""Input size estimates for staging and partitioning decisions."""

from math import ceil

from pyspark.sql import DataFrame

from hopledger.session import block_rows
from hopledger.sources import files
from hopledger.sources.scratch import stage

SMALL_BYTES_PER_ROW = 16
SMALL_FILE_COUNT = 32


def is_small(df: DataFrame) -> bool:
    """Return whether `df` reads only a few files that total at most about one block.

    For such inputs, the extra passes needed for large tables cost more than they save. DataFrames that are not
    backed by files are assumed to be large.
    """
    # Keep the list in the JVM; `DataFrame.inputFiles` would fetch a large table's paths with one Py4J call each.
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if not 0 < len(paths) <= SMALL_FILE_COUNT:
        return False
    return sum(
        files.size(spark, path) for path in paths
    ) < SMALL_BYTES_PER_ROW * block_rows(spark)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a DataFrame for reuse, unless it is small enough to recompute cheaply."""
    return df if is_small(df) else stage(df)


def estimate_partition_count(stored_df: DataFrame) -> int:
    """Return the partition count for about one block of rows each. A stored table is counted from its file footers.

    Adaptive execution coalesces partitions by compressed size and never adds any, so it does not bound rows per task.
    """
    return max(1, ceil(stored_df.count() / block_rows(stored_df.sparkSession)))
