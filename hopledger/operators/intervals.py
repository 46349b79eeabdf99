"""Integer sets encoded as intervals, so that storage grows with the number of gaps rather than members.

The integer range is split into fixed-size pages, and no interval crosses a page boundary. The page serves as a
bounded-size partition key for storing a set, looking it up and distributing it across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, shiftright, struct

from hopledger.functions.logic import is_true
from hopledger.operators.joins import union_by_name

PAGE_BITS = 16
INTERVALS_SCHEMA = "page long, first long, last long"


def page_of(value: Column | str) -> Column:
    """Return the page that contains an integer value."""
    return shiftright(value, PAGE_BITS).alias("page")


def to_unit_intervals(
    df: DataFrame, column: str, *extra_cols: str | Column
) -> DataFrame:
    """Convert each value in `column` to a single-value interval."""
    return df.select(
        page_of(column),
        col(column).alias("first"),
        col(column).alias("last"),
        *extra_cols
    )


def merge_intervals(intervals_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent intervals, computing `aggregates` over each merged group."""
    page_window = Window.partitionBy("page").orderBy("first")
    prior_max_end = F.max("last").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "_opens", ~is_true(col("first") - prior_max_end <= 1)
    )
    islands = flagged_df.withColumn(
        "_run", count_if("_opens").over(page_window)
    ).groupBy("page", "_run")
    return islands.agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *aggregates
    ).drop("_run")


def anti_join_intervals(
    df: DataFrame, column: str, intervals_df: DataFrame
) -> DataFrame:
    """Return the rows whose `column` value is outside all intervals, deduplicated on that column."""
    probe_df = to_unit_intervals(df, column, struct(*df.columns).alias("_row"))
    page_window = Window.partitionBy("page").orderBy("first", isnotnull("_row"))
    prior_max_end = F.max("last").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = union_by_name([probe_df, intervals_df]).withColumn(
        "_is_new", ~is_true(prior_max_end >= col("first"))
    )
    return flagged_df.filter("_is_new AND _row IS NOT NULL").select("_row.*")
