"""Join and union helpers shared by the jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, when


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `df`, whose join keys may be skewed, to `lookup_df`. Null keys never match.

    Adaptive execution splits a skewed join only if the join owns both its shuffles, which is not the case
    when an adjacent aggregation groups by the same key. Null-safe equality partitions the rows by a
    different expression, so the join always gets its own shuffles.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    right_df = lookup_df.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    ).withColumnsRenamed(key_aliases)
    return df.join(right_df, join_condition, how).drop(*key_aliases.values())


def flag_key_exists(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Flag whether each row's key exists in `keys_df`, which must be deduplicated and contain only key columns."""
    joined_df = skew_safe_join(
        df, keys_df.selectExpr("*", f"true AS `{flag_col}`"), keys_df.columns
    )
    return joined_df.withColumn(flag_col, isnotnull(flag_col))


def resolve_natural_key(
    df: DataFrame, lookup_df: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Look up an id by a natural key that should be unique in `lookup_df` but may have duplicates.

    Adds `id_column`, null unless exactly one row matches, and the number of matches as `<key>_matches`.
    """
    match_count_col = f"{key}_matches"
    ids_by_key_df = lookup_df.groupBy(key).agg(
        count("*").alias(match_count_col),
        when(count("*") == 1, F.min(id_column)).alias(id_column),
    )
    return skew_safe_join(df, ids_by_key_df, key).fillna(0, subset=[match_count_col])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
