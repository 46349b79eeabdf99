"""Exact co-occurrence counts for frequent item pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.sources.scratch import stage

LARGE_BASKET_SIZE = 64


def find_frequent_pairs(
    basket_items_df: DataFrame, min_baskets: int, large_basket: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Find the pairs of items that occur together in at least `min_baskets` baskets.

    `basket_items_df` holds distinct rows of `basket` and `item`. Returns `item_a` < `item_b` and their count, `together`.

    The pair count is quadratic in basket size, so each item is excluded from the self-join in the largest
    `min_baskets - 1` of its large baskets. A frequent pair is still generated by the smallest basket it shares,
    and the excluded baskets are then counted by lookup. An outlier basket therefore generates no pairs.
    """
    large_baskets_df = (
        basket_items_df.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > large_basket)
    )
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked_df = skew_safe_join(
        basket_items_df, large_baskets_df, "basket", "inner"
    ).withColumn("rank", row_number().over(size_desc_window))
    excluded_df = stage(
        ranked_df.filter(col("rank") < min_baskets).select("basket", "item")
    )

    if excluded_df.isEmpty():
        counts_df = _count_cooccurrences(basket_items_df)
    else:
        counts_df = stage(
            _count_cooccurrences(
                basket_items_df.join(excluded_df, ["basket", "item"], "left_anti")
            )
        )
        counts_df = union_by_name(
            [
                counts_df,
                _find_uncounted_cooccurrences(counts_df, excluded_df, basket_items_df),
            ]
        )
        counts_df = counts_df.groupBy("item_a", "item_b").agg(
            F.sum("together").alias("together")
        )
    return counts_df.filter(col("together") >= min_baskets)


def _count_cooccurrences(basket_items_df: DataFrame) -> DataFrame:
    left_df, right_df = (
        basket_items_df.select("basket", col("item").alias(name))
        for name in ("item_a", "item_b")
    )
    pairs_df = left_df.join(right_df, "basket").filter(col("item_a") < col("item_b"))
    return pairs_df.groupBy("item_a", "item_b").agg(count("*").alias("together"))


def _find_uncounted_cooccurrences(
    pairs_df: DataFrame, excluded_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both items but had at least one excluded from the self-join."""

    def find_uncounted_baskets(excluded_col: str, other_col: str) -> DataFrame:
        baskets_df = skew_safe_join(
            pairs_df.drop("together"),
            excluded_df.withColumnRenamed("item", excluded_col),
            excluded_col,
            "inner",
        )
        return skew_safe_join(
            baskets_df,
            basket_items_df.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )

    uncounted_df = union_by_name(
        [
            find_uncounted_baskets("item_a", "item_b"),
            find_uncounted_baskets("item_b", "item_a"),
        ]
    ).distinct()
    return uncounted_df.select("item_a", "item_b", lit(1).alias("together"))
