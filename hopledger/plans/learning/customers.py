"""Venue segmentation and product recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    lit,
    log1p,
    row_number,
)

from hopledger.business import TODAY
from hopledger.operators.expansion import replicate_rows
from hopledger.operators.joins import skew_safe_join
from hopledger.operators.models import fit_clusters
from hopledger.operators.running import number_rows
from hopledger.plans import measures
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, open_tables

HISTORY_CUTOFF_DATE = date(2026, 4, 1)

# Pseudo-count that smooths a venue's style preferences towards overall beer popularity.
PRIOR_BEERS = 3

ALL_BEERS_LABEL = "all"


def segment_venues(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment venues by recency, frequency and monetary value (RFM).

    The segments are k-means clusters of the log-transformed, standardised features, numbered from the most
    to the least recently active. Only lines with a positive quantity and price are included.
    """
    is_valid_sale = (
        (col("quantity") > 0)
        & (col("actual_price") > 0)
        & (col("transfer_date") <= lit(today))
    )
    totals = (
        measures.daily_venue_sales(open_tables(spark, source), is_valid_sale)
        .groupBy("venue_id")
        .agg(
            datediff(lit(today), F.max("transfer_date")).alias("recency_days"),
            count("*").alias("sale_days"),
            F.sum("sales").alias("sales"),
        )
    )
    venues = stage(
        totals.select("venue_id", "recency_days", "sale_days", measures.sales_rub())
    )
    log_features = {
        f"log_{name}": log1p(name)
        for name in ("recency_days", "sale_days", "sales_rub")
    }
    venue_features = venues.withColumns(log_features)
    return venue_features.select(
        *venues.columns,
        fit_clusters(venue_features, list(log_features), segments, seed).alias(
            "segment"
        ),
    )


def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    history_before: date = HISTORY_CUTOFF_DATE,
    top: int = 10,
) -> DataFrame:
    """Recommend the beers each venue is most likely to buy next, excluding those it has already bought.

    `score` is a probability under a mixture model. A venue picks a category (`shelf`): either a style, weighted by
    how many of its beers have that style, or the whole catalogue, weighted by `PRIOR_BEERS`. It then picks a beer
    in that category, weighted by how many venues have bought it. Only shipments before `history_before` are used.

    Candidates are limited to each category's `top` + n most popular beers, where n is the number the venue has
    already bought from it. This pruning is exact, and keeps the work linear in the size of the history.
    """
    tables = open_tables(spark, source)
    purchases = measures.venue_purchases(
        tables, "beer_id", before=history_before
    ).distinct()
    styles = tables["beer"].select(
        "beer_id", concat_ws(": ", lit("style"), "style").alias("style_shelf")
    )
    history = stage(skew_safe_join(purchases, styles, "beer_id", "inner"))
    categorized_history = history.withColumn(
        "shelf", explode(array("style_shelf", lit(ALL_BEERS_LABEL)))
    )

    popularity = stage(
        categorized_history.groupBy("shelf", "style_shelf", "beer_id").agg(
            count("*").alias("fans")
        )
    )
    ranked_beers = number_rows(
        popularity.withColumn("_fewer", -col("fans")),
        ["_fewer", "beer_id"],
        "place",
        keys=["shelf"],
    )
    venue_category_counts = categorized_history.groupBy("venue_id", "shelf").agg(
        count("*").alias("had")
    )
    candidate_ranks = replicate_rows(venue_category_counts, col("had") + top, "place")
    candidates = (
        skew_safe_join(candidate_ranks, ranked_beers, ["shelf", "place"], "inner")
        .join(history, ["venue_id", "beer_id"], "left_anti")
        .select("venue_id", "beer_id", col("style_shelf").alias("shelf"), "fans")
        .distinct()
    )

    category_totals = popularity.groupBy("shelf").agg(F.sum("fans").alias("shelf_fans"))
    preferences = skew_safe_join(
        venue_category_counts, category_totals, "shelf", "inner"
    )
    overall_counts = (
        preferences.filter(col("shelf") == ALL_BEERS_LABEL)
        .drop("shelf")
        .toDF("venue_id", "had_in_all", "all_fans")
    )
    style_weight = coalesce(col("had") / col("shelf_fans"), lit(0.0))
    score = (
        col("fans")
        * (style_weight + PRIOR_BEERS / col("all_fans"))
        / (col("had_in_all") + PRIOR_BEERS)
    )
    candidate_features = skew_safe_join(
        skew_safe_join(candidates, preferences, ["venue_id", "shelf"]),
        overall_counts,
        "venue_id",
        "inner",
    )

    rank_window = Window.partitionBy("venue_id").orderBy(desc("score"), "beer_id")
    return (
        candidate_features.withColumn("score", score)
        .select(
            "venue_id",
            row_number().over(rank_window).alias("suggestion_rank"),
            "beer_id",
            "score",
        )
        .filter(col("suggestion_rank") <= top)
    )
