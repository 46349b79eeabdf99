"""Re-segment templated lines that would otherwise all fall into one oversized candidate list.

"Order 58213907 has left our warehouse" shares most of its segments with every other line from the same template.
However, at least one of any `edits + 1` disjoint segments is unchanged, regardless of their position or width. So the
short character n-grams in an oversized list are counted, and each line looks up its rarest disjoint ones, which fall
where the lines differ.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    row_number,
    when,
    xxhash64,
)

from hopledger.llm.line_segments import (
    explode_positions,
    all_positions,
    max_line_edits,
    substring_at,
)
from hopledger.operators.joins import skew_safe_join
from hopledger.sources.scratch import stage

# These affect performance only, never results. A list is oversized above this many pairs per character of its lines.
PAIRS_PER_CHAR = 16
SEGMENT_WIDTHS = (3, 6, 12)


def split_oversized_lists(
    asking: DataFrame, listed: DataFrame, lines: DataFrame, percent: int
) -> list[DataFrame]:
    """Split oversized candidate lists into smaller ones. Both sides are given and returned as (`list`, `id`) rows.

    Near duplicates that shared a list still share one afterwards. A line stays in its original list if that is cheaper.
    """
    by_list = skew_safe_join(listed, lines.select("id", "length"), "id").groupBy("list")
    list_sizes = by_list.agg(count("*").alias("lines"), avg("length").alias("chars"))
    list_stats = asking.groupBy("list").count().join(list_sizes, "list")
    oversized_lists = stage(
        list_stats.filter(col("count") > PAIRS_PER_CHAR * col("chars")).select(
            "list", "lines"
        )
    )
    if oversized_lists.isEmpty():
        return [asking, listed]

    def extract_ngrams(side: DataFrame) -> DataFrame:
        members = skew_safe_join(
            skew_safe_join(side, oversized_lists, "list", "inner"),
            lines.select("id", "line", "length"),
            "id",
        )
        exploded = explode_positions(
            members.withColumn("width", explode(lit(list(SEGMENT_WIDTHS)))),
            all_positions(),
        )
        return exploded.withColumn(
            "key", xxhash64("list", substring_at(0, col("width")))
        ).drop("line", "chars")

    posting_stats = (
        extract_ngrams(listed)
        .groupBy("key")
        .agg(F.min("id").alias("first"), count("*").alias("size"))
    )
    lookup_cost = when(col("first") < col("id"), col("size")).otherwise(0)
    ngram_costs = skew_safe_join(
        extract_ngrams(asking), posting_stats, "key"
    ).withColumns({"size": lookup_cost, "phase": col("at") % col("width")})
    # N-grams with the same width and phase are disjoint.
    rank = row_number().over(
        Window.partitionBy("id", "width", "phase").orderBy("size", "at")
    )
    required_count = max_line_edits(percent) + 1
    rarest_ngrams = (
        ngram_costs.repartition("id")
        .withColumn("rank", rank)
        .filter(col("rank") <= required_count)
    )
    segmentations = rarest_ngrams.groupBy(
        "id", "width", "phase", "length", "lines"
    ).agg(
        count("*").alias("segments"),
        F.sum("size").alias("work"),
        collect_set(when(col("size") > 0, col("key"))).alias("keys"),
    )
    viable_segmentations = segmentations.filter(
        (col("segments") == required_count) & (col("work") < col("lines"))
    )
    best_keys = stage(
        viable_segmentations.groupBy("id").agg(min_by("keys", "work").alias("keys"))
    )

    reassigned_probes = best_keys.select(explode("keys").alias("list"), "id")
    postings = extract_ngrams(listed).select(col("key").alias("list"), "id")
    probed_postings = skew_safe_join(
        postings, reassigned_probes.select("list").distinct(), "list", "left_semi"
    ).distinct()
    unchanged_probes = asking.join(best_keys, "id", "left_anti")
    return [
        stage(unchanged_probes.unionByName(reassigned_probes)),
        stage(listed.unionByName(probed_postings)),
    ]
