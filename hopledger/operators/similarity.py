"""An exact Jaccard self-join over sets that are stored as rows and never collected into arrays."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hopledger.operators.joins import skew_safe_join
from hopledger.operators.running import number_rows
from hopledger.sources.scratch import stage

SIGNATURE_WORDS = 2
SIGNATURE_COLUMNS = [f"word{index}" for index in range(SIGNATURE_WORDS)]


def find_similar_sets(
    members_df: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets, given as rows of `set_id` and `element`, with Jaccard similarity of at least `threshold`.

    Returns `set_a` < `set_b`, their number of `shared` elements and their `similarity`.

    Uses prefix filtering: with elements sorted by ascending frequency, two similar sets must share an element in
    their prefixes, so very common elements generate no candidates (Xiao et al., "Efficient similarity joins for near
    duplicate detection"). Length, positional and bitmap filters (Sandes et al., "Bitmap filter") prune
    most candidates inside the join. Every filter is a safe bound, so there are no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    distinct_df = stage(members_df.select("set_id", "element").distinct())
    frequencies_df = distinct_df.groupBy("element").agg(count("*").alias("frequency"))
    enriched_df = skew_safe_join(
        distinct_df,
        _compute_set_signatures(distinct_df).filter(col("size") >= min_size),
        "set_id",
        "inner",
    )
    enriched_df = stage(skew_safe_join(enriched_df, frequencies_df, "element", "inner"))
    ranked_df = number_rows(
        enriched_df, ["frequency", "element"], "position", keys=["set_id"]
    )

    elements_df = enriched_df.select("set_id", "element")
    small_elements_df = _generate_candidate_pairs(ranked_df, threshold).join(
        elements_df.withColumnRenamed("set_id", "small"), "small"
    )
    intersection_df = skew_safe_join(
        small_elements_df,
        elements_df.withColumnRenamed("set_id", "large"),
        ["large", "element"],
        "left_semi",
    )
    overlaps_df = intersection_df.groupBy("small", "large", "both_sizes").agg(
        count("*").alias("shared")
    )
    intersection_size = col("shared")
    union_size = col("both_sizes") - col("shared")
    return overlaps_df.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select(
        least("small", "large").alias("set_a"),
        greatest("small", "large").alias("set_b"),
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def _compute_set_signatures(members_df: DataFrame) -> DataFrame:
    """Compute each set's size and bitmap signature.

    The Hamming distance between two signatures is at most the size of their sets' symmetric difference.
    """
    bit_index = pmod(xxhash64("element"), lit(64 * SIGNATURE_WORDS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    words = [
        bit_xor(when(shiftright(bit_index, 6) == index, bit_mask).otherwise(0)).alias(
            word
        )
        for index, word in enumerate(SIGNATURE_COLUMNS)
    ]
    return members_df.groupBy("set_id").agg(count("*").alias("size"), *words)


def _generate_candidate_pairs(ranked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of a `small` and a `large` set that pass the prefix, positional and bitmap filters."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    elements_df = ranked_df.withColumn("rest", col("size") - col("position") + 1)
    small_prefix_df = elements_df.filter(
        col("rest") * (denominator + numerator) >= 2 * numerator * col("size")
    ).alias("s")
    large_prefix_df = elements_df.filter(
        col("rest") * denominator >= numerator * col("size")
    ).alias("l")

    size_sum = col("s.size") + col("l.size")
    is_ordered = struct("s.size", "s.set_id") < struct("l.size", "l.set_id")
    positional_filter = (
        least("s.rest", "l.rest") * (denominator + numerator) >= numerator * size_sum
    )
    hamming_distance = sum(
        bit_count(col(f"s.{word}").bitwiseXOR(col(f"l.{word}")))
        for word in SIGNATURE_COLUMNS
    )
    bitmap_filter = (
        hamming_distance * (denominator + numerator)
        <= (denominator - numerator) * size_sum
    )
    candidates_df = small_prefix_df.join(
        large_prefix_df,
        (col("s.element") == col("l.element"))
        & positional_filter
        & bitmap_filter
        & is_ordered,
    )
    return candidates_df.select(
        col("s.set_id").alias("small"),
        col("l.set_id").alias("large"),
        size_sum.alias("both_sizes"),
    ).distinct()
