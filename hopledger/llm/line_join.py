"""Segment-partition edit-distance join that finds near-duplicate lines without materializing all pairs in a group.

Throughout, `asking` is the probe side of a join and `listed` is the indexed side.

1. A semi join of all segments with all substrings keeps the few lines that share enough segments to be candidates.
2. Each candidate is verified against its most likely match, which resolves most near duplicates in linear time.
3. The rest probe only their rarest segments. Lines with similar lookups form a group, which fetches those posting
   lists once. Oversized groups are split again on the parts where their lines differ (see `line_templates`).
4. Each candidate list is scanned in slices by a semi join, which stops at a line's first match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hopledger.functions.logic import is_true
from hopledger.llm.edit_distance import (
    is_within,
    is_within_piecewise_distance,
    may_be_within,
)
from hopledger.llm.line_segments import (
    char_count_distance,
    char_counts,
    contexts_match,
    parity_distance,
    keys_with_context,
    length_classes,
    max_pair_edits,
    parities,
    segment_weight,
    segments,
    short_context,
    extract_substrings,
    word_set_distance,
    with_segments,
    word_hashes,
)
from hopledger.llm.line_templates import split_oversized_lists
from hopledger.operators.joins import skew_safe_join
from hopledger.session import get_shuffle_partitions
from hopledger.sources.scratch import stage

# Segment weights must sum to 1, minus a tolerance for floating-point error.
WEIGHT_THRESHOLD = 1 - 1e-9

MAX_LIST_SCAN = 4096

# Number of key bits compared by the prefilter join. Collisions can only add candidates, never lose a match.
PREFILTER_KEY_BITS = 40

# Longer lists are sliced. Each slice joins every slice on the other side, so slices grow in both size and number.
SLICE_LINES = 8


def suspects(members: DataFrame, percent: int) -> DataFrame:
    """Return near-duplicate candidates: the lines that share enough segments within their length class.

    `members` must have `id`, `line`, `length` and `length_class` columns.
    """
    # The join has one row per word, so each row carries only the compared columns and a compact surrogate line id.
    segmented = with_segments(
        members.select(col("id").alias("digest"), "line", "length", "length_class"),
        percent,
    )
    segmented = stage(
        segmented.withColumn("id", monotonically_increasing_id()), compact=True
    )
    max_edits = max_pair_edits(percent)
    join_key = col("key").bitwiseAND(-1 << 64 - PREFILTER_KEY_BITS).alias("key")
    asking = segments(segmented, percent).select(
        join_key, "context", "at", "id", "length"
    )
    listed = extract_substrings(segmented).select(
        join_key, short_context(), "at", "id", "length"
    )

    length_diff = expr("listed.length - asking.length")
    shift = expr("listed.at - asking.at")
    is_aligned = (F.abs(length_diff) <= max_edits) & ~is_true(
        F.abs(shift) + F.abs(length_diff - shift) > max_edits
    )
    # Stop scanning a long posting list after about MAX_LIST_SCAN lines, conservatively counting the segment as shared.
    hit_scan_limit = expr(f"(hash(asking.id ^ listed.id) & {MAX_LIST_SCAN - 1}) = 0")
    join_condition = expr("asking.key = listed.key AND asking.id != listed.id") & (
        hit_scan_limit | (contexts_match() & is_aligned)
    )
    shared_counts = (
        asking.alias("asking")
        .join(listed.alias("listed"), join_condition, "left_semi")
        .groupBy("id")
        .count()
    )
    weights = segmented.select("id", "digest", segment_weight(percent)).join(
        shared_counts.hint("shuffle_hash"), "id"
    )
    candidate_ids = weights.filter(
        col("count") * col("weight") >= WEIGHT_THRESHOLD
    ).select(col("digest").alias("id"))
    return members.join(stage(candidate_ids), "id", "left_semi")


def find_near_duplicate_lines(lines: DataFrame, percent: int) -> DataFrame:
    """Given distinct `line` rows, return the `place` of each one within `percent`% edit distance of an earlier one."""
    numbered = lines.select("place", "line", length("line").alias("length")).orderBy(
        "place"
    )
    numbered = stage(numbered.withColumn("id", monotonically_increasing_id()))
    lines = stage(
        numbered.join(parities(numbered), "id").select(
            "*", char_counts(), word_hashes()
        )
    )

    segmented = stage(
        with_segments(
            numbered.withColumn("length_class", explode(length_classes(percent))),
            percent,
        )
    )
    lookups = stage(
        _select_rarest_segments(
            segments(segmented, percent), extract_substrings(segmented)
        )
    )
    distance_args = col("listed.line"), col("asking.line"), max_pair_edits(percent)
    # False candidate pairs grow quadratically with corpus size, so prune them before computing any edit distance.
    passes_count_filters = (char_count_distance() <= 2 * max_pair_edits(percent)) & (
        word_set_distance() <= 3 * max_pair_edits(percent)
    )
    may_match = passes_count_filters & may_be_within(*distance_args)
    piecewise_match = is_within_piecewise_distance(*distance_args)
    full_match = is_within(*distance_args)

    # Most lines match their best candidate and few match any other, so each scan checks its likely outcome first.
    matches_best_candidate = when(piecewise_match, True).when(may_match, full_match)
    resolved_ids = stage(
        _find_matched_ids(
            *_with_best_candidate(lookups, lines, percent),
            ["asker"],
            matches_best_candidate,
        )
    )

    asking, listed = split_oversized_lists(
        *_build_candidate_groups(
            lookups.join(resolved_ids, "id", "left_anti"), segmented
        ),
        lines,
        percent,
    )
    is_candidate = (
        expr("listed.id < asking.id") & _passes_prefilter(percent) & may_match
    )
    matched_ids = stage(
        _scanned(
            asking, listed, lines, when(is_candidate, piecewise_match | full_match)
        )
    )
    return numbered.join(resolved_ids.union(matched_ids), "id", "left_semi").select(
        "place"
    )


def _select_rarest_segments(
    line_segments: DataFrame, substrings: DataFrame
) -> DataFrame:
    """Select the segments each line must look up, with the `size` and `first` line id of each posting list.

    Segments found in no earlier line are dropped. Of the rest, the most frequent are skipped for as long as their
    cumulative weight stays below `WEIGHT_THRESHOLD`.
    """
    posting_stats = (
        substrings.groupBy("key")
        .agg(F.min("id").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    distinct_segments = line_segments.groupBy(
        "id", "length_class", "key", "context"
    ).agg(F.sum("weight").alias("weight"))
    shared_segments = skew_safe_join(
        distinct_segments, posting_stats, "key", "inner"
    ).filter("first < id")
    frequency_window = Window.partitionBy("id", "length_class").orderBy(
        desc("size"), "key", "context"
    )
    cumulative_weight = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    required_segments = shared_segments.withColumn("weight", cumulative_weight).filter(
        col("weight") >= WEIGHT_THRESHOLD
    )
    return required_segments.select("id", "key", "context", "size", "first")


def _passes_prefilter(percent: int) -> Column:
    length_diff = F.abs(expr("listed.length - asking.length"))
    # An insertion or deletion flips at most three parity bits rather than four.
    return (length_diff <= max_pair_edits(percent)) & (
        parity_distance() <= 4 * max_pair_edits(percent) - length_diff
    )


def _with_best_candidate(
    lookups: DataFrame, lines: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe lines and, for each, the most similar first line of its posting lists, both keyed by `asker`."""
    candidate_pairs = lookups.select(
        col("id").alias("asker"), col("first").alias("id")
    ).distinct()
    candidates = _join_candidate_lines(
        candidate_pairs, lines.drop("line", "place")
    ).alias("listed")
    filtered_pairs = lines.alias("asking").join(
        candidates, expr("asking.id = asker") & _passes_prefilter(percent)
    )
    best_candidates = filtered_pairs.groupBy("asker").agg(
        min_by("listed.id", parity_distance()).alias("id")
    )
    return lines.withColumn("asker", col("id")), _join_candidate_lines(
        stage(best_candidates), lines
    )


def _join_candidate_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each pair to its line on `id`. The join is salted because a whole group can share one candidate."""
    salted_pairs = pairs.withColumn(
        "salt", pmod(xxhash64("asker"), lit(get_shuffle_partitions(pairs.sparkSession)))
    )
    replicated_lines = skew_safe_join(
        salted_pairs.select("id", "salt").distinct(), lines, "id"
    )
    return skew_safe_join(salted_pairs, replicated_lines, ["id", "salt"]).drop("salt")


def _build_candidate_groups(
    lookups: DataFrame, segmented: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (`list`, `id`) rows for both sides: one list per probe line, and all the candidates in each list."""
    group_id = max_by("first", struct("size", "key")).over(Window.partitionBy("id"))
    grouped = stage(lookups.withColumn("list", group_id))
    group_keys = grouped.select("list", keys_with_context()).distinct()
    candidates = skew_safe_join(
        extract_substrings(segmented).select("id", keys_with_context()),
        group_keys,
        "key",
        "inner",
    )
    return stage(grouped.select("list", "id").distinct()), stage(
        candidates.select("list", "id").distinct()
    )


def _scanned(
    asking: DataFrame, listed: DataFrame, lines: DataFrame, is_near: Column
) -> DataFrame:
    """Return the ids of probe lines with a match in any of their lists. Each list is joined as a grid of slices."""
    num_slices = ceil(sqrt(count("*") / SLICE_LINES))
    grid_rows = asking.groupBy("list").agg(num_slices.alias("rows"))
    grid_sizes = stage(
        grid_rows.join(listed.groupBy("list").agg(num_slices.alias("columns")), "list")
    )

    def assign_slices(
        side: DataFrame, **partitioners: Callable[[Column], Column]
    ) -> DataFrame:
        sized_lines = skew_safe_join(
            skew_safe_join(side, grid_sizes, "list", "inner"), lines.drop("place"), "id"
        )
        return sized_lines.select(
            "*",
            *[
                partitioner(col(f"{axis}s")).alias(axis)
                for axis, partitioner in partitioners.items()
            ],
        )

    def hash_partition(slice_count: Column) -> Column:
        return pmod(xxhash64("id"), slice_count)

    def replicate(slice_count: Column) -> Column:
        return explode(sequence(lit(0), slice_count - 1))

    sides = assign_slices(asking, row=hash_partition, column=replicate), assign_slices(
        listed, row=replicate, column=hash_partition
    )
    return _find_matched_ids(*sides, ["list", "row", "column"], is_near)


def _find_matched_ids(
    asking: DataFrame, listed: DataFrame, join_keys: list[str], is_near: Column
) -> DataFrame:
    # Verification costs far more than reading, so stop adaptive execution from coalescing partitions by size.
    repartitioned = listed.repartition(
        get_shuffle_partitions(listed.sparkSession), *join_keys
    ).hint("merge")
    keys_match = expr(" AND ".join(f"asking.{key} = listed.{key}" for key in join_keys))
    return (
        asking.alias("asking")
        .join(repartitioned.alias("listed"), keys_match & is_near, "left_semi")
        .select("id")
    )
