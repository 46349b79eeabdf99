"""Exact and near-duplicate line removal using only built-in functions.

Exact duplicates are found by digest. The distinct lines then go through the segment-partition edit-distance join in
`line_join`, which applies the same matching rule and verifier to lines of every length.
"""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hopledger.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    split_lines,
    temp_column_name,
    with_struct_fields,
    join_document_results,
)
from hopledger.llm.line_join import find_near_duplicate_lines, suspects
from hopledger.llm.line_segments import length_classes
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.sources.scratch import stage, stage_result

# Maximum edit distance between near-duplicate lines, as a percentage of the longer line's length.
EDIT_PERCENT = 5

# A large corpus joins its length classes in several passes, so only one pass's join keys are on disk at a time.
PASS_BYTES, MOST_PASSES = 100_000_000, 16

DIGEST_COLUMNS = ("id", "second_hash")


def remove_duplicate_lines(docs: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines`, and add `n_lines`, `n_exact_lines` and `n_near_lines`.

    A null text stays null and has zero lines; a text whose lines are all removed becomes empty. Rows with the same id
    and text count as one document and get the same result. The three counts overwrite existing columns of the same
    name, and all other columns are preserved. Empty input produces empty output.
    """
    return join_document_results(
        docs, _aggregate_removals(docs, percent), _build_cleaned_record
    )


def filter_duplicate_lines(
    docs: DataFrame, percent: int = EDIT_PERCENT, min_words: int = 1
) -> DataFrame:
    """Like `remove_duplicate_lines`, but add no columns and drop rows that deduplication shortens below `min_words`."""
    temp_col = temp_column_name()
    cleaned = join_document_results(
        docs,
        _aggregate_removals(docs, percent),
        lambda found: struct(_build_cleaned_record(found)["text"].alias(temp_col)),
    )
    should_keep = col(temp_col).eqNullSafe(col("text")) | (
        regexp_count(temp_col, lit(WORD_PATTERN)) >= min_words
    )
    return cleaned.filter(should_keep).withColumn("text", col(temp_col)).drop(temp_col)


def find_duplicate_lines(docs: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """Return the document key `doc`, zero-based `line_no` and `is_exact` for each line that duplicates an earlier one.

    Lines are ordered by `doc_id` (nulls first, ties broken by a hash of the text) and line number. A line is a
    duplicate if its edit distance to an earlier input line is at most `percent`% of the longer line's length, rounded
    down. Blank lines are never duplicates. Lines are compared in full, regardless of length.
    """
    if not 0 <= percent < 50:
        raise ValueError("percent must be at least 0 and under 50")
    spark = docs.sparkSession
    keyed_docs = with_struct_fields(
        docs.select("doc_id", "text"), struct(document_key().alias("doc"))
    )
    lines = keyed_docs.select(
        "doc", posexplode_outer(split_lines("text")).alias("line_no", "line")
    )
    digest_cols = [
        xxhash64(lit(seed), "line").alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
    location = struct("doc", "line_no").alias("place")
    occurrences = lines.filter(col("line").rlike(WORD_PATTERN)).select(
        location, "line", *digest_cols
    )

    def find_exact_duplicates_and_candidates() -> DataFrame:
        num_passes = min(
            ceil((docs.agg(F.sum(octet_length("text"))).first()[0] or 1) / PASS_BYTES),
            MOST_PASSES,
        )
        distinct_lines = occurrences.groupBy(*DIGEST_COLUMNS).agg(
            F.min("place").alias("place"),
            any_value("line").alias("line"),
            count("*").alias("copies"),
        )
        members = distinct_lines.withColumn("length", length("line"))
        members = members.select(
            "*", posexplode_outer(length_classes(percent)).alias("nth", "length_class")
        )
        members = members.withColumn("pass", col("length_class") % num_passes)
        members = stage(members, partition_by=["pass"], compact=True)

        duplicate_digests = members.filter(
            "copies > 1 AND coalesce(nth, 0) = 0"
        ).select(*DIGEST_COLUMNS, col("place").alias("first"))
        exact_duplicates = (
            skew_safe_join(
                occurrences.drop("line"), duplicate_digests, DIGEST_COLUMNS, "inner"
            )
            .filter("place != first")
            .select("place")
        )
        batches = (
            members.filter(col("pass") == pass_no) for pass_no in range(num_passes)
        )
        candidate_dfs = [
            stage_result(spark, partial(suspects, batch, percent)) for batch in batches
        ]
        return union_by_name(
            [
                exact_duplicates,
                union_by_name(candidate_dfs)
                .select("place", "line")
                .dropDuplicates(["place"]),
            ]
        )

    def build_duplicates() -> DataFrame:
        flagged_lines = stage_result(spark, find_exact_duplicates_and_candidates)
        exact_duplicates = flagged_lines.filter("line IS NULL").select(
            "place.*", lit(True).alias("is_exact")
        )
        near_duplicates = find_near_duplicate_lines(
            flagged_lines.filter("line IS NOT NULL"), percent
        )
        return exact_duplicates.union(near_duplicates.select("place.*", lit(False)))

    return stage_result(spark, build_duplicates).distinct()


def _aggregate_removals(docs: DataFrame, percent: int) -> DataFrame:
    by_doc = find_duplicate_lines(docs, percent).groupBy("doc")
    # collect_set ignores duplicates, so the optimizer can drop the shuffle for the upstream distinct().
    exact_line_nos = collect_set(when(col("is_exact"), col("line_no")))
    return by_doc.agg(
        collect_set("line_no").alias("line_nos"),
        size(exact_line_nos).cast("long").alias("n_exact"),
    )


def _build_cleaned_record(found: Column) -> Column:
    removed_line_nos = coalesce(found["line_nos"], array().cast("array<int>"))
    n_exact = coalesce(found["n_exact"], lit(0))

    def build_record(lines: Column) -> Column:
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_line_nos),
            lambda line_no: lines[line_no],
        )
        return struct(
            when(isnotnull("text"), array_join(retained_lines, "\n")).alias("text"),
            when(isnotnull("text"), size(lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            n_exact.alias("n_exact_lines"),
            (size(removed_line_nos) - n_exact).alias("n_near_lines"),
        )

    return let(split_lines("text"), build_record)
