"""Collocation mining: rank frequent phrases by the association strength of their words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    floor,
    isnull,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from hopledger.llm.phrase_counting import ScanConfig, find_frequent_phrases
from hopledger.operators.joins import skew_safe_join
from hopledger.session import get_shuffle_partitions
from hopledger.sources.scratch import stage

MAX_WORDS = 4
MIN_COUNT = 30
CONTAINED_PERCENT = 80
TOP_K = 2000

# The score is the Dice coefficient of a phrase's left and right parts, in parts per million.
SCORE_SCALE = 2_000_000
BANDS_PER_LOG = 16


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    contained_percent: int = CONTAINED_PERCENT,
    top: int = TOP_K,
    scans: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return the `top` rows of `score_phrases` for each language, with a 1-based `rank`.

    Rows are ordered by score and count, both descending, then by phrase in UTF-8 byte order, so there are no ties.
    Nulls, long texts, duplicate rows, empty inputs and extra columns are handled as in `find_frequent_phrases`.
    """
    scored = _prune_top_k_candidates(
        score_phrases(
            find_frequent_phrases(docs, max_words, min_count, scans), contained_percent
        ),
        top,
    )
    rank_order = desc("score"), desc("a"), "phrase"
    # Many phrases in one language can tie on score, so take the top k per salt bucket first to avoid skew.
    salt = pmod(xxhash64("phrase"), lit(get_shuffle_partitions(docs.sparkSession)))
    for window in (Window.partitionBy("lang", salt), Window.partitionBy("lang")):
        scored = scored.withColumn(
            "rank", row_number().over(window.orderBy(*rank_order))
        ).filter(col("rank") <= top)
    return scored.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(
    phrases: DataFrame, contained_percent: int = CONTAINED_PERCENT
) -> DataFrame:
    """Score each multi-word phrase from `find_frequent_phrases` at its lowest-scoring split, the earliest on ties.

    Returns `lang`, `phrase`, the phrase count `a`, the counts `l` and `r` of its left and right parts, the language's
    total word count `n`, and the `score`, rounded down using exact arithmetic. A phrase is excluded if a longer phrase
    that contains it has at least `contained_percent` of its count.
    """
    words = split("phrase", " ")

    def subphrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(words, lit(start) + 1, length), " ")

    def select_counts(phrase_alias: str, count_alias: str) -> DataFrame:
        return phrases.select(
            "lang", col("phrase").alias(phrase_alias), col("count").alias(count_alias)
        )

    candidates = phrases.filter("words > 1").select(
        "lang", "phrase", col("count").alias("a")
    )
    spans = candidates.filter(size(words) > 2).withColumn(
        "length", explode(sequence(lit(2), size(words) - 1))
    )
    spans = spans.withColumn(
        "start", explode(sequence(lit(0), size(words) - col("length")))
    )
    parent_counts = spans.groupBy(
        "lang", subphrase(col("start"), col("length")).alias("phrase")
    ).agg(F.max("a").alias("host"))
    is_standalone = isnull("host") | (
        100 * _cast_to_decimal("host") < contained_percent * _cast_to_decimal("a")
    )
    standalone = candidates.join(parent_counts, ["lang", "phrase"], "left").filter(
        is_standalone
    )

    split_pos = col("cut")
    splits = standalone.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
    splits = splits.withColumns(
        {
            "left": subphrase(0, split_pos),
            "right": subphrase(split_pos, size(words) - split_pos),
        }
    )
    splits = skew_safe_join(
        skew_safe_join(splits, select_counts("left", "l"), ["lang", "left"]),
        select_counts("right", "r"),
        ["lang", "right"],
    )
    score = call_function(
        "div",
        SCORE_SCALE * _cast_to_decimal("a"),
        _cast_to_decimal("l") + _cast_to_decimal("r"),
    )
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score.alias("score"), split_pos, "l", "r")).alias("cut")
    )
    word_totals = stage(
        phrases.filter("words = 0").select("lang", col("count").alias("n"))
    )
    return skew_safe_join(min_splits, word_totals, "lang").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _prune_top_k_candidates(scored: DataFrame, top: int) -> DataFrame:
    """Bucket each language's phrases into score bands and keep the bands with fewer than `top` phrases above them."""
    banded = stage(scored.withColumn("band", floor(log1p("score") * BANDS_PER_LOG)))
    count_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("count")
    top_bands = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("above", count_above)
        .filter(col("above") < top)
    )
    return skew_safe_join(
        banded, stage(top_bands.select("lang", "band")), ["lang", "band"], "left_semi"
    )


def _cast_to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(20,0)")
