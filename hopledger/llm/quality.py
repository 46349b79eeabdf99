"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Every metric is a built-in expression over a single row, so the rules need no shuffle and also support streaming.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_repeat,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hopledger.llm.columns import (
    WORD_PATTERN,
    let,
    split_lines,
    coalesce_empty,
    temp_column_name,
    with_struct_fields,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISY_PUNCTUATION_PATTERN = r"[#*$%&<>!?]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
MENU_SEPARATOR_PATTERN = r" [|»›>·•/] "
REPEAT_WINDOW_WORDS = 5

# Common phrases in cookie banners, footers and sharing widgets.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

LINE_RULES = ("navigation", "punctuation", "boilerplate")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A non-blank line fails the first of these rules that matches:

    - navigation: it has at least `min_menu_items` delimited items, averaging at most `menu_item_chars` characters.
    - punctuation: it has no sentence terminator, or noisy punctuation beyond the first `free_marks` marks makes up
      more than `max_mark_percent` of it.
    - boilerplate: it duplicates an earlier line of the document, or it contains one of the `phrases` and is at most
      `boilerplate_chars` long.

    A document fails the base rules if it has fewer than `min_words` words or over `max_repeat_percent` are repeated.
    It is also rejected if failing lines account for over `max_lost_percent` of its characters.
    """

    min_menu_items: int = 3
    menu_item_chars: int = 30
    free_marks: int = 3
    max_mark_percent: int = 10
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 160
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 40


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `clean_text`, the `base_failed` and `kept` flags, and the underlying quality metrics to every row.

    Metrics on the full input text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier one) and `n_repeat_words` (words in 5-grams that occur more than once). Metrics on the removed lines:
    `lost_chars`, and `n_RULE_lines` for each line rule.

    Null text is treated as empty: its metrics are zero and it fails. Rows are evaluated independently and without
    truncation, so IDs and duplicate rows have no effect. Added columns overwrite any with the same name. Empty input
    produces empty output.
    """
    return with_struct_fields(docs, _build_quality_report(col("text"), rules))


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns and failing lines removed from `text`."""
    report_col = temp_column_name()
    assessed_df = with_struct_fields(
        docs, struct(_build_quality_report(col("text"), rules).alias(report_col))
    )
    return (
        assessed_df.filter(col(report_col)["kept"])
        .withColumn("text", col(report_col)["clean_text"])
        .drop(report_col)
    )


def get_failed_line_rule(
    line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""
    length = F.length(line)
    item_count = regexp_count(line, lit(MENU_SEPARATOR_PATTERN)) + 1
    is_menu = (item_count >= rules.min_menu_items) & (
        length / item_count <= rules.menu_item_chars
    )
    punctuation_count = regexp_count(line, lit(NOISY_PUNCTUATION_PATTERN)).cast("long")
    is_noisy = 100 * (
        punctuation_count - rules.free_marks
    ) > rules.max_mark_percent * length.cast("long")
    has_boilerplate = (
        lower(line).rlike("|".join(map(re.escape, rules.phrases)))
        if rules.phrases
        else lit(False)
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu, "navigation")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        .when(
            is_duplicate | ((length <= rules.boilerplate_chars) & has_boilerplate),
            "boilerplate",
        )
    )


def _build_quality_report(text: Column, rules: QualityRules) -> Column:
    text = coalesce_empty(text)

    def classify_line(line: Column, is_duplicate: Column) -> Column:
        return struct(
            line.alias("line"),
            (is_duplicate & line.rlike(WORD_PATTERN)).alias("is_repeat"),
            get_failed_line_rule(line, is_duplicate, rules).alias("rule"),
        )

    def compute_metrics(words: Column, lines: Column) -> Column:
        def count_failed_lines(rule: str) -> Column:
            return F.size(F.filter(lines, lambda line: line["rule"] == rule))

        counts = {
            "n_words": F.size(words),
            "word_chars": _total_length(words),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(F.filter(lines, lambda line: line["is_repeat"])),
            "n_repeat_words": let(
                _window_hashes(words, REPEAT_WINDOW_WORDS),
                _count_words_in_repeated_windows,
            ),
            "lost_chars": _total_length(
                F.filter(lines, lambda line: line["rule"].isNotNull())["line"]
            ),
            **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
        }
        clean_text = array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["line"], "\n"
        )
        return struct(
            *[n.cast("long").alias(name) for name, n in counts.items()],
            clean_text.alias("clean_text"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
        within_loss_limit = 100 * metrics[
            "lost_chars"
        ] <= rules.max_lost_percent * F.length(text).cast("long")
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & within_loss_limit
        )

    classified_lines = let(
        split_lines(text),
        lambda lines: zip_with(lines, _flag_duplicates(lines), classify_line),
    )
    return let(
        let(
            split_words(text),
            lambda words: let(
                classified_lines, lambda lines: compute_metrics(words, lines)
            ),
        ),
        apply_thresholds,
    )


def _total_length(strings: Column) -> Column:
    return F.length(array_join(strings, ""))


def _window_hashes(words: Column, size: int) -> Column:
    """Return a 64-bit hash of every window of `size` words, by combining the two shorter windows that cover it."""
    if size == 1:
        return transform(words, lambda word: xxhash64(word))
    shift = size // 2

    def combine_hashes(half_hashes: Column) -> Column:
        count = greatest(F.size(half_hashes) - shift, lit(0))
        return zip_with(
            F.slice(half_hashes, 1, count),
            F.slice(half_hashes, 1 + shift, count),
            lambda a, b: xxhash64(a, b),
        )

    return let(_window_hashes(words, size - shift), combine_hashes)


def _all_distinct(values: Column) -> Column:
    return F.size(array_distinct(values)) == F.size(values)


def _sorted_with_positions(values: Column) -> Column:
    return sort_array(
        transform(values, lambda value, i: struct(value.alias("value"), i.alias("at")))
    )


def _values_equal_at(
    sorted_entries: Column, index: Column, other_index: Column
) -> Column:
    return sorted_entries[index]["value"].eqNullSafe(
        get(sorted_entries, other_index)["value"]
    )


def _flag_duplicates(values: Column) -> Column:
    """Flag each element that duplicates an earlier one. Sorting keeps this fast for documents with very many lines."""

    def compute_flags(sorted_entries: Column) -> Column:
        def flag_entry(entry: Column, index: Column) -> Column:
            return struct(
                entry["at"].alias("at"),
                _values_equal_at(sorted_entries, index, index - 1).alias("flag"),
            )

        return sort_array(transform(sorted_entries, flag_entry))["flag"]

    all_false = array_repeat(lit(False), F.size(values))
    return when(_all_distinct(values), all_false).otherwise(
        let(_sorted_with_positions(values), compute_flags)
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def find_repeated_starts(sorted_entries: Column) -> Column:
        duplicates = F.filter(
            sorted_entries,
            lambda _, i: _values_equal_at(sorted_entries, i, i - 1)
            | _values_equal_at(sorted_entries, i, i + 1),
        )
        return sort_array(duplicates["at"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        new_word_counts = transform(
            gaps, lambda gap: least(gap, lit(REPEAT_WINDOW_WORDS))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    starts = let(_sorted_with_positions(windows), find_repeated_starts)
    return when(_all_distinct(windows), 0).otherwise(let(starts, count_covered_words))
