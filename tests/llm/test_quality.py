import re
from random import Random

import pytest

from hopledger.llm.jobs import read_table
from hopledger.llm.quality import (
    BOILERPLATE_PHRASES,
    LINE_RULES,
    assess_quality,
    filter_quality,
)
from tests.llm.corpus import make_documents, make_df, with_colliding_columns, words
from tests.llm.test_substring_dedup import expected_removed_positions
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

PROSE = "The river had been rising since Monday, and by noon the lower road was closed to all but the smallest boats."
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    n_repeat_words = len(expected_removed_positions([text], 5)[0])
    metrics = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def test_base_metrics_match_reference(spark):
    rng = Random(7)
    texts = [
        "".join(
            rng.choices(["a ", "é😀 ", "#", "\n", "\r", "<\t"], k=rng.randrange(120))
        )
        for _ in range(300)
    ]
    actual = collect_sorted(
        assess_quality(make_documents(spark, texts)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "rule, lines",
    [
        ("navigation", ["Home | News | About us | Contact.", "Shop > Beer > Stout"]),
        ("punctuation", ["cheap boats best boats", "BUY!! NOW!! $$$ ###."]),
        ("boilerplate", ["This site uses cookies.", "(c) 2020. All Rights Reserved."]),
        (
            None,
            ["", "Wow!", "It ended. And then", "“Is it 5 > 3?”", "今日は晴れです。"],
        ),
    ],
)
def test_each_rule_removes_only_matching_lines(spark, rule, lines):
    assessed_df = assess_quality(
        make_documents(spark, [f"{PROSE}\n{line}" for line in lines])
    )
    actual = collect_sorted(
        assessed_df,
        "doc_id",
        "clean_text",
        "kept",
        *[f"n_{rule_name}_lines" for rule_name in LINE_RULES],
    )
    expected_counts = [int(rule_name == rule) for rule_name in LINE_RULES]
    assert actual == [
        (doc_id, PROSE if rule else f"{PROSE}\n{line}", True, *expected_counts)
        for doc_id, line in enumerate(lines)
    ]


def test_rejects_document_when_too_much_text_is_removed(spark):
    menu = " | ".join(f"item {i}" for i in range(12))
    assessed_df = assess_quality(make_documents(spark, [f"{menu}\n{PROSE}"]))
    assert collect_rows(assessed_df, "base_failed", "kept", "lost_chars") == [
        (False, False, len(menu))
    ]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_text = "\n".join(f"Line {i}." for i in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (None, PROSE),
        (3, PROSE),
        (3, PROSE),
        (4, f"{long_text}\nLine 0.\nLine 1.\nLine 2."),
    ]
    docs_df = with_colliding_columns(make_df(spark, rows), "kept", "clean_text")
    assert to_multiset(collect_rows(filter_quality(docs_df))) == to_multiset(
        (*row, "mine", "mine") for row in [*rows[2:5], (4, long_text)]
    )
    assert collect_rows(
        assess_quality(docs_df.filter("doc_id = 1")), *BASE_METRIC_COLUMNS, "kept"
    ) == [(0, 0, 0, 0, 0, True, False)]
    assert assess_quality(make_documents(spark, [])).isEmpty()


def test_filter_decisions_agree_with_quality_labels(spark, small_data):
    labelled_df = read_table(spark, small_data, "documents").join(
        read_table(spark, small_data, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        collect_rows(
            assess_quality(labelled_df).filter("NOT base_failed"), "quality", "kept"
        )
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def reference_clean_lines(text):
    """Apply the default rules line by line and return the cleaned text and the character count of the removed lines."""
    lines, clean_lines = text.split("\n"), []
    for i, line in enumerate(lines):
        n_items = len(re.split(" [|»›>·•/] ", line))
        is_navigation = n_items >= 3 and len(line) <= 30 * n_items
        is_noisy = 10 * (sum(char in "#*$%&<>!?" for char in line) - 3) > len(line)
        has_sentence_end = any(
            word.rstrip("\"'”’»)]").endswith(tuple(".!?…")) for word in line.split()
        )
        is_boilerplate = len(line) <= 160 and any(
            phrase in line.lower() for phrase in BOILERPLATE_PHRASES
        )
        if not line.strip() or (
            has_sentence_end
            and not (is_navigation or is_noisy or is_boilerplate or line in lines[:i])
        ):
            clean_lines.append(line)
    return "\n".join(clean_lines), sum(map(len, lines)) - sum(map(len, clean_lines))


def test_line_rules_and_filter_decisions_match_reference_on_corpus(spark, small_data):
    assessed_df = assess_quality(spark.read.parquet(f"{small_data}/documents.parquet"))
    for text, *actual, base_failed in collect_rows(
        assessed_df, "text", "clean_text", "lost_chars", "kept", "base_failed"
    ):
        clean_text, lost_chars = reference_clean_lines(text)
        assert actual == [
            clean_text,
            lost_chars,
            not base_failed and 100 * lost_chars <= 40 * len(text),
        ]
