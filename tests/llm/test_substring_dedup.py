from collections import Counter
from random import Random

import pytest

from hopledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_documents,
    make_df,
    random_words,
    with_colliding_columns,
    words,
)
from tests.support.datasets import to_multiset, collect_sorted, collect_rows


def expected_removed_positions(texts, size):
    ngrams_by_doc = [
        [tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)]
        for tokens in map(words, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        for ngrams in ngrams_by_doc
    ]


@pytest.mark.parametrize("size, block_bytes", [(1, 10**6), (4, 300), (6, 10**6)])
def test_removal_matches_brute_force_ngram_counts(spark, size, block_bytes):
    rng = Random(size)
    texts = [
        rng.choice([" ", "\n", " \t "]).join(random_words(rng, rng.randrange(40), 5))
        for _ in range(80)
    ]
    deduped_df = remove_repeated_passages(
        make_documents(spark, texts), size, block_bytes
    )
    actual = collect_sorted(
        deduped_df, "doc_id", "text", "n_words", "n_removed", "removed_spans"
    )
    for (doc_id, text, n_words, n_removed, spans), removed_positions in zip(
        actual, expected_removed_positions(texts, size), strict=True
    ):
        input_words = words(texts[doc_id])
        assert words(text) == [
            word for pos, word in enumerate(input_words) if pos not in removed_positions
        ]
        assert (n_words, n_removed) == (len(input_words), len(removed_positions))
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == sorted(removed_positions)


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        *[(3, "p q r")] * 2,
        (4, " keep\ta b c  this\n"),
        (5, f"{long_text} a b c"),
    ]
    deduped_df = remove_repeated_passages(
        with_colliding_columns(make_df(spark, rows), "block", "row", "N_WORDS"), 3
    )
    assert deduped_df.columns == [
        "doc_id",
        "block",
        "row",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    expected = [*rows[:3], (3, ""), (3, ""), (4, " keep\tthis\n"), (5, f"{long_text} ")]
    assert to_multiset(
        collect_rows(deduped_df, "doc_id", "text", "row")
    ) == to_multiset((*row, "mine") for row in expected)


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
    assert collect_rows(
        remove_repeated_passages(make_documents(spark, ["too short"] * 2)), "n_removed"
    ) == [(0,), (0,)]
