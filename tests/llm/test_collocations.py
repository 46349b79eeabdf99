import re
from collections import Counter
from random import Random

import pytest

from hopledger.llm.collocations import mine_collocations, score_phrases
from hopledger.llm.phrase_counting import ScanConfig, find_frequent_phrases
from hopledger.sources.scratch import RollingTable
from tests.llm.corpus import make_df, with_colliding_columns
from tests.support.datasets import to_multiset, collect_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string"


def count_ngrams(records, max_words):
    counts = Counter()
    for _, text, lang in records:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            ngrams = (
                words[i : i + n]
                for i in range(len(words))
                for n in range(min(max_words, len(words) - i) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, tuple(ngram)) for ngram in ngrams
            )
    return counts


def rank_collocations(records, min_count, top_k):
    counts, scored = count_ngrams(records, 4), []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        superphrase_counts = [
            n
            for (other_lang, other), n in candidates.items()
            if other_lang == lang and other != words and is_subsequence(words, other)
        ]
        if all(100 * n < 80 * count for n in superphrase_counts):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    left,
                    right,
                    counts[lang, ()],
                    2_000_000 * count // (left + right),
                )
            )
    ranks, result = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return result


def is_subsequence(words, phrase):
    return any(phrase[i : i + len(words)] == words for i in range(len(phrase)))


def generate_corpus(rng):
    """Generate synthetic documents from a small vocabulary of words and fixed phrases."""
    vocabulary = [
        "a",
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "～",
        "x\xa0y",
        "New York",
        "new york stock exchange",
        "a a a a a",
    ]
    vocabulary += [f"rare{i}" for i in range(12)]

    def random_text():
        return "".join(
            rng.choice(vocabulary) + rng.choice([" "] * 9 + list("\t.,;:!?\n\v"))
            for _ in range(40)
        )

    return [
        (doc_id, random_text(), rng.choice(["en", "en", "", "und", None]))
        for doc_id in range(120)
    ]


@pytest.mark.parametrize(
    "scans",
    [
        ScanConfig(block_bytes=3000),
        ScanConfig(shards=2, most_cells=64),
        ScanConfig(shards=1),
    ],
)
def test_counts_are_exact_for_any_scan_config(spark, scans):
    records = generate_corpus(Random(1))
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in count_ngrams(records, 4).items()
        if n >= 4
    ]
    assert to_multiset(
        collect_rows(
            find_frequent_phrases(make_df(spark, records, CORPUS_SCHEMA), 4, 4, scans)
        )
    ) == to_multiset(expected)


def test_starts_counting_longer_phrases_before_shorter_ones_finish_all_shards(
    spark, monkeypatch
):
    max_lengths = []
    original_replace = RollingTable.replace

    def spy_replace(table, counters_df):
        stored_df = original_replace(table, counters_df)
        max_lengths.append(
            max(
                length
                for (lengths,) in collect_rows(stored_df, "lengths")
                for length in lengths
            )
        )
        return stored_df

    monkeypatch.setattr(RollingTable, "replace", spy_replace)
    docs_df = make_df(
        spark, [(doc_id, "one two three", "en") for doc_id in range(60)], CORPUS_SCHEMA
    )
    assert set(
        collect_rows(
            find_frequent_phrases(docs_df, 3, 2, ScanConfig(shards=4)).filter(
                "words > 0"
            ),
            "count",
        )
    ) == {(60,)}
    assert max_lengths == [1, 2, 3, 3, 3, 3]


def test_ranking_matches_reference_implementation(spark):
    records = generate_corpus(Random(2))
    result_df = mine_collocations(
        make_df(spark, records, CORPUS_SCHEMA),
        min_count=5,
        top=60,
        scans=ScanConfig(shards=2),
    )
    assert to_multiset(collect_rows(result_df)) == to_multiset(
        rank_collocations(records, 5, 60)
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    max_long = 2**63 - 1
    counts = [
        ("en", "", 0, max_long),
        ("en", "a", 1, max_long),
        ("en", "b", 1, max_long),
        ("en", "a b", 2, max_long - 1),
    ]
    phrases_df = make_df(
        spark, counts, "lang string, phrase string, words long, count long"
    )
    assert collect_rows(score_phrases(phrases_df), "score") == [(999_999,)]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    records = [
        (None, None, None),
        (1, "", "en"),
        (2, "...", "en"),
        *[(3, "Same row", None)] * 30,
    ]
    records.append((None, "long text " * 200_000, "en"))
    docs_df = with_colliding_columns(
        make_df(spark, records, CORPUS_SCHEMA),
        "block",
        "shard",
        "seed",
        "phrase",
        "rank",
    )
    assert to_multiset(collect_rows(mine_collocations(docs_df))) == to_multiset(
        rank_collocations(records, 30, 2000)
    )
    assert mine_collocations(docs_df.limit(0)).isEmpty()
