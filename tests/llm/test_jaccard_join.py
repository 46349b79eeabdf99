from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from random import Random

import pytest

from hopledger.llm import jaccard_join
from hopledger.llm.jaccard_join import (
    SimilarityConfig,
    _Index,
    choose_size_boundary,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    make_df,
    random_words,
    with_colliding_columns,
    words,
)
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

# Size boundaries: all sets large, a mix, all sets small, and cost-based selection.
BOUNDARIES = [1, 25, 10**6, None]


def generate_near_duplicates():
    """Generate clusters of texts derived from each other, so that many pairs fall just above or below the threshold."""
    rng, texts = Random(5), []
    shared_suffix = random_words(rng, 30)
    for length in [*range(1, 16), *range(16, 120, 7)]:
        cluster = [random_words(rng, length) + shared_suffix * (length % 3 == 0)]
        for _ in range(11):
            parent = rng.choice(cluster)
            cluster.append(
                rng.choice(
                    [
                        parent[1:],
                        [*parent, "more"],
                        apply_random_edits(rng, parent, rng.randrange(3), "xy"),
                    ]
                )
            )
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


def shingles(text):
    tokens = words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


TEXTS = generate_near_duplicates()
SHINGLE_SETS = list(map(shingles, TEXTS))
EXPECTED_PAIRS = [
    (a, b)
    for (a, x), (b, y) in combinations(enumerate(SHINGLE_SETS), 2)
    if x and 100 * len(x & y) >= 80 * len(x | y)
]


@pytest.fixture(scope="module")
def groups_by_boundary(spark):
    def collect_groups(boundary):
        groups_df = group_near_duplicates(
            make_documents(spark, TEXTS),
            SimilarityConfig(boundary=boundary, block_bytes=5000),
        )
        return collect_sorted(groups_df, *groups_df.columns)

    with ThreadPoolExecutor() as pool:
        return dict(zip(BOUNDARIES, pool.map(collect_groups, BOUNDARIES)))


@pytest.mark.parametrize("boundary", BOUNDARIES)
def test_components_match_brute_force(groups_by_boundary, boundary):
    labels = list(range(len(TEXTS)))
    for a, b in EXPECTED_PAIRS:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    assert groups_by_boundary[boundary] == [
        (doc_id, len(SHINGLE_SETS[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    pairs_df, membership_df = find_similar_pairs(
        make_documents(spark, TEXTS), SimilarityConfig(boundary=25)
    )
    representatives = [
        SHINGLE_SETS.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(SHINGLE_SETS)
    ]
    assert collect_sorted(membership_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted(pairs_df, "a", "b") == [
        (a, b)
        for a, b in EXPECTED_PAIRS
        if (representatives[a], representatives[b]) == (a, b)
    ]


def generate_two_clusters(cluster_size):
    """Generate near-duplicates of two texts with Jaccard similarity 0.75; even ids copy the first, odd ids the second."""
    rng = Random(3)
    shared_prefix = random_words(rng, 184)
    originals = [" ".join(shared_prefix + random_words(rng, 30)) for _ in range(2)]
    return [
        f"{originals[doc_id % 2]} copy{doc_id}" for doc_id in range(2 * cluster_size)
    ]


def test_clusters_below_threshold_are_not_compared_pairwise(spark):
    index = _Index.of(
        make_documents(spark, generate_two_clusters(400)), SimilarityConfig(boundary=1)
    )
    labels_df = spark.range(800).selectExpr("id AS doc_id", "id % 2 AS label")
    assert index.entries.filter("members = 800").count() > 800
    assert index.meetings(labels_df).count() <= 800


def test_sliced_clusters_still_yield_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_MEMBERS", 2)
    index = _Index.of(
        make_documents(spark, generate_two_clusters(20)), SimilarityConfig(boundary=1)
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "id % 10 AS label")
    candidates_df = (
        index.pairs_across(labels_df)
        .union(index.pairs_with_hubs())
        .filter("a % 10 != b % 10")
    )
    expected = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if a % 2 == b % 2 and a % 10 != b % 10
    ]
    assert collect_sorted(index.verified(candidates_df), "a", "b") == expected


def test_size_boundary_selects_subset_enumeration_for_unrelated_sets_but_not_near_duplicates(
    spark,
):
    def compute_boundary(shingles_expr):
        return choose_size_boundary(
            spark.range(2000).selectExpr("50L AS size", f"{shingles_expr} AS shared"),
            80,
        )

    assert (
        compute_boundary(
            "sequence(1L, 11L) || sequence(100 * id + 100, 100 * id + 138)"
        )
        == 51
    )
    assert compute_boundary("sequence(1L, 49L) || array(100 + id)") == 1


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(100_000)))
    records = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a b"),
        (4, "A\nB"),
        (4, "A\nB"),
        (5, "a b"),
        (6, "É"),
        (7, "é"),
    ]
    groups_df = group_near_duplicates(
        make_df(spark, [*records, (9, long_text), (8, f"new {long_text}")])
    )
    expected_short_rows = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (None, 1, None),
        (4, 1, 4),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
    ]
    assert to_multiset(collect_rows(groups_df)) == to_multiset(
        [*expected_short_rows, (9, 99_996, 8), (8, 99_997, 8)]
    )


def test_deduplication_keeps_first_document_per_group_and_preserves_columns(spark):
    docs_df = with_colliding_columns(
        make_documents(spark, ["a b", "c", "a b"]), "block", "size", "component_id"
    )
    assert collect_sorted(drop_near_duplicates(docs_df), "doc_id", "component_id") == [
        (0, "mine"),
        (1, "mine"),
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
