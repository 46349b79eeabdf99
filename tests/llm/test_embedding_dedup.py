import numpy as np
import pytest

from hopledger.llm import embedding_dedup
from hopledger.llm.embedding_dedup import drop_similar_vectors, group_similar_vectors
from hopledger.llm.subspaces import GridCell, SubspaceConfig
from tests.llm.corpus import make_df, with_colliding_columns
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_dedup(vectors, labels):
    unit_vectors = (
        vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = ids = np.arange(len(vectors))
    while (
        components
        != (next_components := np.where(adjacency, components, len(ids)).min(axis=1))
    ).any():
        components = next_components
    return list(zip(ids, adjacency.sum(axis=1) - 1, components, components == ids))


def generate_clustered_vectors(dimensions, count):
    """Generate clusters with member similarity near the threshold, a third of the vectors in one cluster, and some exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((count // 6, dimensions))
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(len(centroids), size=count)
    )
    vectors = (
        centroids[cluster_ids] + 0.15 * rng.standard_normal((count, dimensions))
    ) * rng.uniform(1, 9, (count, 1))
    vectors[-60:] = vectors[rng.integers(20, size=60)]
    return vectors.astype(np.float32), rng.choice(3, count, p=[0.8, 0.15, 0.05])


@pytest.mark.parametrize(
    "dimensions, subspaces",
    [
        (64, SubspaceConfig()),
        (64, SubspaceConfig(tile_vectors=150)),
        (13, SubspaceConfig(block_axes=3, tile_vectors=40)),
        (2, SubspaceConfig()),
    ],
)
def test_links_and_components_match_brute_force(spark, dimensions, subspaces):
    vectors, labels = generate_clustered_vectors(dimensions, 900)
    embeddings_df = make_df(
        spark, zip(range(900), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    expected = brute_force_dedup(vectors, labels)
    assert (
        collect_sorted(
            group_similar_vectors(embeddings_df, subspaces),
            "vec_id",
            "n_links",
            "component_id",
            "kept",
        )
        == expected
    )
    assert sum(n_links for _, n_links, *_ in expected) > 5000


def test_blockwise_join_of_large_input_matches_brute_force(small_blocks):
    vectors, labels = generate_clustered_vectors(24, 300)
    embeddings_df = make_df(
        small_blocks,
        zip(range(300), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )
    result_df = group_similar_vectors(embeddings_df, SubspaceConfig(tile_vectors=50))
    assert collect_sorted(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_dedup(vectors, labels)


def test_pair_differing_equally_in_all_blocks_is_found_exactly_once():
    config = SubspaceConfig()
    rng = np.random.default_rng(5)
    rotation = config.rotation(64)
    half_angle = np.arccos(0.98 + 1e-12) / 2
    directions = rng.standard_normal((400, 8, 8))
    directions = (
        directions / np.linalg.norm(directions, axis=2, keepdims=True)
    ).reshape(400, 64) / 8**0.5
    midpoints = rng.standard_normal((400, 64))
    midpoints -= (midpoints * directions).sum(axis=1, keepdims=True) * directions
    midpoints /= np.linalg.norm(midpoints, axis=1, keepdims=True)
    vectors = (
        np.vstack(
            [
                np.cos(half_angle) * midpoints + sign * np.sin(half_angle) * directions
                for sign in (1, -1)
            ]
        )
        @ rotation.T
    )
    all_indices = np.arange(800)
    codes = config.codes(vectors, rotation)
    cells = [GridCell(config, block, [], vectors, codes) for block in range(8)]
    pairs = [
        sorted(pair)
        for cell in cells
        for batch in cell.links(all_indices, all_indices)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [[i, i + 400] for i in range(400)]


def test_near_duplicate_cluster_is_not_expanded_into_all_pairs(spark, monkeypatch):
    edge_counts = []
    original_connected_components = embedding_dedup.connected_components
    monkeypatch.setattr(
        embedding_dedup,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_connected_components(edges_df),
    )
    vectors = 1 + 0.01 * np.random.default_rng(6).standard_normal((2000, 16))
    result_df = group_similar_vectors(
        make_df(
            spark,
            [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
            EMBEDDING_SCHEMA,
        )
    )
    assert set(collect_rows(result_df, "n_links", "component_id")) == {
        (1999, 0)
    } and edge_counts == [2000]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    records = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (vec_id, [1.0, 1.0], None) for vec_id in (30, 31)
    ]
    singleton_rows = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [
        (None, [1.0, 1.0], 1),
        *[(1, [1.0, 1.0], 1)] * 2,
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    records += [
        (4, [1.0, 1.0, 0.0], 1),
        (5, [1.0, 1.0], 2),
        (6, [1.0] * 600, 1),
        (7, [2.0] * 600, 1),
    ]
    embeddings_df = make_df(
        spark, records, "vec_id long, embedding array<double>, label int"
    )
    embeddings_df = with_colliding_columns(
        embeddings_df, "digest", "point", "kept", "block"
    )
    linked_rows = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    expected = [
        *singleton_rows,
        *linked_rows,
        (None, 0, None, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    assert to_multiset(
        collect_rows(group_similar_vectors(embeddings_df))
    ) == to_multiset(expected)
    deduplicated_df = drop_similar_vectors(embeddings_df.filter("vec_id < 4"))
    assert (
        deduplicated_df.columns == embeddings_df.columns
        and collect_rows(deduplicated_df, "vec_id", "kept") == [(1, "mine")] * 2
    )
    assert group_similar_vectors(embeddings_df.limit(0)).isEmpty()
