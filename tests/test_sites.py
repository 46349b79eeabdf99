"""Tests for the spatial index and site allocation, checked against brute-force implementations."""

import math
import random

import pyarrow as pa
import pytest

from hopledger.operators import filling, sites
from hopledger.operators.filling import allocate_to_nearest_sites
from hopledger.operators.sites import SiteIndex
from hopledger.session import BLOCK_ROWS_SETTING
from tests.support.datasets import to_multiset, collect_rows

SITE_COLUMNS = ("site_id", "latitude", "longitude", "room")
LOAD_COLUMNS = ("turn", "latitude", "longitude", "amount")

# Both poles, both sides of the antimeridian, and two points equidistant from (0, 0).
EDGE_CASE_COORDINATES = [
    (90.0, 0.0),
    (-90.0, 0.0),
    (89.99, 170.0),
    (10.0, 179.99),
    (10.0, -179.98),
    (0.0, 1.0),
    (0.0, -1.0),
]


def create_dataframe(spark, records, columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*records))), names=columns)
    )


def haversine_km(origin, site):
    (origin_lat, origin_lon), (site_lat, site_lon) = origin[1:3], site[1:3]
    lat_term, lon_term = (
        math.sin(math.radians(delta) / 2) ** 2
        for delta in (site_lat - origin_lat, site_lon - origin_lon)
    )
    cos_product = math.cos(math.radians(site_lat)) * math.cos(math.radians(origin_lat))
    return 2 * 6371 * math.asin(math.sqrt(min(lat_term + cos_product * lon_term, 1)))


def generate_coordinates(rng):
    """Sample a point from a uniform global distribution, a dense city cluster or the edge cases."""
    uniform_point = math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)
    clustered_point = rng.gauss(55.7, 0.01), rng.gauss(37.6, 0.01)
    return rng.choices(
        [uniform_point, clustered_point, rng.choice(EDGE_CASE_COORDINATES)], [12, 7, 1]
    )[0]


def test_nearest_site_with_capacity_is_exact_at_ties_poles_and_antimeridian(spark):
    rng = random.Random(1)
    site_rows = [
        (site_id, *generate_coordinates(rng), rng.randint(-5, 100))
        for site_id in rng.sample(range(5000), 700)
    ]
    origins = [
        *EDGE_CASE_COORDINATES,
        (0.0, 0.0),
        (10.0, -180.0),
        (89.999, -10.0),
        *(generate_coordinates(rng) for _ in range(150)),
    ]
    queries = [
        (4 * n + k, *origin, amount)
        for n, origin in enumerate(origins)
        for k, amount in enumerate([None, 50, 100, 101])
    ]
    query_candidates = [
        (query, [site for site in site_rows if query[3] is None or site[3] >= query[3]])
        for query in queries
    ]
    expected = [
        (query[0], *min((haversine_km(query, site), site[0]) for site in candidates))
        for query, candidates in query_candidates
        if candidates
    ]
    nearest_df = SiteIndex.of(
        create_dataframe(spark, site_rows, SITE_COLUMNS), fan_out=6
    ).nearest(create_dataframe(spark, queries, LOAD_COLUMNS), ["turn"])
    assert to_multiset(collect_rows(nearest_df)) == to_multiset(expected)


def test_search_prunes_candidates_when_sites_exceed_broadcast_threshold(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = random.Random(2)
    candidate_dfs = []
    original_within_ring = sites._within_ring
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    monkeypatch.setattr(
        sites,
        "_within_ring",
        lambda cells_df, *args: candidate_dfs.append(cells_df)
        or original_within_ring(cells_df, *args),
    )
    site_rows = [
        (n, rng.uniform(-90, 90), rng.uniform(-180, 180), 1) for n in range(40_000)
    ]
    queries = [(n, *generate_coordinates(rng), 1) for n in range(20)]
    nearest_df = SiteIndex.of(
        create_dataframe(session, site_rows, SITE_COLUMNS)
    ).nearest(create_dataframe(session, queries, LOAD_COLUMNS), ["turn"])
    assert dict(collect_rows(nearest_df, "turn", "site_id")) == {
        query[0]: min(site_rows, key=lambda s: haversine_km(query, s))[0]
        for query in queries
    }
    assert (
        sum(cells_df.count() for cells_df in candidate_dfs)
        < len(queries) * len(site_rows) / 100
    )


def allocate_sequentially(loads, site_rows, whole):
    capacities = {site[0]: site[3] for site in site_rows}
    allocations = []
    for load in loads:
        remaining, load_parts = load[3], []
        for _, site in sorted(
            (haversine_km(load, site), site[0]) for site in site_rows
        ):
            if remaining and capacities[site] >= (remaining if whole else 1):
                allocated = min(remaining, capacities[site])
                remaining, capacities[site] = (
                    remaining - allocated,
                    capacities[site] - allocated,
                )
                load_parts.append((site, allocated, capacities[site]))
        allocations += [
            (load[0], part_no, *part)
            for part_no, part in enumerate(
                load_parts + [(None, remaining, None)] * bool(remaining), 1
            )
        ]
    return allocations


@pytest.mark.parametrize("block_rows", [300, 25])
def test_passes_over_loads_are_bounded_regardless_of_block_count(
    spark, monkeypatch, block_rows
):
    session = spark.newSession()
    rng = random.Random(3)
    row_counts = []
    original_tried = filling._tried
    session.conf.set(BLOCK_ROWS_SETTING, block_rows)
    monkeypatch.setattr(
        filling,
        "_tried",
        lambda loads_df, *args: row_counts.append(loads_df.count())
        or original_tried(loads_df, *args),
    )
    site_rows = [(site_id, 0.0, 5.0 * site_id, 4000) for site_id in range(6)]
    loads = [(seq, 1.0, rng.uniform(-20, 4), rng.randint(1, 20)) for seq in range(2400)]
    allocations_df = allocate_to_nearest_sites(
        create_dataframe(session, loads, LOAD_COLUMNS),
        create_dataframe(session, site_rows, SITE_COLUMNS),
        whole=False,
    )
    assert to_multiset(collect_rows(allocations_df)) == to_multiset(
        allocate_sequentially(loads, site_rows, whole=False)
    )
    assert sum(row_counts) <= 3 * len(loads)


@pytest.mark.parametrize("whole", [True, False])
def test_allocation_over_many_sites_expands_exhausted_shortlists(
    small_blocks, monkeypatch, whole
):
    monkeypatch.setattr(filling, "FEW_SITES", 5)
    monkeypatch.setattr(filling, "FIRST_SHORTLIST", 8)
    rng = random.Random(4)
    site_rows = [
        (site_id, *generate_coordinates(rng), rng.randint(-2, 25))
        for site_id in range(60)
    ]
    loads = [
        (seq, *generate_coordinates(rng), 150 if seq == 9 else rng.randint(1, 12))
        for seq in range(70)
    ]
    allocations_df = allocate_to_nearest_sites(
        create_dataframe(small_blocks, loads, LOAD_COLUMNS),
        create_dataframe(small_blocks, site_rows, SITE_COLUMNS),
        whole,
    )
    assert to_multiset(collect_rows(allocations_df)) == to_multiset(
        allocate_sequentially(loads, site_rows, whole)
    )
