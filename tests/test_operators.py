"""Test the operators against plain Python reference implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, count, groupby, islice

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from hopledger.operators.admission import decide_sorted, admit_claims_in_order
from hopledger.operators.changes import append_rows, update_rows
from hopledger.operators.components import connected_components
from hopledger.operators.expansion import COPIES_PER_CHUNK, replicate_rows
from hopledger.operators.filling import allocate_to_nearest_sites
from hopledger.operators.intervals import (
    PAGE_BITS,
    to_unit_intervals,
    merge_intervals,
    anti_join_intervals,
)
from hopledger.operators.joins import skew_safe_join, resolve_natural_key
from hopledger.operators.ordering import BLOCK, Ordering
from hopledger.operators.pairs import find_frequent_pairs
from hopledger.operators.running import (
    running_last,
    running_min,
    with_running_aggregates,
    running_sum,
)
from hopledger.operators.similarity import find_similar_sets
from hopledger.session import BLOCK_ROWS_SETTING
from tests.support.datasets import to_multiset, collect_sorted, collect_rows


def test_hot_key_is_split_into_balanced_blocks(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "2000")
    df = session.range(100_000).select(
        when(col("id") < 70_000, 1).otherwise(col("id")).alias("key"), "id"
    )
    ordering = Ordering.of(df, ["key"], ["id"])
    block_sizes = [
        size for _, size in collect_rows(df.groupBy(ordering.block()).count())
    ]
    assert len(block_sizes) >= 35 and max(block_sizes) <= 5000


@pytest.mark.parametrize("session_name", ["spark", "small_blocks"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_reference(request, session_name, keys):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{n % 40}"]),
            n,
            rng.choice([None, n % 17 - 8]),
        )
        for n in range(900)
    ]
    df = request.getfixturevalue(session_name).createDataFrame(
        rng.sample(rows, 900), "key string, n long, x long"
    )
    aggregates = dict(
        sum=running_sum("x"),
        low=running_min("x"),
        last=running_last("x"),
        before=running_last("x", include_current=False),
    )

    expected, values_by_key = [], defaultdict(list)
    for key, n, x in rows:
        values = values_by_key[key if keys else None]
        previous = values[-1] if values else None
        values += [] if x is None else [x]
        expected.append(
            (
                key,
                n,
                x,
                sum(values),
                min(values, default=None),
                values[-1] if values else None,
                previous,
            )
        )
    assert to_multiset(
        collect_rows(
            with_running_aggregates(df, Ordering.of(df, keys, ["n"]), **aggregates)
        )
    ) == to_multiset(expected)


CLAIM_PATTERNS = {
    "ample room": lambda rng: [("beer", rng.randint(1, 9), 10**6)],
    "room runs out midway": lambda rng: [("beer", rng.randint(1, 60), 5000)],
    "overdrawn from the start": lambda rng: [("beer", 1, -5)],
    "several resources at once": lambda rng: [
        (f"r{n}", rng.randint(1, 20), 400 * n) for n in rng.sample(range(1, 6), 2)
    ],
    "many single places": lambda rng: [
        ("beer", 1, 10**6),
        (f"place{rng.randrange(300)}", 1, 1),
    ],
}


@pytest.mark.parametrize("pattern", CLAIM_PATTERNS)
def test_multi_block_claim_admission_matches_reference(small_blocks, pattern):
    rng, claims = random.Random(3), []
    for seq in range(500):
        pool, eligible = rng.choice([1, 1, 1, seq % 30]), rng.random() < 0.9
        claims += [
            (seq, pool, *line, eligible) for line in CLAIM_PATTERNS[pattern](rng)
        ]

    expected, allocated = [], Counter()
    for seq, group in groupby(claims, lambda claim: claim[0]):
        lines = [
            (pool, resource, amount, capacity - allocated[pool, resource], is_eligible)
            for _, pool, resource, amount, capacity, is_eligible in group
        ]
        granted = all(
            is_eligible and amount <= remaining
            for _, _, amount, remaining, is_eligible in lines
        )
        for pool, resource, amount, remaining, _ in lines:
            allocated[pool, resource] += amount * granted
            expected.append((seq, resource, remaining, granted))

    schema = "turn long, pool long, resource string, amount long, room long, eligible boolean"
    result_df = admit_claims_in_order(small_blocks.createDataFrame(claims, schema))
    assert to_multiset(
        collect_rows(result_df, "turn", "resource", "room_left", "granted")
    ) == to_multiset(expected)


def test_multi_block_site_allocation_matches_reference(small_blocks):
    rng = random.Random(4)
    longitudes = {9: 0.0, 4: 10.0, 7: 10.0, 2: 25.0, 5: 40.0}
    capacities = {9: 900, 4: 300, 7: 2500, 2: -5, 5: 1200}
    loads = [(seq, rng.randint(1, 20), 0.0, rng.uniform(0, 40)) for seq in range(600)]
    site_rows = [
        (site, 0.0, longitude, capacities[site])
        for site, longitude in longitudes.items()
    ]
    sites_df = small_blocks.createDataFrame(
        site_rows, ["site_id", "latitude", "longitude", "room"]
    )

    expected = []
    for seq, amount, _, origin in loads:
        _, site = min(
            (
                (abs(longitudes[site] - origin), site)
                for site in capacities
                if capacities[site] >= amount
            ),
            default=(0, None),
        )
        if site:
            capacities[site] -= amount
        expected.append((seq, site, capacities.get(site)))
    loads = small_blocks.createDataFrame(
        loads, ["turn", "amount", "latitude", "longitude"]
    )
    allocated_df = allocate_to_nearest_sites(loads, sites_df, whole=True)
    assert collect_sorted(allocated_df, "turn", "site_id", "room_after") == expected


def test_claim_admission_streams_batches_of_unbounded_block():
    base_claim = {
        BLOCK: 0,
        "pool": 1,
        "amount": 1,
        "room": 4,
        "_assumed": 0,
        "eligible": True,
    }
    claim_stream = (
        dict(base_claim, turn=i // 2, resource="ab"[i % 2]) for i in count()
    )
    input_batches = (
        pa.RecordBatch.from_pylist(list(islice(claim_stream, 3))) for _ in count()
    )
    output_batches = list(islice(decide_sorted(input_batches), 5))
    assert max(map(len, output_batches)) <= 4
    assert (
        pa.Table.from_batches(output_batches)["granted"].to_pylist()
        == [True] * 8 + [False] * 6
    )


def test_merged_intervals_cover_exactly_the_input_values(spark):
    page_size, max_long = 1 << PAGE_BITS, 2**63 - 1
    values = [-max_long - 1, -2, -1, 0, 1, 1, 2, 4, page_size - 1, page_size, max_long]
    input_table, probe_table = (
        pa.table({"n": numbers})
        for numbers in (values, [*values, 3, 3, 5, -3, max_long - 1])
    )
    intervals_df = merge_intervals(
        to_unit_intervals(spark.createDataFrame(input_table), "n")
    )
    expected = [
        (-max_long - 1,) * 2,
        (-2, -1),
        (0, 2),
        (4, 4),
        (page_size - 1,) * 2,
        (page_size,) * 2,
        (max_long,) * 2,
    ]
    assert collect_sorted(intervals_df, "first", "last") == expected
    assert collect_sorted(
        anti_join_intervals(spark.createDataFrame(probe_table), "n", intervals_df), "n"
    ) == [(-3,), (3,), (5,), (max_long - 1,)]


def test_connected_components_handles_long_chains_and_large_stars(small_blocks):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = small_blocks.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (5000, 5000)], "a long, b long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(edges_df), "node", "component"
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(range(401)),
        set(range(1000, 1300)),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(small_blocks, threshold):
    rng = random.Random(5)
    sets = [{0, *rng.sample(range(12), rng.randint(1, 8))} for _ in range(120)]
    sets += [sets[0], set(range(300)), set(range(150, 300)), set(range(100, 400))]
    members_df = small_blocks.createDataFrame(
        [(n, e) for n, s in enumerate(sets) for e in s], ["set_id", "element"]
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert to_multiset(
        collect_rows(find_similar_sets(members_df, threshold))
    ) == to_multiset(expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_are_exact_with_large_baskets(spark, min_baskets):
    rng = random.Random(6)
    baskets = [rng.sample(range(40), rng.choice([2, 3, 4, 12, 30])) for _ in range(25)]
    basket_items_df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(baskets) for item in items],
        ["basket", "item"],
    )
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (*pair, support)
        for pair, support in pair_counts.items()
        if support >= min_baskets
    ]
    assert to_multiset(
        collect_rows(find_frequent_pairs(basket_items_df, min_baskets, large_basket=5))
    ) == to_multiset(expected)


def test_frequent_pairs_avoids_pair_explosion_for_two_huge_baskets(spark):
    huge_baskets_df = spark.range(600_000).select(
        (col("id") % 2).alias("basket"), expr("id DIV 2").alias("item")
    )
    basket_items_df = huge_baskets_df.union(spark.createDataFrame([(2, 7), (2, 9)]))
    assert collect_rows(find_frequent_pairs(basket_items_df, 3)) == [(7, 9, 3)]


def test_skew_safe_join_allows_aqe_skew_split_next_to_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000).select(
        when(col("id") % 3 > 0, 1).otherwise(col("id")).alias("key"), "id"
    )
    totals_df = (
        skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum(col("id") / col("count")))
    )
    totals_df.collect()
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_null_and_ambiguous_natural_keys_resolve_to_null(spark):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "b"), (4, None)], "id long, name string"
    )
    input_df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "name string")
    resolved = collect_sorted(
        resolve_natural_key(input_df, lookup_df, "name", "id"),
        "name",
        "id",
        "name_matches",
    )
    assert resolved == [(None, None, 0), ("a", 1, 1), ("b", None, 2), ("c", None, 0)]


def test_update_can_set_null_and_append_allows_missing_columns(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (2, "b", 6)], "id long, name string, size int"
    )
    updated_df = update_rows(
        df, spark.createDataFrame([(2, None), (9, "z")], "id long, name string"), "id"
    )
    appended_df = append_rows(
        updated_df, spark.createDataFrame([(3, "ignored")], "id int, other string")
    )
    assert collect_sorted(appended_df, "id", "name", "size") == [
        (1, "a", 5),
        (2, None, 6),
        (3, None, None),
    ]


def test_replicated_rows_are_numbered_consecutively_across_chunks(spark):
    num_copies = 2 * COPIES_PER_CHUNK + 1
    assert collect_sorted(
        replicate_rows(spark.range(1), lit(num_copies), "n"), "n"
    ) == [(n,) for n in range(1, num_copies + 1)]


def test_heavily_replicated_row_is_spread_across_partitions(spark):
    replicated_df = replicate_rows(spark.range(1), lit(1_000_000), "n")
    assert (
        max(
            size
            for _, size in collect_rows(
                replicated_df.groupBy(spark_partition_id()).count()
            )
        )
        < 300_000
    )
