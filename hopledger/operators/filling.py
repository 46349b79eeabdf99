"""Sequential allocation of loads to the nearest sites with remaining capacity.

All loads compete for the same sites, but a load's assignment changes only when a site fills up. Each attempt therefore
allocates many blocks of turns speculatively in parallel from the current capacities. Prefix sums of their usage per site
then give the exact turn of the first overflow; everything before that turn is final, and the next attempt starts there.
Each attempt covers twice as many blocks as the previous one finalized, so the total work is at most about three passes
over the loads, regardless of the number of blocks or sites.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from hopledger.functions.geography import EARTH_RADIUS_KM
from hopledger.functions.money import coalesce_zero
from hopledger.operators.changes import update_rows
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import BLOCK, Ordering
from hopledger.operators.sites import SiteIndex
from hopledger.session import register_pickle_by_value
from hopledger.sources.scratch import stage

register_pickle_by_value(__name__)

# Up to FEW_SITES sites, every block receives all of them. Above that, it receives a shortlist of each load's
# nearest sites, which is enlarged if it is exhausted.
FEW_SITES = 512
FIRST_SHORTLIST = 16

# A site within this distance of the shortlist's boundary is not guaranteed to be nearer than the sites outside it.
BOUNDARY_TOLERANCE_KM = 0.001
ORIGIN_CACHE_SIZE = 4096

REQUEST_COLUMNS = ["latitude", "longitude", "amount"]
ALLOCATION_SCHEMA = (
    f"{BLOCK} int, turn long, part_no int, site_id long, amount long, room_after long"
)


def allocate_to_nearest_sites(
    loads: DataFrame, sites: DataFrame, whole: bool
) -> DataFrame:
    """Allocate each load to the nearest site that fits it if `whole` is set, otherwise split it across sites, nearest first.

    Loads have a unique `turn`, a positive integer `amount`, and an origin `latitude` and `longitude`. Sites have a
    `site_id`, coordinates and an integer capacity `room`. Distance ties are broken by the lowest id.

    Returns `turn`, a 1-based `part_no`, `site_id`, `amount` and `room_after`. Any unallocated amount has a null `site_id`.
    """
    coordinates = [col(axis).cast("double") for axis in ("latitude", "longitude")]
    ordering = Ordering.of(loads, [], ["turn"])
    block_count = ordering.block_count
    loads = loads.select(ordering.block().alias(BLOCK), "turn", "amount", *coordinates)
    # Sort by block before staging so that each attempt reads only the files of its own blocks.
    loads = stage(loads.orderBy(BLOCK)) if block_count > 1 else loads
    sites = sites.select("site_id", *coordinates, "room")

    finalized_dfs = []
    is_pending = lit(True)
    start_block = 0
    lookahead = block_count
    shortlist_size = FIRST_SHORTLIST
    while start_block < block_count:
        sites = stage(sites.filter("room > 0"))
        active_blocks = range(start_block, min(start_block + lookahead, block_count))
        pending_df = loads.filter(
            col(BLOCK).between(start_block, active_blocks[-1]) & is_pending
        )
        allocations_df = stage(
            _tried(
                *_find_candidate_sites(
                    pending_df, sites, active_blocks, shortlist_size, whole
                ),
                whole,
            )
        )
        allocations_df = (
            stage(_subtract_prior_block_usage(allocations_df))
            if len(active_blocks) > 1
            else allocations_df
        )

        first_invalid = (
            allocations_df.filter("room_after < 0 OR part_no IS NULL")
            .orderBy("turn")
            .first()
        )
        finalized_dfs.append(
            allocations_df.filter(col("turn") < first_invalid.turn)
            if first_invalid
            else allocations_df
        )
        sites = update_rows(
            sites,
            finalized_dfs[-1].groupBy("site_id").agg(F.min("room_after").alias("room")),
            "site_id",
        )
        next_block = first_invalid[BLOCK] if first_invalid else active_blocks.stop
        start_block, lookahead = next_block, max(2 * (next_block - start_block), 1)
        if first_invalid:
            is_pending = col("turn") >= first_invalid.turn
            shortlist_size = (
                shortlist_size if first_invalid.part_no else 2 * shortlist_size
            )
    return union_by_name(finalized_dfs).drop(BLOCK)


def _find_candidate_sites(
    loads: DataFrame, sites: DataFrame, blocks: range, shortlist_size: int, whole: bool
) -> list[DataFrame]:
    """Return the loads with `ring`, the radius within which their candidates are complete, and each block's candidate sites."""
    if sites.count() <= FEW_SITES:
        all_blocks = explode(sequence(lit(blocks[0]), lit(blocks[-1])))
        return [
            loads.withColumn("ring", lit(None).cast("double")),
            sites.withColumn(BLOCK, all_blocks),
        ]
    min_capacity = col("amount") if whole else lit(1).cast("long")
    requests_df = loads.withColumn(
        "ask", struct("latitude", "longitude", min_capacity.alias("amount"))
    )
    shortlist_df = SiteIndex.of(sites).shortlist(
        requests_df.select("ask.*").distinct(), REQUEST_COLUMNS, shortlist_size
    )
    shortlist_df = stage(
        shortlist_df.select(struct(*REQUEST_COLUMNS).alias("ask"), "site_id", "ring")
    )
    block_sites_df = (
        skew_safe_join(
            requests_df.select(BLOCK, "ask").distinct(), shortlist_df, "ask", "inner"
        )
        .select(BLOCK, "site_id")
        .distinct()
    )
    loads_with_radius_df = skew_safe_join(
        requests_df, shortlist_df.select("ask", "ring").distinct(), "ask"
    ).drop("ask")
    return [loads_with_radius_df, stage(block_sites_df.join(sites, "site_id"))]


def _subtract_prior_block_usage(allocations_df: DataFrame) -> DataFrame:
    """Subtract the usage of the attempt's prior blocks from `room_after`, which may become negative."""
    prior_blocks_window = (
        Window.partitionBy("site_id")
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    usage_df = allocations_df.groupBy("site_id", BLOCK).agg(
        F.sum("amount").alias("amount")
    )
    prior_usage_df = usage_df.select(
        "site_id", BLOCK, F.sum("amount").over(prior_blocks_window).alias("taken")
    )
    remaining_capacity = col("room_after") - coalesce_zero("taken")
    return (
        skew_safe_join(allocations_df, prior_usage_df, ["site_id", BLOCK])
        .withColumn("room_after", remaining_capacity)
        .drop("taken")
    )


def _tried(loads: DataFrame, sites: DataFrame, whole: bool) -> DataFrame:
    """Speculatively allocate each block, ignoring the usage of prior blocks.

    A block that exhausts its shortlist stops early and emits a sentinel row with a null `part_no`.
    """

    def allocate_group(block_loads: pa.Table, block_sites: pa.Table) -> pa.Table:
        field_types = {BLOCK: "int32", "turn": "int64", "part_no": "int32"}
        field_types |= dict.fromkeys(("site_id", "amount", "room_after"), "int64")
        allocations = _allocate_block(
            block_loads.sort_by("turn"), block_sites.sort_by("latitude"), whole
        )
        return pa.Table.from_struct_array(
            pa.array(allocations, pa.struct(pa.schema(field_types)))
        )

    return (
        loads.groupBy(BLOCK)
        .cogroup(sites.groupBy(BLOCK))
        .applyInArrow(allocate_group, ALLOCATION_SCHEMA)
    )


def _allocate_block(loads: pa.Table, sites: pa.Table, whole: bool) -> list[tuple]:
    site_ids, latitudes, longitudes = (
        sites[name].to_numpy() for name in ("site_id", "latitude", "longitude")
    )
    capacities = sites["room"].to_pylist()
    allocations = []

    @lru_cache(ORIGIN_CACHE_SIZE)
    def sort_sites_by_distance(
        origin_lat: float, origin_lon: float, radius_km: float | None
    ) -> list[int]:
        max_km = np.inf if radius_km is None else radius_km - BOUNDARY_TOLERANCE_KM
        lat_band = np.arange(
            *np.searchsorted(
                latitudes,
                origin_lat + np.degrees(max_km / EARTH_RADIUS_KM) * np.array([-2, 2]),
            )
        )
        distances_km = _great_circle_km(
            origin_lat, origin_lon, latitudes[lat_band], longitudes[lat_band]
        )
        order = np.lexsort([site_ids[lat_band], distances_km])
        return lat_band[order[distances_km[order] < max_km]].tolist()

    for block, turn, demand, *origin, radius_km in zip(*loads.to_pydict().values()):
        load_allocations = []
        for site_index in sort_sites_by_distance(*origin, radius_km):
            if capacities[site_index] >= (demand if whole else 1):
                allocated = min(demand, capacities[site_index])
                demand, capacities[site_index] = (
                    demand - allocated,
                    capacities[site_index] - allocated,
                )
                load_allocations.append(
                    (site_ids[site_index], allocated, capacities[site_index])
                )
                if not demand:
                    break
        if demand and radius_km is not None:
            return [*allocations, (block, turn, None, None, None, None)]
        load_allocations += [(None, demand, None)] if demand else []
        allocations += [
            (block, turn, part_no, *allocation)
            for part_no, allocation in enumerate(load_allocations, 1)
        ]
    return allocations


def _great_circle_km(
    origin_lat: float, origin_lon: float, latitudes: np.ndarray, longitudes: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(latitudes - origin_lat) / 2) ** 2
    lon_term = np.sin(np.radians(longitudes - origin_lon) / 2) ** 2
    haversine = (
        lat_term
        + np.cos(np.radians(latitudes)) * np.cos(np.radians(origin_lat)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
