"""Nearest-neighbour search for sites with enough capacity, using a hierarchical spatial index.

Sites are sorted along a Z-order curve and packed into cells of equal count, level by level, so cells are small where
sites are dense. Each cell stores the bounding box of its sites' unit vectors and its highest-capacity site. A search
sets its radius to the distance of the nearest site known to have capacity, expands only the cells that intersect that
radius, and tightens it at each level. No nearer site can lie outside, so the result is exact. Bounding boxes are 3D,
so the poles and the date line need no special handling. Only the few top-level cells are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    from_json,
    lit,
    max_by,
    nth_value,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from hopledger.functions.geography import (
    distance_to_bounding_box,
    z_order_index,
    great_circle_km,
    geo_point,
    unit_vector,
)
from hopledger.functions.logic import is_true
from hopledger.operators.joins import skew_safe_join
from hopledger.operators.running import number_rows
from hopledger.session import get_shuffle_partitions
from hopledger.sources.scratch import stage

FAN_OUT = 16

# Pad the search radius by this fraction of the Earth's radius (under a centimetre) so that rounding cannot drop a tie.
RING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SiteIndex:
    """A spatial index: the `top` cells as an array, and the `levels` down to the sites as tables of `_parent` and `_cell`."""

    top: Column
    levels: tuple[DataFrame, ...]

    @classmethod
    def of(cls, sites_df: DataFrame, fan_out: int = FAN_OUT) -> "SiteIndex":
        """Build an index over any number of rows with non-null `site_id`, `latitude`, `longitude` and `room` (capacity).

        If the capacity varies, `room` is its upper bound and `sure_room` its lower bound.
        """
        min_capacity = col(
            "sure_room" if "sure_room" in sites_df.columns else "room"
        ).alias("sure_room")
        points_df = stage(
            sites_df.select(
                "site_id",
                "room",
                min_capacity,
                geo_point().alias("position"),
                z_order_index(),
            )
        )
        cells_df = number_rows(points_df, ["curve", "site_id"], "number").drop("curve")
        cells_df = cells_df.withColumns(
            dict.fromkeys(("low", "high", "anchor"), unit_vector(col("position")))
        )

        levels, cell_count = [], points_df.count()
        while cell_count > fan_out:
            parent_id = expr(f"(number + {fan_out - 1}) DIV {fan_out}")
            levels.insert(
                0,
                stage(
                    cells_df.select(
                        parent_id.alias("_parent"), struct("*").alias("_cell")
                    )
                ),
            )
            cells_df, cell_count = _build_parent_cells(levels[0]), ceil(
                cell_count / fan_out
            )
        top_cells_json = ",".join(
            cell_json
            for (cell_json,) in cells_df.select(to_json(struct("*"))).collect()
        )
        return cls(
            from_json(lit(f"[{top_cells_json}]"), ArrayType(cells_df.schema)),
            tuple(levels),
        )

    def shortlist(
        self, queries_df: DataFrame, key: Sequence[str], count: int = 1
    ) -> DataFrame:
        """Return each query's candidate sites, out to the `count` nearest with guaranteed capacity, including ties.

        A query is identified by its `key`, and has a `latitude`, a `longitude` and the required `amount`, which is
        null to accept any site. A candidate is a site that may have enough capacity. Returns the query's columns with
        each `site_id`, its distance in `km`, and the search radius `ring`, which is null if too few sites have
        capacity. A query without coordinates returns no rows.
        """
        cell, origin = col("_cell"), col("_origin")
        located_df = queries_df.withColumn("_origin", geo_point()).filter(
            origin.isNotNull()
        )
        # The rows are small but expensive to process, so AQE would coalesce them into too few partitions by size.
        repartitioned_df = located_df.repartition(
            get_shuffle_partitions(queries_df.sparkSession), *key
        )
        candidates_df = repartitioned_df.withColumn(
            "_point", unit_vector(origin)
        ).withColumn("_cell", explode(self.top))
        for level_df in self.levels:
            min_distance = distance_to_bounding_box(
                col("_point"), cell["low"], cell["high"]
            )
            anchor_distance = (
                distance_to_bounding_box(col("_point"), cell["anchor"], cell["anchor"])
                + RING_TOLERANCE
            )
            pruned_df = _within_ring(
                candidates_df, key, count, min_distance, anchor_distance
            ).withColumn("_parent", cell["number"])
            candidates_df = skew_safe_join(
                pruned_df.drop("_cell", "ring"), level_df, "_parent", "inner"
            )
        distances_df = candidates_df.withColumn(
            "km", great_circle_km(origin, cell["position"])
        )
        shortlist_df = _within_ring(distances_df, key, count, col("km"), col("km"))
        return shortlist_df.select(*queries_df.columns, "_cell.site_id", "km", "ring")

    def nearest(self, queries_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the `key`, `km` and `site_id` of each query's nearest site with capacity, if any; ties go to the lowest id."""
        nearest_site = F.min(struct("km", "site_id")).alias("best")
        return (
            self.shortlist(queries_df, key)
            .groupBy(*key)
            .agg(nearest_site)
            .select(*key, "best.*")
        )


def _build_parent_cells(level_df: DataFrame) -> DataFrame:
    """Aggregate a level's cells into their parent cells."""
    corners = [
        array(*[agg_func(col(corner)[axis]) for axis in range(3)]).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    max_capacities = [F.max(name).alias(name) for name in ("room", "sure_room")]
    grouped_cells = level_df.select("_parent", "_cell.*").groupBy("_parent")
    parents_df = grouped_cells.agg(
        *max_capacities, *corners, max_by("anchor", "sure_room").alias("anchor")
    )
    return parents_df.withColumnRenamed("_parent", "number")


def _within_ring(
    met: DataFrame, key: Sequence[str], count: int, nearest: Column, roomiest: Column
) -> DataFrame:
    """Filter the candidate cells in `met` to those that may have capacity and intersect the search radius.

    `nearest` is the minimum distance to a cell, and `roomiest` the distance to its highest-capacity site. The radius
    is the `count`-th smallest `roomiest` among the cells with guaranteed capacity.
    """

    def has_capacity(capacity_field: str) -> Column:
        return ~is_true(col("_cell")[capacity_field] < col("amount"))

    eligible_df = met.filter(has_capacity("room")).withColumn(
        "_sure", when(has_capacity("sure_room"), roomiest)
    )
    distance_window = Window.partitionBy(*key).orderBy(asc_nulls_last("_sure"))
    radius = nth_value("_sure", count).over(
        distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        eligible_df.withColumn("ring", radius)
        .filter(~is_true(nearest > col("ring")))
        .drop("_sure")
    )
