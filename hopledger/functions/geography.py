"""Geospatial distance and indexing expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    bit_get,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
Z_ORDER_BITS = 28


def geo_point() -> Column:
    """Build the `[latitude, longitude, cos(latitude)]` array for `great_circle_km`; null if a coordinate is null."""
    lat = col("latitude").cast("double")
    lon = col("longitude").cast("double")
    return when(lat.isNotNull() & lon.isNotNull(), array(lat, lon, cos(radians(lat))))


def great_circle_km(origin: Column, dest: Column) -> Column:
    """Return the haversine distance in km between two `geo_point` values, or null if either is null."""
    lat_term, lon_term = (
        sin(radians(dest[axis] - origin[axis]) / 2) ** 2 for axis in (0, 1)
    )
    haversine = least(lat_term + dest[2] * origin[2] * lon_term, lit(1.0))
    return when(
        origin.isNotNull() & dest.isNotNull(),
        2 * EARTH_RADIUS_KM * asin(sqrt(haversine)),
    )


def unit_vector(point: Column) -> Column:
    """Convert a `geo_point` to a 3D unit vector, whose Euclidean distances are monotonic in great-circle distance."""
    lon_rad = radians(point[1])
    return array(
        point[2] * cos(lon_rad), point[2] * sin(lon_rad), sin(radians(point[0]))
    )


def distance_to_bounding_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the minimum Euclidean distance from a point to an axis-aligned bounding box."""
    deltas = [
        greatest(box_min[axis] - point[axis], point[axis] - box_max[axis], lit(0.0))
        for axis in range(3)
    ]
    return sqrt(sum(delta * delta for delta in deltas))


def z_order_index() -> Column:
    """Return the Z-order (Morton) index of `latitude` and `longitude`, which mostly preserves spatial locality."""
    cells = [
        floor((col(axis) + 180) / 360 * 2**Z_ORDER_BITS).cast("long")
        for axis in ("latitude", "longitude")
    ]

    def interleave(acc: Column, bit: Column) -> Column:
        return 4 * acc + 2 * bit_get(cells[0], bit) + bit_get(cells[1], bit)

    return aggregate(
        sequence(lit(Z_ORDER_BITS), lit(0)), lit(0).cast("long"), interleave
    ).alias("curve")
