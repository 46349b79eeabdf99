"""Group near-duplicate embeddings with an exact cosine similarity join based on the pigeonhole principle.

Two matching vectors are close in at least one low-dimensional block of their rotation (see `subspaces`). Each block is
range-joined on a grid whose axis count grows with the number of vectors per label, and every candidate is verified on
the full vectors. Identical vectors collapse into one weighted point. Skewed cells are split into tiles that are compared
in separate tasks. Tasks return a match count and one edge per point, so the pair list is never shuffled or materialized.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    floor,
    forall,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hopledger.llm.columns import temp_column_name
from hopledger.llm.subspaces import (
    CELL_WIDTH_RADII,
    GridCell,
    SubspaceConfig,
    union_components,
)
from hopledger.operators.components import connected_components
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.session import register_pickle_by_value, get_shuffle_partitions
from hopledger.sources.scratch import stage, stage_result
from hopledger.sources.sizes import is_small

register_pickle_by_value(__name__)

CELL_KEY_COLUMNS = ["space", "block", "corner"]


def group_similar_vectors(
    vectors: DataFrame, config: SubspaceConfig = SubspaceConfig()
) -> DataFrame:
    """Group rows of `vec_id`, `embedding` and `label` that share a label and meet the cosine similarity threshold.

    Returns each row's `vec_id`, `n_links` (its number of matches), `component_id` (the minimum id in its connected
    component) and `kept` (whether that id is its own). Cosines use double precision, and there are no false negatives.

    A row has no matches if its id or label is null, or if its vector is null, empty, zero or has a null or non-finite
    element. Rows with a null id are kept and get a null component. Vectors of different lengths never match. Duplicate
    rows count as separate vectors that match each other. Other columns are ignored. Empty input returns an empty result.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid_vector = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    is_eligible = isnotnull("vec_id") & isnotnull("label") & is_valid_vector
    digest = struct(
        *[
            xxhash64(lit(seed), "label", "embedding").alias(f"half_{seed}")
            for seed in range(2)
        ]
    )
    input_df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    hashed = input_df.withColumn("digest", when(is_eligible, digest))

    def build() -> DataFrame:
        points = stage(
            _build_distinct_points(hashed.filter(isnotnull("digest")), config)
        )
        edges = _find_links(points, config)
        components = connected_components(
            edges.select(col("point").alias("a"), col("anchor").alias("b"))
        )
        degrees = edges.groupBy("point").agg(F.sum("links").alias("links"))
        point_stats = points.select("point", "digest", "first_id", "copies").join(
            degrees, "point", "left"
        )
        point_stats = stage(
            point_stats.filter("copies > 1 OR links > 0").join(
                components, col("point") == col("node"), "left"
            )
        )
        min_ids = point_stats.groupBy("component").agg(
            F.min("first_id").alias("smallest_id")
        )

        members = skew_safe_join(
            hashed.select("vec_id", "digest"),
            skew_safe_join(point_stats, min_ids, "component"),
            "digest",
        )
        component_id = coalesce("smallest_id", "first_id", "vec_id")
        return members.select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    return stage_result(vectors.sparkSession, build)


def drop_similar_vectors(
    vectors: DataFrame, config: SubspaceConfig = SubspaceConfig()
) -> DataFrame:
    """Return the rows that `group_similar_vectors` marks as kept, with all their columns."""
    temp_col = temp_column_name()
    duplicate_ids = (
        group_similar_vectors(vectors, config)
        .filter("NOT kept")
        .select(col("vec_id").alias(temp_col))
    )
    return vectors.join(duplicate_ids, col("vec_id") == col(temp_col), "left_anti")


def _build_distinct_points(df: DataFrame, config: SubspaceConfig) -> DataFrame:
    """Deduplicate vectors within each `space` (label and length), and add a `point` id and quantized `codes`."""
    space = struct("label", size("embedding").alias("dimensions"))
    distinct_vectors = df.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        any_value(space).alias("space"),
        any_value("embedding").alias("embedding"),
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(config.rotation)
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths).tolist():
                sub_batch = batch.filter(lengths == length)
                codes = config.codes(
                    _to_matrix(sub_batch["embedding"]), get_rotation(length)
                )
                codes_array = pa.FixedSizeListArray.from_arrays(
                    codes.ravel(), codes.shape[1]
                ).cast(pa.list_(pa.int16()))
                radius = pa.array(np.full(len(sub_batch), config.radius(length)))
                yield sub_batch.append_column("codes", codes_array).append_column(
                    "radius", radius
                )

    encoded = distinct_vectors.mapInArrow(
        encode_batches,
        f"{distinct_vectors.schema.toNullable().toDDL()}, codes array<short>, radius long",
    )
    return encoded.withColumn("point", monotonically_increasing_id())


def _find_links(points: DataFrame, config: SubspaceConfig) -> DataFrame:
    """Return rows of `point`, a partial `links` count and a connected `anchor`. Large inputs run one block at a time."""
    # Each grid axis roughly halves the number of points per cell.
    required_axes = ceil(log2(count("*") / config.tile_vectors)).cast("int")
    num_axes = least(greatest(required_axes, lit(0)), lit(config.block_axes))
    spaces = stage(points.groupBy("space").agg(num_axes.alias("axes")))
    blocks = list(
        range(config.blocks(spaces.agg(F.max("space.dimensions")).first()[0] or 1))
    )

    def join_blocks(block_ids: list[int]) -> DataFrame:
        block_points = skew_safe_join(points, spaces, "space", "inner").withColumn(
            "block", explode(lit(block_ids))
        )
        block_points = block_points.filter(
            col("block") * config.block_axes < size("codes")
        )
        cell_points = block_points.withColumn(
            "corner", explode_outer(_candidate_cells(config.block_axes))
        )
        return stage(
            _join_tile_pairs(
                _assign_tile_pairs(cell_points, config.tile_vectors), config
            )
        )

    return union_by_name(
        map(
            join_blocks, [blocks] if is_small(points) else [[block] for block in blocks]
        )
    )


def _candidate_cells(block_axes: int) -> Column:
    """Return the block's grid cells within half the radius of a point, which cover its midpoint with any match."""
    radius = col("radius")
    cell_width = CELL_WIDTH_RADII * radius

    def add_axis(cells: Column, code: Column) -> Column:
        cell_index = floor(code / cell_width)
        offset = pmod(code, cell_width)
        neighbour_index = when(2 * offset < cell_width, cell_index - 1).otherwise(
            cell_index + 1
        )
        gap = least(offset, cell_width - offset)

        def extend_cells(index: Column, distance: Column) -> Column:
            def extend_cell(cell: Column) -> Column:
                squared_distance = cell["squared"] + distance * distance
                return struct(
                    array_append(cell["corner"], index).alias("corner"),
                    squared_distance.alias("squared"),
                )

            return transform(cells, extend_cell)

        neighbour_cells = F.filter(
            extend_cells(neighbour_index, gap),
            lambda cell: 4 * cell["squared"] <= radius * radius,
        )
        return concat(extend_cells(cell_index, lit(0)), neighbour_cells)

    initial_cells = from_json(
        lit('[{"corner": [], "squared": 0}]'),
        "array<struct<corner:array<long>,squared:long>>",
    )
    return aggregate(
        F.slice("codes", col("block") * block_axes + 1, "axes"), initial_cells, add_axis
    )["corner"]


def _assign_tile_pairs(cell_points: DataFrame, tile_vectors: int) -> DataFrame:
    """Hash each point to a `tile` of its cell and replicate it to every (`low`, `high`) pair that includes that tile."""
    tile_counts = cell_points.groupBy(*CELL_KEY_COLUMNS).agg(
        ceil(count("*") / tile_vectors).alias("tiles")
    )
    num_tiles = coalesce("tiles", lit(1))
    tiled = skew_safe_join(
        cell_points, stage(tile_counts.filter("tiles > 1")), CELL_KEY_COLUMNS
    ).withColumn("tile", pmod(xxhash64("point"), num_tiles))
    replicated = tiled.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
    pair_cols = least("tile", "other").alias("low"), greatest("tile", "other").alias(
        "high"
    )
    return replicated.select(
        *CELL_KEY_COLUMNS, *pair_cols, "tile", "point", "copies", "embedding", "codes"
    )


def _join_tile_pairs(tile_pairs: DataFrame, config: SubspaceConfig) -> DataFrame:
    def compare_tiles(table: pa.Table) -> pa.Table:
        block, corner, low, high = (
            table[name][0].as_py() for name in ("block", "corner", "low", "high")
        )
        tiles, points, copies = (
            table[name].to_numpy() for name in ("tile", "point", "copies")
        )
        vectors, codes = (
            _to_matrix(table[name].combine_chunks()) for name in ("embedding", "codes")
        )
        left = np.flatnonzero(tiles == low)
        right = left if low == high else np.flatnonzero(tiles == high)
        link_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for a, b in GridCell(config, block, corner, vectors, codes).links(left, right):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            union_components(roots, a, b)
        return pa.table(
            {"point": points, "links": link_counts, "anchor": points[roots]}
        ).filter(link_counts > 0)

    # Comparisons cost far more than I/O, so fix the partition count to stop AQE from coalescing partitions by size.
    repartitioned = tile_pairs.repartition(
        get_shuffle_partitions(tile_pairs.sparkSession),
        *CELL_KEY_COLUMNS,
        "low",
        "high",
    )
    return repartitioned.groupBy(*CELL_KEY_COLUMNS, "low", "high").applyInArrow(
        compare_tiles, "point long, links long, anchor long"
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
