"""Exact nearest-neighbour search for low-dimensional points.

A cheap first pass finds a nearby candidate for each point. Its distance is the point's search
radius (`reach`), an upper bound on the distance to the nearest neighbour. The second pass searches
within that radius, on a grid whose cell width scales with it. Dense regions therefore use fine
grids and sparse regions coarse ones, so every point is compared with about as many candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    ceil,
    col,
    collect_set,
    conv,
    desc,
    explode,
    explode_outer,
    flatten,
    floor,
    inline,
    lag,
    last,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from fragmill.functions.geometry import distance
from fragmill.operators.groups import first_per_group, most_frequent, top_per_group
from fragmill.operators.joins import lookup, merge_join, union_by_name
from fragmill.operators.sequences import ROWS_PER_BLOCK, split_into_range_blocks
from fragmill.runtime import materialize

# In up to four dimensions, any two close points are close on one of five evenly shifted Z-order
# curves (Chan, 1998). These three settings affect how tight the search radii are, never the result.
N_CURVES = 5
CURVE_WINDOW_SIZE = 2
CURVE_BITS = 60

# Pads the search radius against rounding error, and gives a zero radius a positive cell width.
SEARCH_RADIUS_EPSILON = 1e-9


def find_nearest_neighbours(
    points: DataFrame,
    axes: Sequence[str],
    resolution: float,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Find each point's nearest neighbour with the same `group` and a different `owner`, if any.

    A point is identified by `owner` and `item`, and has finite coordinates in up to five `axes`.
    The result has `group`, `owner`, `item`, `other_owner`, `other_item` and `distance`; ties go to
    the smallest owner and item. `resolution` is roughly the smallest common distance between
    points, and only affects performance. An owner's points at the same position are deduplicated
    into a single search, which requires reading `points` twice.
    """
    point_key = [*axes, "owner", "group"]
    deduped = materialize(
        points.groupBy(*point_key).agg(F.min("item").alias("item")), "spots"
    )
    radii = _estimate_search_radii(deduped, axes, resolution, rows_per_block)
    main_owners = most_frequent(deduped, ["group"], "owner").toDF("group", "main_owner")
    query_points = materialize(
        lookup(deduped.join(radii, ["item", "owner"]), main_owners, ["group"]).select(
            *deduped.columns,
            "reach",
            F.pow(2, ceil(log2(2 * col("reach")))).alias("width"),
            (col("owner") == col("main_owner")).alias("is_main"),
        ),
        "seekers",
    )
    result_cols = ["other_owner", "other_item", "distance"]
    nearest = (
        merge_join(
            _explode_probe_cells(query_points, axes),
            _build_grid_index(query_points, axes),
            ["cell", "group"],
        )
        .withColumn("distance", _distance_to_other(axes))
        .where((col("distance") <= col("reach")) & (col("other_owner") != col("owner")))
        .transform(
            first_per_group, point_key, ["distance", "other_owner", "other_item"]
        )
        .select(*point_key, *result_cols)
    )
    return lookup(points, nearest, point_key).select(
        "group", "owner", "item", *result_cols
    )


def _distance_to_other(axes: Sequence[str]) -> Column:
    return distance([col(axis) for axis in axes], [col("other")[axis] for axis in axes])


def _estimate_search_radii(
    points: DataFrame, axes: Sequence[str], resolution: float, rows_per_block: int
) -> DataFrame:
    """Return the distance from each point to a nearby point with a different owner.

    On each curve, a point's candidates are those just outside its run of consecutive points with
    the same owner. In case one owner fills a whole block, the group's first and last points are
    also candidates; one of them has a different owner if the group has several.
    """
    point_struct = struct("owner", *axes)
    indexed = points.withColumn("curve", explode(lit(list(range(N_CURVES)))))
    indexed = indexed.withColumn("z_order", _z_order_index(axes, resolution))
    order_by = ["group", "curve", "z_order", *axes, "owner", "item"]
    df = split_into_range_blocks(indexed, order_by, rows_per_block).rows
    for side, direction in (("before", asc), ("after", desc)):
        window = Window.partitionBy("curve", "block", "group").orderBy(
            direction("position")
        )
        nearby = array(
            *(lag(point_struct, i + 1).over(window) for i in range(CURVE_WINDOW_SIZE))
        )
        df = df.withColumn(
            side, when(lag("owner").over(window) != col("owner"), nearby)
        )
        df = df.withColumn(side, last(side, ignorenulls=True).over(window))

    curve_candidates = df.withColumn(
        "others", flatten(array_compact(array("before", "after")))
    )
    fallbacks = points.groupBy("group").agg(
        array(F.min(point_struct), F.max(point_struct)).alias("others")
    )
    return (
        union_by_name(curve_candidates, lookup(points, fallbacks, ["group"]))
        .withColumn("other", explode_outer("others"))
        .where(col("other.owner") != col("owner"))
        .groupBy("item", "owner")
        .agg(
            (
                F.min(_distance_to_other(axes)) * (1 + SEARCH_RADIUS_EPSILON)
                + SEARCH_RADIUS_EPSILON
            ).alias("reach")
        )
    )


def _z_order_index(axes: Sequence[str], resolution: float) -> Column:
    """Compute a point's index on its `curve` by bit-interleaving its shifted grid coordinates."""
    n_cells = 1 << (CURVE_BITS // len(axes))
    shift = col("curve").cast("long") * (n_cells // N_CURVES)
    z_index = lit(0)
    for bit, axis in enumerate(axes):
        coord = (pmod(floor(col(axis) / resolution), lit(n_cells)) + shift) % n_cells
        # Parsing binary digits in base 2^n inserts n - 1 zero bits between adjacent digits.
        z_index += shiftleft(conv(F.bin(coord), 1 << len(axes), 10).cast("long"), bit)
    return z_index


def _explode_probe_cells(query_points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Explode each query point into the cells its search radius overlaps, at most two per axis."""
    cell_cols = [f"step_{axis}" for axis in axes]
    for axis, cell_col in zip(axes, cell_cols, strict=True):
        bounds = ((col(axis) + sign * col("reach")) / col("width") for sign in (-1, 1))
        query_points = query_points.withColumn(
            cell_col, explode_outer(sequence(*map(floor, bounds)))
        )
    return query_points.withColumn("cell", xxhash64("is_main", "width", *cell_cols))


def _build_grid_index(query_points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Index the candidate points by cell, once for each grid that their group uses.

    Cell widths are powers of two, so there are few grids. When several owners share a position,
    only the first two are needed. The owner with the most points gets separate grids that exclude
    its own points, which it would otherwise have to scan and discard.
    """
    candidates = top_per_group(
        query_points.drop("width"), [*axes, "group"], ["owner"], 2, "rank"
    )
    grid = struct(col("is_main").alias("for_main"), "width")
    grids = query_points.groupBy("group").agg(collect_set(grid).alias("grids"))
    cell_coords = (floor(col(axis) / col("width")) for axis in axes)
    return (
        lookup(candidates, grids, ["group"])
        .select("*", inline("grids"))
        .where(~(col("for_main") & col("is_main")))
        .select(
            xxhash64("for_main", "width", *cell_coords).alias("cell"),
            "group",
            col("owner").alias("other_owner"),
            col("item").alias("other_item"),
            struct(*axes).alias("other"),
        )
    )
