"""Exact nearest-neighbour join on the sphere, with no distance limit.

Sites are indexed in a hierarchical 3D grid around the unit sphere. For each point, a
branch-and-bound search descends from the eight octants, pruning cells that cannot contain a site
closer than the best found so far. The search stops at the first level where no cell exceeds the
site limit, so each point is compared with only a few cells' sites regardless of site density.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.functions.geo import (
    great_circle_miles,
    valid_latitude,
    valid_longitude,
    unit_vector,
)
from delaylab.sources.scratch import materialize

SITES_PER_CELL = 256

_AXES = ("x", "y", "z")
_AXIS_BITS = 21
# Level 0 halves each axis and every further level quarters it, down to cells of six metres.
_LEVELS = range(11)
_DISTANCE_TOLERANCE = 1e-12


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    point_id_col: str,
    site_id_col: str,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return each point's nearest site and its distance in ``miles``, breaking ties by lowest ID.

    Both inputs must have ``lat`` and ``lon`` columns. Rows without valid coordinates are ignored.
    """
    locations = (
        _filter_valid_coordinates(sites, site_id_col)
        .groupBy("lat", "lon")
        .agg(F.min("id").alias("site"))
    )
    locations = locations.select("site", _position_struct().alias("spot"))
    locations = materialize(locations.withColumn("address", _finest_cell_id()))
    octants = [
        _pack_cell_id(*corner)
        for corner in product((0, 1 << (_AXIS_BITS - 1)), repeat=3)
    ]
    frontier = _filter_valid_coordinates(points, point_id_col).select(
        "id",
        _position_struct().alias("point"),
        F.lit(float("inf")).alias("reach"),
        F.explode(F.lit(octants)).alias("cell"),
    )
    depth = _choose_grid_level(locations, sites_per_cell)
    for level in range(1, depth + 1):
        frontier = _expand_frontier(frontier, locations, level)

    point, location = F.col("point"), F.col("spot")
    miles = great_circle_miles(
        point["lat"], point["lon"], location["lat"], location["lon"]
    )
    return (
        frontier.join(locations.withColumn("cell", _cell(depth)), "cell")
        .filter(_chord_distance(point, location) <= F.col("reach"))
        .groupBy("id")
        .agg(F.min(F.struct(miles.alias("miles"), "site")).alias("closest"))
        .select("id", "closest.site", "closest.miles")
        .toDF(point_id_col, site_id_col, "miles")
    )


def _expand_frontier(
    frontier: DataFrame, locations: DataFrame, level: int
) -> DataFrame:
    """Expand each point's cells into child cells, pruning those outside its search radius."""
    point, location = F.col("point"), F.col("spot")
    children = locations.groupBy(
        _cell(level - 1).alias("cell"), _cell(level).alias("child")
    ).agg(
        F.struct(*(F.min(location[axis]).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(location[axis]).alias(axis) for axis in _AXES)).alias("high"),
        F.min(location).alias("spot"),
    )
    bbox_distances = [
        F.greatest(
            F.col("low")[axis] - point[axis],
            point[axis] - F.col("high")[axis],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    best_distance = F.min(_chord_distance(point, location)).over(
        Window.partitionBy("id")
    )
    return (
        frontier.join(children, "cell")
        .withColumn("reach", F.least("reach", best_distance + _DISTANCE_TOLERANCE))
        .filter(_euclidean_norm(bbox_distances) <= F.col("reach"))
        .select("id", "point", "reach", F.col("child").alias("cell"))
    )


def _choose_grid_level(locations: DataFrame, sites_per_cell: int) -> int:
    """Return the coarsest level where no cell exceeds ``sites_per_cell``, or else the finest."""
    cells = F.posexplode(F.array(*(_cell(level) for level in _LEVELS[:-1])))
    cell_counts = (
        locations.select(cells.alias("level", "cell")).groupBy("level", "cell").count()
    )
    (overfull_level,) = (
        cell_counts.filter(F.col("count") > sites_per_cell).agg(F.max("level")).first()
    )
    return 0 if overfull_level is None else overfull_level + 1


def _filter_valid_coordinates(df: DataFrame, id_col: str) -> DataFrame:
    lat = valid_latitude(F.col("lat"))
    lon = valid_longitude(F.col("lon"))
    valid_df = df.filter(lat.isNotNull() & lon.isNotNull())
    return valid_df.select(F.col(id_col).alias("id"), "lat", "lon")


def _position_struct() -> Column:
    vector = unit_vector(F.col("lat"), F.col("lon"))
    return F.struct(
        "lat", "lon", *(value.alias(axis) for axis, value in vector.items())
    )


def _finest_cell_id() -> Column:
    """Return a location's finest-level cell ID: its three grid indices packed into one integer."""
    grid_size = 1 << _AXIS_BITS
    x, y, z = (
        F.least(
            F.floor((F.col("spot")[axis] + 1) / 2 * grid_size), F.lit(grid_size - 1)
        )
        for axis in _AXES
    )
    return (x * grid_size + y) * grid_size + z


def _cell(level: int) -> Column:
    prefix_bits = 1 + 2 * level
    axis_mask = ((1 << prefix_bits) - 1) << (_AXIS_BITS - prefix_bits)
    return F.col("address").bitwiseAND(_pack_cell_id(axis_mask, axis_mask, axis_mask))


def _pack_cell_id(x: int, y: int, z: int) -> int:
    return (x << _AXIS_BITS | y) << _AXIS_BITS | z


def _chord_distance(a: Column, b: Column) -> Column:
    return _euclidean_norm([a[axis] - b[axis] for axis in _AXES])


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
