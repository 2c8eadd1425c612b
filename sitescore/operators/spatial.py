"""Spatial joins as grid-cell equi-joins.

A range join of points with boxes has no equi-join key, and Spark would
plan it as a nested loop over all pairs. Here every point gets the one
grid cell holding it, every box is exploded to the cells it overlaps, and
the two sides join on the cell; callers then apply their exact predicate.
A point lies in exactly one cell, so no pair is produced twice.

Strategy: the box side (racks) is small and bounded, so it is broadcast
after its exploded row count is checked against ``broadcast_limit``; the
points shuffle only where a caller expects ``many_pairs``. Beyond the limit the
join shuffles on the cell. The points of each cell are counted first, and a cell
with more than one task's share is split into as many parts as it holds shares.

Longitudes meet at 180 degrees: cells are numbered once around the globe, so a
box that reaches across that line finds the points on the other side.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.functions import circle_box_columns, haversine_miles, valid_point
from sitescore.operators.skew import PART, crowded_keys, crowded_pairs, dealt, repeated, spread

CELL_LAT = "_cell_lat"
CELL_LON = "_cell_lon"
# Cell id for boxes that span every longitude (circles reaching a pole).
WIDE_CELL = -(2**62)
# Slack in degrees added to a box before it is turned into cells, so that a
# point on a computed edge always falls in one of the box's cells.
CELL_PAD = 1e-9
DEFAULT_BROADCAST_LIMIT = 500_000
#: Parts of every cell when the points are a stream, whose cells can't be counted first.
STREAM_PARTS = 8


@dataclass(frozen=True)
class JoinPlan:
    """How a grid join ran: box-cell rows, whether any box was wide, and
    whether the box side was broadcast."""

    box_cells: int
    wide_boxes: int
    broadcast: bool


def _around(lon: Column) -> Column:
    """``lon`` as a longitude from -180 to 180."""
    return F.when((lon >= -180.0) & (lon < 180.0), lon).otherwise(F.pmod(lon + 180.0, F.lit(360.0)) - 180.0)


def _lon_cell(lon: str, cell_deg: float) -> Column:
    return F.floor(_around(F.col(lon)) / F.lit(cell_deg))


def _box_cells(boxes: DataFrame, cell_deg: float) -> DataFrame:
    g = F.lit(cell_deg)
    pad = F.lit(CELL_PAD)
    lat_cells = F.sequence(F.floor((F.col("min_lat") - pad) / g), F.floor((F.col("max_lat") + pad) / g))
    west = F.col("min_lon") - pad
    shift = _around(west) - west
    west, east = west + shift, F.col("max_lon") + pad + shift

    def cells(start: Column, end: Column) -> Column:
        return F.sequence(F.floor(start / g), F.floor(end / g))

    # what lies beyond 180 degrees comes again from -180 on
    lon_cells = F.when(east < 180.0, cells(west, east)).otherwise(
        F.array_union(cells(west, F.lit(180.0)), cells(F.lit(-180.0), F.least(east - 360.0, west)))
    )
    lon_cells = F.when(F.col("min_lon").isNull(), F.array(F.lit(WIDE_CELL))).otherwise(lon_cells)
    return boxes.withColumn(CELL_LAT, F.explode(lat_cells)).withColumn(CELL_LON, F.explode(lon_cells))


def grid_join(
    points: DataFrame,
    boxes: DataFrame,
    *,
    lat: str,
    lon: str,
    cell_deg: float,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    gather: Callable[[DataFrame], DataFrame] | None = None,
    many_pairs: bool = False,
) -> tuple[DataFrame, JoinPlan]:
    """Candidate pairs of points and the boxes whose cells hold them.

    ``boxes`` carries ``min_lat``, ``max_lat``, ``min_lon``, ``max_lon``
    (null longitudes mean the box spans every longitude); ``points`` carries
    ``lat`` and ``lon`` columns. Column names of the two sides must not
    clash. Points with null or NaN coordinates match nothing. The result
    holds every true pair plus near misses; apply the exact predicate.

    ``gather`` may bring the boxes of each cell (``CELL_LAT``, ``CELL_LON``)
    into fewer rows, which the points then join instead.

    With ``many_pairs`` the points are dealt evenly over the tasks before they
    join a broadcast box side, and in a shuffled join cells are split by their
    pairs, not their points. It pays where pairs outnumber the points by far.
    """
    box_cells = _box_cells(boxes.where(F.col("min_lat").isNotNull() & F.col("max_lat").isNotNull()), cell_deg)
    stats = box_cells.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(CELL_LON) == F.lit(WIDE_CELL)).alias("wide")
    ).first()
    n_cells, n_wide = int(stats["n"]), int(stats["wide"] or 0)
    if gather:
        box_cells = gather(box_cells)

    g = F.lit(cell_deg)
    pts = points.where(valid_point(lat, lon))
    if many_pairs and n_cells <= broadcast_limit:
        pts = spread(pts)
    pts = pts.withColumn(CELL_LAT, F.floor(F.col(lat) / g))
    own_cell = _lon_cell(lon, cell_deg)
    if n_wide:
        pts = pts.withColumn(CELL_LON, F.explode(F.array(own_cell, F.lit(WIDE_CELL))))
    else:
        pts = pts.withColumn(CELL_LON, own_cell)

    if n_cells <= broadcast_limit:
        joined = pts.join(F.broadcast(box_cells), [CELL_LAT, CELL_LON], "inner")
        return joined.drop(CELL_LAT, CELL_LON), JoinPlan(n_cells, n_wide, True)

    cell = [CELL_LAT, CELL_LON]
    if points.isStreaming:
        pts = pts.withColumn(PART, F.pmod(F.xxhash64(*pts.columns), F.lit(STREAM_PARTS)))
        box_cells = box_cells.withColumn(PART, F.explode(F.sequence(F.lit(0), F.lit(STREAM_PARTS - 1)).cast("array<bigint>")))
    else:
        crowded = crowded_pairs(pts, box_cells, cell) if many_pairs else crowded_keys(pts, cell)
        pts, box_cells = dealt(pts, crowded, cell), repeated(box_cells, crowded, cell)
    return pts.join(box_cells, [*cell, PART], "inner").drop(*cell, PART), JoinPlan(n_cells, n_wide, False)


def circle_boxes(sites: DataFrame, lat: str, lon: str, miles: float) -> DataFrame:
    """Sites with the bounding box of the circle of ``miles`` around them."""
    return sites.where(valid_point(lat, lon)).withColumns(circle_box_columns(lat, lon, miles))


def cell_size_for_miles(miles: float) -> float:
    """A grid cell about as wide as a search radius (in degrees of latitude)."""
    return max(miles / 69.0, 1e-4)


def within_miles(
    points: DataFrame,
    sites: DataFrame,
    *,
    point_lat: str,
    point_lon: str,
    site_lat: str,
    site_lon: str,
    miles: float,
    distance: str = "distance",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Every (point, site) pair with haversine distance <= ``miles``.

    The sites are the boxed (and broadcast) side: they are few and bounded,
    while the points (requests, incidents) are the growing side.
    """
    boxes = circle_boxes(sites, site_lat, site_lon, miles)
    pairs, _ = grid_join(
        points,
        boxes,
        lat=point_lat,
        lon=point_lon,
        cell_deg=cell_size_for_miles(miles),
        broadcast_limit=broadcast_limit,
    )
    d = haversine_miles(point_lat, point_lon, site_lat, site_lon)
    return (
        pairs.withColumn(distance, d)
        .where(F.col(distance) <= F.lit(miles))
        .drop("min_lat", "max_lat", "min_lon", "max_lon")
    )


def streams_within_miles(
    points: DataFrame,
    sites: DataFrame,
    *,
    point_lat: str,
    point_lon: str,
    site_lat: str,
    site_lon: str,
    miles: float,
    same: list[str],
) -> DataFrame:
    """``within_miles`` for two streams, whose rows must also agree in the ``same`` columns.

    Streams can't be measured first, so both sides are always spread by cell and
    ``same``; columns that vary, such as a date, keep single cells from crowding.
    """
    cell_deg = cell_size_for_miles(miles)
    own_cell, wide = _lon_cell(point_lon, cell_deg), F.lit(WIDE_CELL)
    # only points beside a pole can lie in a box that holds every longitude
    lon_cells = F.when(F.abs(point_lat) + 2 * cell_deg >= 90.0, F.array(own_cell, wide)).otherwise(F.array(own_cell))
    cells = points.where(valid_point(point_lat, point_lon)).withColumn(CELL_LAT, F.floor(F.col(point_lat) / F.lit(cell_deg)))
    pairs = cells.withColumn(CELL_LON, F.explode(lon_cells)).join(
        _box_cells(circle_boxes(sites, site_lat, site_lon, miles), cell_deg), [*same, CELL_LAT, CELL_LON]
    )
    pairs = pairs.withColumn("distance", haversine_miles(point_lat, point_lon, site_lat, site_lon))
    return pairs.where(F.col("distance") <= F.lit(miles)).drop(CELL_LAT, CELL_LON, "min_lat", "max_lat", "min_lon", "max_lon")


def without_site_within(
    points: DataFrame,
    sites: DataFrame,
    *,
    point_lat: str,
    point_lon: str,
    site_lat: str,
    site_lon: str,
    miles: float,
    same: str,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Points with no site of the same ``same`` value within ``miles``.

    The distance is part of an anti-join's condition, so a point is dropped
    at its first such site and no pairs are made. Points without valid
    coordinates are kept.
    """
    cell_deg = cell_size_for_miles(miles)
    spots = sites.select(F.col(same).alias("_same"), F.col(site_lat).alias("_lat"), F.col(site_lon).alias("_lon"))
    cells = _box_cells(circle_boxes(spots.distinct(), "_lat", "_lon", miles), cell_deg)
    wide = F.col(CELL_LON) == F.lit(WIDE_CELL)
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.count_if(wide).alias("wide")).first()
    if stats["n"] <= broadcast_limit:
        cells = F.broadcast(cells)

    near = (
        (F.col(same) == F.col("_same"))
        & (F.floor(F.col(point_lat) / F.lit(cell_deg)) == F.col(CELL_LAT))
        & (haversine_miles(point_lat, point_lon, "_lat", "_lon") <= F.lit(miles))
    )
    out = points.join(cells, near & (_lon_cell(point_lon, cell_deg) == F.col(CELL_LON)), "left_anti")
    if stats["wide"]:
        # boxes around a pole hold every longitude
        out = out.join(cells, near & wide, "left_anti")
    return out


def round_distance(c: Column | str, digits: int = 6) -> Column:
    """Distances are published to the micro-mile (about 1.6 mm)."""
    return F.round(F.col(c) if isinstance(c, str) else c, digits)
