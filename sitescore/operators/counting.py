"""Counting recent incidents of three kinds inside a box around each site.

The box reaches ``miles`` / 69 degrees of latitude and ``miles`` /
(69 * |cos(lat)|) degrees of longitude each way from the site, edges
included. Sites that share a key pool their counts, and an incident counts
once for every site box that holds it. Keys without any incident are left
out unless ``keep_empty`` asks for zero rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.functions.geo import box_half_widths
from sitescore.operators.spatial import DEFAULT_BROADCAST_LIMIT, grid_join
from sitescore.profiles import BOX_MILES, METRICS, CityProfile

# Grid cell in degrees for the 0.1-mile counting box: a box overlaps at most
# 3 x 3 cells, and a cell holds few racks, so each incident meets few boxes.
COUNT_CELL_DEG = 0.002


def recent_incidents(incidents: DataFrame, profile: CityProfile) -> DataFrame:
    """Incidents of the profile's three categories after its cutoff, with a point."""
    cond = F.col("category").isin(*profile.categories) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    if profile.after_date is not None:
        cond = cond & (F.col("incident_date") > F.lit(profile.after_date).cast("date"))
    if profile.after_year is not None:
        cond = cond & (F.col("year") > F.lit(profile.after_year))
    return incidents.where(cond)


def category_indicators(incidents: DataFrame, profile: CityProfile) -> DataFrame:
    """0/1 columns larceny, robbery, vehicle; any other category is all zeros."""
    return incidents.withColumns(
        {
            "larceny": (F.col("category") == profile.larceny).cast("int"),
            "robbery": (F.col("category") == profile.robbery).cast("int"),
            "vehicle": (F.col("category") == profile.vehicle).cast("int"),
        }
    )


def site_count_boxes(sites: DataFrame, key: list[str], miles: float = BOX_MILES) -> DataFrame:
    """Sites with a point, reduced to key, point (s_lat, s_lon), half widths
    (dlat, dlon) and box bounds. A box whose longitude reach is a half turn or
    more (a site at a pole) spans every longitude: its min_lon/max_lon are null."""
    located = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    dlat, dlon = box_half_widths("lat", miles)
    boxes = located.select(
        *key,
        F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"),
        dlat.cast("double").alias("dlat"),
        dlon.alias("dlon"),
    )
    wide = F.col("dlon") >= 180.0
    return boxes.withColumns(
        {
            "min_lat": F.col("s_lat") - F.col("dlat"),
            "max_lat": F.col("s_lat") + F.col("dlat"),
            "min_lon": F.when(~wide, F.col("s_lon") - F.col("dlon")),
            "max_lon": F.when(~wide, F.col("s_lon") + F.col("dlon")),
        }
    )


def _inside_box(edges: bool = False) -> Column:
    """The exact box test of an incident (p_lat, p_lon) against a site box.

    By default the incident's distance from the site is compared with the half
    widths; with ``edges`` its coordinates are compared with the computed
    edges. The two differ only within a rounding step of an edge.
    """
    if edges:
        return F.col("p_lat").between(F.col("s_lat") - F.col("dlat"), F.col("s_lat") + F.col("dlat")) & F.col("p_lon").between(
            F.col("s_lon") - F.col("dlon"), F.col("s_lon") + F.col("dlon")
        )
    return (F.abs(F.col("p_lat") - F.col("s_lat")) <= F.col("dlat")) & (
        F.abs(F.col("p_lon") - F.col("s_lon")) <= F.col("dlon")
    )


def count_near_sites(
    sites: DataFrame,
    incidents: DataFrame,
    profile: CityProfile,
    *,
    key: list[str] | None = None,
    by: list[str] | None = None,
    miles: float = BOX_MILES,
    keep_empty: bool = False,
    cell_deg: float = COUNT_CELL_DEG,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    pre_aggregate: bool = True,
) -> DataFrame:
    """Counts of larceny, robbery and vehicle incidents per site key.

    ``incidents`` must already be restricted to what should count (see
    ``recent_incidents``); ``by`` adds incident columns (such as ``year``)
    to the grouping. The result is ``key + by + [larceny, robbery, vehicle]``.

    When the boxes are too many to broadcast, incidents at one point are
    first collapsed into one weighted row (``pre_aggregate``); a streaming
    input turns this off, as an aggregate cannot feed a join there.
    """
    key = list(key or profile.key)
    by = list(by or [])
    boxes = site_count_boxes(sites, key, miles)
    points = category_indicators(incidents, profile).select(
        F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), *by, *METRICS
    )

    pairs, plan = grid_join(points, boxes, lat="p_lat", lon="p_lon", cell_deg=cell_deg, broadcast_limit=broadcast_limit)
    if not plan.broadcast and pre_aggregate:
        # Shuffled join: collapse incidents at one point first, so a crowded
        # point becomes one weighted row before anything moves.
        weighted = points.groupBy("p_lat", "p_lon", *by).agg(*[F.sum(m).alias(m) for m in METRICS])
        pairs, plan = grid_join(
            weighted, boxes, lat="p_lat", lon="p_lon", cell_deg=cell_deg, broadcast_limit=broadcast_limit
        )
    counts = (
        pairs.where(_inside_box(profile.computed_edges))
        .groupBy(*key, *by)
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in METRICS])
    )
    if keep_empty:
        keys = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*key).distinct()
        counts = keys.join(counts, key, "left").fillna(0, subset=list(METRICS))
    return counts.select(*key, *by, *METRICS)


def box_pairs(
    sites: DataFrame,
    incidents: DataFrame,
    *,
    site_cols: list[str],
    incident_cols: list[str],
    miles: float = BOX_MILES,
    cell_deg: float = COUNT_CELL_DEG,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Every (site row, incident row) pair with the incident in the site's box."""
    boxes = site_count_boxes(sites, site_cols, miles)
    points = incidents.select(F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), *incident_cols)
    pairs, _ = grid_join(
        points, boxes, lat="p_lat", lon="p_lon", cell_deg=cell_deg, broadcast_limit=broadcast_limit, many_pairs=True
    )
    return pairs.where(_inside_box()).select(*site_cols, *incident_cols)
