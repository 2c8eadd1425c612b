"""Geographic column expressions: points from text, boxes and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescore.profiles import BOX_MILES, EARTH_RADIUS_MILES, MILES_PER_DEGREE

# The last "(LAT, LON)" group of a text, latitude first. The greedy prefix
# skips earlier groups; (?s) lets it cross the newline of a two-line field.
POINT_IN_TEXT = r"(?s)^.*\(\s*([-+]?[0-9]*\.?[0-9]+)\s*,\s*([-+]?[0-9]*\.?[0-9]+)\s*\)"

# Degrees added around a search circle's bounding box to absorb rounding.
BOX_PAD_DEGREES = 1e-6


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_from_text(c: Column | str) -> tuple[Column, Column]:
    """(lat, lon) from the last "(LAT, LON)" group; both null without one."""
    c = _c(c)
    lat = F.regexp_extract(c, POINT_IN_TEXT, 1).try_cast("double")
    lon = F.regexp_extract(c, POINT_IN_TEXT, 2).try_cast("double")
    has = lat.isNotNull() & lon.isNotNull()
    return F.when(has, lat), F.when(has, lon)


def valid_point(lat: Column | str, lon: Column | str) -> Column:
    """Non-null, non-NaN coordinates: the rows a spatial join can place."""
    lat, lon = _c(lat), _c(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def box_half_widths(lat: Column | str, miles: float = BOX_MILES) -> tuple[Column, Column]:
    """Half height and half width in degrees of the counting box at ``lat``.

    miles / 69 of latitude and miles / (69 * |cos(lat)|) of longitude, with
    the quotient taken in double precision.
    """
    lat = _c(lat)
    dlat = F.lit(miles / MILES_PER_DEGREE)
    dlon = F.lit(miles) / F.abs(F.cos(F.radians(lat)) * F.lit(MILES_PER_DEGREE))
    return dlat, dlon


def search_box_columns(lat: Column | str, lon: Column | str, miles: float = BOX_MILES) -> dict[str, Column]:
    lat, lon = _c(lat), _c(lon)
    dlat, dlon = box_half_widths(lat, miles)
    return {
        "min_lat": lat - dlat,
        "max_lat": lat + dlat,
        "min_lon": lon - dlon,
        "max_lon": lon + dlon,
    }


def haversine_miles(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in miles on a sphere of radius 3956 miles."""
    lat1, lon1, lat2, lon2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    h = F.pow(F.sin(F.radians(lat1 - lat2) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(F.radians(lon1 - lon2) / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(EARTH_RADIUS_MILES * 2) * F.asin(F.sqrt(h))


def circle_box_columns(lat: Column | str, lon: Column | str, miles: float) -> dict[str, Column]:
    """Bounding box of every point within ``miles`` of (lat, lon).

    The latitude reach is the circle's angle; the longitude reach is
    asin(sin(angle) / cos(lat)). Near a pole the circle spans every
    longitude and ``wide`` is true.
    """
    lat, lon = _c(lat), _c(lon)
    angle = miles / EARTH_RADIUS_MILES
    reach_lat = math.degrees(angle)
    ratio = F.lit(math.sin(angle)) / F.cos(F.radians(lat))
    wide = (F.abs(lat) + F.lit(reach_lat) >= 90.0) | (ratio >= 1.0) | (ratio <= 0.0)
    reach_lon = F.degrees(F.asin(F.when(wide, F.lit(0.0)).otherwise(ratio)))
    return {
        "min_lat": lat - F.lit(reach_lat + BOX_PAD_DEGREES),
        "max_lat": lat + F.lit(reach_lat + BOX_PAD_DEGREES),
        "min_lon": F.when(~wide, lon - reach_lon - F.lit(BOX_PAD_DEGREES)),
        "max_lon": F.when(~wide, lon + reach_lon + F.lit(BOX_PAD_DEGREES)),
    }
