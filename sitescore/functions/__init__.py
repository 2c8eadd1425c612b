"""Column expressions shared by the operators (all built-in Spark functions)."""

from sitescore.functions.dates import hour_of_day, parse_mdy
from sitescore.functions.formatting import two_decimals, two_decimals_half_up
from sitescore.functions.geo import (
    circle_box_columns,
    haversine_miles,
    point_from_text,
    search_box_columns,
    valid_point,
)
from sitescore.functions.text import csv_fields, has_non_ascii, strip_non_ascii

__all__ = [
    "circle_box_columns",
    "csv_fields",
    "has_non_ascii",
    "haversine_miles",
    "hour_of_day",
    "parse_mdy",
    "point_from_text",
    "search_box_columns",
    "strip_non_ascii",
    "two_decimals",
    "two_decimals_half_up",
    "valid_point",
]
