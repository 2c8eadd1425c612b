"""Readers of the raw exports, typing into canonical tables, and sinks."""

from sitescore.sources.ingest import (
    chi_incidents,
    chi_sites_with_points,
    rejected_chi_lines,
    sf_sites_with_points,
    split_chi_lines,
    typed_chi_incidents,
    typed_chi_racks,
    typed_sf_crimes,
    typed_sf_racks,
)
from sitescore.sources.raw import SCHEMAS, Exports, read_table

__all__ = [
    "SCHEMAS",
    "Exports",
    "chi_incidents",
    "chi_sites_with_points",
    "read_table",
    "rejected_chi_lines",
    "sf_sites_with_points",
    "split_chi_lines",
    "typed_chi_incidents",
    "typed_chi_racks",
    "typed_sf_crimes",
    "typed_sf_racks",
]
