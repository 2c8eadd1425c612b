"""Small export tables built by a test, written in the raw layout."""

from __future__ import annotations

import os
import uuid

from sitescore.sources.raw import SCHEMAS

EMPTY_ROWS: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}


def write_exports(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write every export table (missing ones empty) to a fresh folder."""
    folder = os.path.join(root, f"exports-{uuid.uuid4().hex[:8]}")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def sf_rack(address, name, spaces, lat, lon, location=None):
    """One SF rack row; the location text carries the point as exported."""
    if location is None and lat is not None:
        location = f"{address}\n({lat}, {lon})"
    return (address, name, "STREET", 1, spaces, "SIDEWALK", "1", "2010", location)


def sf_crime(pd_id, category, descript, date, lat, lon, district="MISSION", time="12:00", day="Monday"):
    return (
        str(pd_id // 100), category, descript, day, date, time, district, "NONE", "0 Block of X ST",
        lon, lat, None if lat is None else f"({lat}, {lon})", pd_id,
    )
