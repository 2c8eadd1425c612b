"""Typing and cleaning of the raw exports into the canonical tables.

sites:     address, name, capacity, lat, lon (SF) or site_id, address, ward,
           comm, comm_name, capacity, lat, lon (CHI)
incidents: incident_id, pd_id, category, description, incident_date, year,
           day_of_week, district, address, lat, lon (SF) or line_no,
           incident_id, block, category, description, location_description,
           year, lat, lon (CHI)

Text keeps its spacing and case; only non-ASCII characters are deleted,
once, here, so every later join compares cleaned text with cleaned text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.functions import csv_fields, parse_mdy, point_from_text, strip_non_ascii

CHI_LINE_WIDTH = 22
CHI_HEADER_FIRST_FIELD = "ID"


def typed_sf_racks(raw: DataFrame) -> DataFrame:
    """SF rack export to (address, name, capacity, lat, lon), one row per rack."""
    lat, lon = point_from_text("location")
    return raw.select(
        strip_non_ascii("address").alias("address"),
        strip_non_ascii("location_name").alias("name"),
        F.col("spaces").alias("capacity"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


def typed_sf_crimes(raw: DataFrame) -> DataFrame:
    """SF crime export to the incident table; y is latitude, x longitude."""
    date = parse_mdy("date")
    return raw.select(
        F.col("incident_num").try_cast("bigint").alias("incident_id"),
        F.col("pd_id"),
        strip_non_ascii("category").alias("category"),
        strip_non_ascii("descript").alias("description"),
        date.alias("incident_date"),
        F.year(date).alias("year"),
        F.col("day_of_week"),
        strip_non_ascii("pd_district").alias("district"),
        strip_non_ascii("address").alias("address"),
        F.col("y").alias("lat"),
        F.col("x").alias("lon"),
    )


def typed_chi_racks(raw: DataFrame) -> DataFrame:
    """CHI rack export keyed by rack id; flags and location text dropped."""
    return raw.select(
        F.col("rack_id").alias("site_id"),
        strip_non_ascii("address").alias("address"),
        "ward",
        "comm",
        "comm_name",
        F.col("tot_install").alias("capacity"),
        "lat",
        "lon",
    )


def split_chi_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (CSV fields of the ASCII-only line), ``n_fields`` and
    ``reason``: the first defect of the line, or null for a valid record."""
    fields = csv_fields(strip_non_ascii("line"))
    with_fields = lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))
    f = F.col("fields")
    reason = (
        F.when(F.get(f, 0) == CHI_HEADER_FIRST_FIELD, F.lit("header"))
        .when(F.col("n_fields") != CHI_LINE_WIDTH, F.lit("field_count"))
        .when((F.get(f, 19) == "") | (F.get(f, 20) == ""), F.lit("missing_coordinates"))
    )
    return with_fields.withColumn("reason", reason)


def typed_chi_incidents(split: DataFrame) -> DataFrame:
    """Typed incidents from the valid lines of ``split_chi_lines``."""
    f = F.col("fields")
    return split.where(F.col("reason").isNull()).select(
        "line_no",
        F.get(f, 0).try_cast("bigint").alias("incident_id"),
        F.get(f, 3).alias("block"),
        F.get(f, 5).alias("category"),
        F.get(f, 6).alias("description"),
        F.get(f, 7).alias("location_description"),
        F.get(f, 17).try_cast("int").alias("year"),
        F.get(f, 19).try_cast("double").alias("lat"),
        F.get(f, 20).try_cast("double").alias("lon"),
    )


def rejected_chi_lines(split: DataFrame) -> DataFrame:
    """The quarantine: invalid lines with their first defect and raw text."""
    return split.where(F.col("reason").isNotNull()).select(
        "line_no", "reason", F.col("n_fields").alias("fields"), "line"
    )


def chi_incidents(lines: DataFrame) -> DataFrame:
    return typed_chi_incidents(split_chi_lines(lines))


def sf_sites_with_points(raw_racks: DataFrame) -> DataFrame:
    """Typed SF racks that have a point; repeated rows and keys stay."""
    return typed_sf_racks(raw_racks).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def chi_sites_with_points(raw_racks: DataFrame) -> DataFrame:
    return typed_chi_racks(raw_racks).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
