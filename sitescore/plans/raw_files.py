"""Jobs on raw CSV text: sites straight from the cities' files, and reports over CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.functions import csv_fields, point_from_text, strip_non_ascii
from sitescore.session import run_path
from sitescore.sources import Exports
from sitescore.sources.csv_exports import external_csv_table, whole_records, write_escaped_csv
from sitescore.sources.raw import SF_RACK_COUNTS_SCHEMA, SF_RACKS_SCHEMA
from sitescore.sources.sinks import replace_table

# Spark SQL over the two named CSV tables.
EXPOSURE_BY_PLACEMENT = r"""
WITH exposure AS (
  SELECT address, location, avg(larceny) AS larceny, avg(robbery) AS robbery, avg(vehicle) AS vehicle
  FROM sf_rack_counts_text
  GROUP BY address, location
), racks AS (
  SELECT coalesce(placement, '') AS placement,
         regexp_replace(address, r'[^\x00-\x7F]', '') AS address,
         regexp_replace(location_name, r'[^\x00-\x7F]', '') AS location
  FROM sf_racks_text
)
SELECT placement, count(*) AS racks, count(exposure.address) AS counted,
       avg(larceny) AS larceny, avg(robbery) AS robbery, avg(vehicle) AS vehicle
FROM racks LEFT JOIN exposure ON racks.address = exposure.address AND racks.location = exposure.location
GROUP BY placement
"""


def rack_sites_from_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed site table for both cities from the lines of their raw rack
    files: headers dropped, records split across lines rejoined."""
    exports = Exports(spark, data_dir)
    fields = F.col("fields")

    def records(table: str) -> DataFrame:
        return whole_records(exports.read(table)).select(csv_fields("record").alias("fields"))

    lat, lon = point_from_text(F.get(fields, 8))
    sf = records("sf_racks_csv").select(
        F.lit("sf").alias("city"),
        F.lit(None).cast("bigint").alias("site_id"),
        strip_non_ascii(F.get(fields, 0)).alias("address"),
        strip_non_ascii(F.get(fields, 1)).alias("name"),
        F.get(fields, 4).try_cast("int").alias("capacity"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
    chi = records("chi_racks_csv").select(
        F.lit("chi").alias("city"),
        F.get(fields, 0).try_cast("bigint").alias("site_id"),
        strip_non_ascii(F.get(fields, 1)).alias("address"),
        F.lit(None).cast("string").alias("name"),
        F.get(fields, 5).try_cast("int").alias("capacity"),
        F.get(fields, 6).try_cast("double").alias("lat"),
        F.get(fields, 7).try_cast("double").alias("lon"),
    )
    return replace_table(sf.unionByName(chi), "rack_sites")


def sf_crime_exposure_by_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nearby crime counts of SF racks by placement, such as garage or
    sidewalk: both tables are kept as CSV text, named, and reported on in SQL."""
    exports = Exports(spark, data_dir)
    for table, schema in (("sf_racks", SF_RACKS_SCHEMA), ("sf_rack_counts", SF_RACK_COUNTS_SCHEMA)):
        path = run_path(spark, f"{table}_text")
        write_escaped_csv(exports.read(table), path)
        external_csv_table(spark, f"{table}_text", path, schema)
    return spark.sql(EXPOSURE_BY_PLACEMENT)
