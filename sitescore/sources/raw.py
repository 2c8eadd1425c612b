"""Fixed schemas and readers for the raw exports.

Nothing is inferred: every reader names its columns and types, so a
changed export fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SF_RACKS_SCHEMA = (
    "address string, location_name string, street_name string, racks int, spaces int, "
    "placement string, mo_installed string, yr_installed string, location string"
)

# x is longitude and y is latitude in this export.
SF_CRIMES_SCHEMA = (
    "incident_num string, category string, descript string, day_of_week string, "
    "date string, time string, pd_district string, resolution string, address string, "
    "x double, y double, location string, pd_id bigint"
)

CHI_RACKS_SCHEMA = (
    "rack_id bigint, address string, ward int, comm int, comm_name string, tot_install int, "
    "lat double, lon double, historical string, f12 string, f13 string, location string"
)

CHI_CRIME_LINES_SCHEMA = "line_no bigint, line string"

SCORE_REQUESTS_SCHEMA = "request_id bigint, city string, lat double, lon double, requested_at timestamp"

SF_RACK_COUNTS_SCHEMA = "address string, location string, larceny bigint, robbery bigint, vehicle bigint"

CHI_RACK_COUNTS_SCHEMA = "address string, rack_id bigint, larceny bigint, robbery bigint, vehicle bigint"

# The lines of a raw CSV file, numbered in file order.
FILE_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "sf_racks_csv": FILE_LINES_SCHEMA,
    "chi_racks_csv": FILE_LINES_SCHEMA,
    "sf_racks": SF_RACKS_SCHEMA,
    "sf_crimes": SF_CRIMES_SCHEMA,
    "chi_racks": CHI_RACKS_SCHEMA,
    "chi_crime_lines": CHI_CRIME_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "sf_rack_counts": SF_RACK_COUNTS_SCHEMA,
    "chi_rack_counts": CHI_RACK_COUNTS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw export stored as Parquet, with its fixed schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


class Exports:
    """The raw exports of one data folder, ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), table)

    @property
    def sf_racks(self) -> DataFrame:
        return self.read("sf_racks")

    @property
    def sf_crimes(self) -> DataFrame:
        return self.read("sf_crimes")

    @property
    def chi_racks(self) -> DataFrame:
        return self.read("chi_racks")

    @property
    def chi_crime_lines(self) -> DataFrame:
        return self.read("chi_crime_lines")

    @property
    def score_requests(self) -> DataFrame:
        return self.read("score_requests")

    @property
    def sf_rack_counts(self) -> DataFrame:
        return self.read("sf_rack_counts")

    @property
    def chi_rack_counts(self) -> DataFrame:
        return self.read("chi_rack_counts")
