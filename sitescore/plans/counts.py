"""Counting jobs: crimes near racks, as coded and as documented.

The coded jobs count for large racks only (SF: over 100 spaces; CHI: 20 or
21 installs), as the original counting runs did to keep them short. The
documented coverage (SF: 3 spaces or more; CHI: 5 installs or more) is what
the end-to-end scores use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.functions import search_box_columns
from sitescore.operators.counting import box_pairs, count_near_sites, recent_incidents
from sitescore.profiles import CHI, SF
from sitescore.session import run_path
from sitescore.sources import Exports, chi_incidents, sf_sites_with_points, typed_chi_racks, typed_sf_crimes
from sitescore.sources.sinks import read_counts_csv, write_counts_csv

SF_COUNTS_SCHEMA = "address string, name string, larceny bigint, robbery bigint, vehicle bigint"
CHI_COUNTS_SCHEMA = "site_id bigint, address string, larceny bigint, robbery bigint, vehicle bigint"


def sf_racks_with_capacity(raw_racks: DataFrame, condition) -> DataFrame:
    return sf_sites_with_points(raw_racks).where(condition)


def sf_counts(exports: Exports, rack_condition, *, keep_empty: bool = False, by_year: bool = False) -> DataFrame:
    """SF counts for racks meeting ``rack_condition`` (on ``capacity``)."""
    sites = sf_racks_with_capacity(exports.sf_racks, rack_condition)
    incidents = typed_sf_crimes(exports.sf_crimes)
    if by_year:
        # Any real date counts; the year becomes part of the key.
        incidents = incidents.where(
            F.col("category").isin(*SF.categories)
            & F.col("incident_date").isNotNull()
            & F.col("lat").isNotNull()
            & F.col("lon").isNotNull()
        )
        return count_near_sites(sites, incidents, SF, by=["year"])
    return count_near_sites(sites, recent_incidents(incidents, SF), SF, keep_empty=keep_empty)


def chi_counts(exports: Exports, rack_condition, *, keep_empty: bool = False, by_year: bool = False) -> DataFrame:
    """CHI counts per rack for racks meeting ``rack_condition``."""
    sites = typed_chi_racks(exports.chi_racks).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & rack_condition
    )
    incidents = chi_incidents(exports.chi_crime_lines)
    if by_year:
        incidents = incidents.where(
            F.col("category").isin(*CHI.categories) & F.col("year").isNotNull()
            & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        )
        counts = count_near_sites(sites, incidents, CHI, by=["year"])
        return counts.select("site_id", "address", "year", "larceny", "robbery", "vehicle")
    counts = count_near_sites(sites, recent_incidents(incidents, CHI), CHI, keep_empty=keep_empty)
    return counts.select("site_id", "address", "larceny", "robbery", "vehicle")


def sf_rack_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF counting job as coded: racks with over 100 spaces, 0.1-mile box,
    recent larcenies, robberies and vehicle thefts; written as headerless CSV."""
    counts = sf_counts(Exports(spark, data_dir), F.col("capacity") > 100)
    path = run_path(spark, "sf_rack_crime_counts_csv")
    write_counts_csv(counts, path)
    return read_counts_csv(spark, path, SF_COUNTS_SCHEMA)


def chi_rack_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHI counting job as coded: racks with 20 or 21 installs; lines are
    validated before typing; written as headerless CSV."""
    counts = chi_counts(Exports(spark, data_dir), F.col("capacity").between(20, 21))
    path = run_path(spark, "chi_rack_crime_counts_csv")
    write_counts_csv(counts, path)
    return read_counts_csv(spark, path, CHI_COUNTS_SCHEMA)


def sf_counts_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts exported as headerless CSV files and loaded back from every
    file of the folder, as the scoring job loads an uploaded counts folder."""
    counts = sf_counts(Exports(spark, data_dir), F.col("capacity") > 100)
    path = run_path(spark, "sf_counts_roundtrip_csv")
    write_counts_csv(counts, path)
    return read_counts_csv(spark, path, SF_COUNTS_SCHEMA)


def sf_counts_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF counts for every rack key with 3+ spaces and a point, zeros included."""
    return sf_counts(Exports(spark, data_dir), F.col("capacity") >= 3, keep_empty=True)


def sf_rack_crime_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SF rack key (3+ spaces) and year, nearby larcenies, robberies and
    vehicle thefts, to follow a rack's exposure over time."""
    counts = sf_counts(Exports(spark, data_dir), F.col("capacity") >= 3, by_year=True)
    return counts.select("address", "name", "year", "larceny", "robbery", "vehicle")


def sf_rack_search_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.1-mile counting box around every SF rack with a point."""
    racks = sf_sites_with_points(Exports(spark, data_dir).sf_racks)
    return racks.select("address", "name", "lat", "lon", *[v.alias(k) for k, v in search_box_columns("lat", "lon").items()])


def sf_rack_crime_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (rack row, recent incident row) pair with the incident in the
    rack's box, any capacity; repeated rows repeat pairs."""
    exports = Exports(spark, data_dir)
    racks = sf_sites_with_points(exports.sf_racks)
    incidents = recent_incidents(typed_sf_crimes(exports.sf_crimes), SF)
    return box_pairs(racks, incidents, site_cols=["address", "name"], incident_cols=["pd_id", "category"])


def chi_counts_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHI crime counts for every rack with 5+ installs and a point, with
    zeros for racks that have no recent crime nearby."""
    return chi_counts(Exports(spark, data_dir), F.col("capacity") >= 5, keep_empty=True)


def chi_rack_crime_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CHI rack (5+ installs) and year, nearby thefts, robberies and
    motor vehicle thefts from well-formed lines, any year."""
    return chi_counts(Exports(spark, data_dir), F.col("capacity") >= 5, by_year=True)


def sf_rack_theft_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SF rack key (3+ spaces) and calendar month, nearby larcenies over
    all years with a real date, to show in which months a rack is most at risk."""
    exports = Exports(spark, data_dir)
    sites = sf_racks_with_capacity(exports.sf_racks, F.col("capacity") >= 3)
    incidents = typed_sf_crimes(exports.sf_crimes).where(
        (F.col("category") == SF.larceny) & F.col("incident_date").isNotNull()
        & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).withColumn("month", F.month("incident_date"))
    counts = count_near_sites(sites, incidents, SF, by=["month"])
    return counts.select("address", "name", "month", "larceny")
