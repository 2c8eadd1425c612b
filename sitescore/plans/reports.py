"""Crime exploration reports: frequencies by category, description, district,
date, weekday, hour and month, for bicycle thefts and auto offenses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.operators import reports as R
from sitescore.profiles import AUTO_OFFENSE_DESCRIPTIONS, BIKE_THEFT_DESCRIPTIONS, SF_DISTRICTS
from sitescore.sources import Exports, chi_incidents, typed_sf_crimes
from sitescore.sources.sinks import replace_table


def _sf(spark: SparkSession, data_dir: str) -> DataFrame:
    return Exports(spark, data_dir).sf_crimes


def sf_crime_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact SF category text occurs, most first; stored."""
    report = R.frequency(_sf(spark, data_dir), ["category"], "category", "ct_cat")
    return R.by_count_desc(replace_table(report, "count_crime"), "ct_cat", ["category"])


def sf_crime_count_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact SF description occurs, most first; stored."""
    rows = _sf(spark, data_dir).withColumnRenamed("descript", "description")
    report = R.frequency(rows, ["description"], "description", "ct_descr")
    return R.by_count_desc(replace_table(report, "count_des_crime"), "ct_descr", ["description"])


def _dates_of(spark: SparkSession, data_dir: str, description: str) -> DataFrame:
    rows = _sf(spark, data_dir).where(F.col("descript") == description)
    return R.dated_crimes(rows).select("incident_date")


def sf_grand_theft_bicycle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date of every SF grand bicycle theft record (repeats kept)."""
    return _dates_of(spark, data_dir, "GRAND THEFT BICYCLE")


def sf_petty_theft_bicycle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date of every SF petty bicycle theft record (repeats kept)."""
    return _dates_of(spark, data_dir, "PETTY THEFT BICYCLE")


def sf_bike_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed SF incidents that are bicycle thefts, stored for the bicycle reports."""
    typed = typed_sf_crimes(_sf(spark, data_dir))
    return replace_table(typed.where(F.col("description").isin(*BIKE_THEFT_DESCRIPTIONS)), "bike_theft")


def sf_auto_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed SF incidents against vehicles, stored for the auto reports."""
    typed = typed_sf_crimes(_sf(spark, data_dir))
    return replace_table(typed.where(F.col("description").isin(*AUTO_OFFENSE_DESCRIPTIONS)), "auto_theft")


def _bike(spark, data_dir):
    return R.bike_rows(_sf(spark, data_dir))


def _auto(spark, data_dir):
    return R.auto_rows(_sf(spark, data_dir))


def sf_bike_theft_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF bicycle thefts per police district, most first."""
    return R.per_district(_bike(spark, data_dir))


def sf_bike_theft_busiest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF bicycle thefts per date, busiest first."""
    return R.per_date_busiest_first(_bike(spark, data_dir))


def sf_bike_theft_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF bicycle thefts per date, latest first."""
    return R.per_date_latest_first(_bike(spark, data_dir))


def sf_bike_theft_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF bicycle thefts per recorded weekday, fewest first."""
    return R.per_weekday(_bike(spark, data_dir))


def sf_bike_theft_by_district_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF bicycle thefts per named district and date, fewest first."""
    return R.per_district_date(_bike(spark, data_dir))


def sf_bike_theft_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF bicycle thefts per hour of the day."""
    return R.per_hour(_bike(spark, data_dir))


def sf_bike_theft_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF bicycle thefts per calendar month (first day of the month)."""
    return R.per_month(_bike(spark, data_dir))


def sf_auto_offense_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF auto offenses per police district, most first."""
    return R.per_district(_auto(spark, data_dir))


def sf_auto_offense_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF auto offenses per recorded weekday, fewest first."""
    return R.per_weekday(_auto(spark, data_dir))


def sf_auto_offense_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF auto offenses per date, latest first."""
    return R.per_date_latest_first(_auto(spark, data_dir))


def sf_auto_offense_by_district_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF auto offenses per named district and date, fewest first."""
    return R.per_district_date(_auto(spark, data_dir))


def _chi_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return chi_incidents(Exports(spark, data_dir).chi_crime_lines)


def chi_crime_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each CHI primary type occurs among well-formed lines."""
    report = R.frequency(_chi_valid(spark, data_dir), ["category"], None, "ct_cat")
    return R.by_count_desc(report, "ct_cat", ["category"])


def chi_crime_count_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each CHI (primary type, description) pair occurs."""
    report = R.frequency(_chi_valid(spark, data_dir), ["category", "description"], None, "ct_descr")
    return R.by_count_desc(report, "ct_descr", ["category", "description"])


def chi_crime_count_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHI incidents per year and primary type among well-formed lines."""
    return R.frequency(_chi_valid(spark, data_dir), ["year", "category"], None, "incidents")


def sf_crime_exploration_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole SF exploration: every frequency and subset table, each
    replacing its earlier version. The bicycle and auto subsets are stored
    first and every report on them reads the stored subset, not the export.
    Returns one row per stored table with its row count."""
    crimes = _sf(spark, data_dir)
    written: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored = replace_table(df, f"explore_{name}")
        written.append((name, stored))
        return stored

    keep("count_crime", R.frequency(crimes, ["category"], "category", "ct_cat"))
    keep("count_des_crime", R.frequency(crimes.withColumnRenamed("descript", "description"), ["description"], "description", "ct_descr"))
    keep("bike_date_grand", R.dated_crimes(crimes.where(F.col("descript") == "GRAND THEFT BICYCLE")).select("incident_date"))
    keep("pet_bike_date", R.dated_crimes(crimes.where(F.col("descript") == "PETTY THEFT BICYCLE")).select("incident_date"))

    for label, rows in (("bike", R.bike_rows(crimes)), ("auto", R.auto_rows(crimes))):
        subset = keep(f"{label}_theft_rows", rows)
        keep(f"{label}_loc", R.per_district(subset))
        keep(f"{label}_date_busiest", R.per_date_busiest_first(subset))
        keep(f"{label}_date", R.per_date_latest_first(subset))
        keep(f"{label}_day", R.per_weekday(subset))
        by_district = keep(f"{label}_district_date", R.per_district_date(subset))
        for district in SF_DISTRICTS:
            part = by_district.where(F.col("district") == district).select("incident_date", "ct_date")
            keep(f"pd_{label}_date_{district.lower()}", part)

    counts = [stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows") for name, stored in written]
    return reduce(DataFrame.unionByName, counts)
