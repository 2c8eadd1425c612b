"""Frequency reports over incident exports.

Every report is one grouped count. ``count(column)`` is used rather than
``count(*)``, so a null group is listed with a count of 0 (as a column
count in SQL does), and the empty string is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.functions import hour_of_day, parse_mdy
from sitescore.profiles import AUTO_OFFENSE_DESCRIPTIONS, BIKE_THEFT_DESCRIPTIONS, SF_DISTRICTS


def frequency(df: DataFrame, keys: list[str], counted: str | None, alias: str) -> DataFrame:
    """One row per distinct ``keys``; ``alias`` counts non-null ``counted``
    (all rows when ``counted`` is None)."""
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.cast("bigint").alias(alias))


def by_count_desc(df: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    return df.orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def by_count_asc(df: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    return df.orderBy(F.col(count_col).asc(), *[F.col(k).asc_nulls_last() for k in keys])


def dated_crimes(raw_crimes: DataFrame) -> DataFrame:
    """The SF export as exported, plus ``incident_date`` (null unless a real date)."""
    return raw_crimes.withColumn("incident_date", parse_mdy("date"))


def descript_in(descriptions: tuple[str, ...]) -> Column:
    return F.col("descript").isin(*descriptions)


def bike_rows(raw_crimes: DataFrame) -> DataFrame:
    return raw_crimes.where(descript_in(BIKE_THEFT_DESCRIPTIONS))


def auto_rows(raw_crimes: DataFrame) -> DataFrame:
    return raw_crimes.where(descript_in(AUTO_OFFENSE_DESCRIPTIONS))


# Reports over a subset of raw SF crime rows (bicycle or auto).

def per_district(rows: DataFrame) -> DataFrame:
    """Per pd_district (with '' and null groups), most first."""
    report = frequency(rows.withColumnRenamed("pd_district", "district"), ["district"], "district", "ct_pddist")
    return by_count_desc(report, "ct_pddist", ["district"])


def per_weekday(rows: DataFrame) -> DataFrame:
    """Per recorded weekday text, fewest first."""
    return by_count_asc(frequency(rows, ["day_of_week"], None, "ct_day"), "ct_day", ["day_of_week"])


def per_date(rows: DataFrame) -> DataFrame:
    """Per parsed date (null group counted 0), in no particular order."""
    return frequency(dated_crimes(rows), ["incident_date"], "incident_date", "ct_date")


def per_date_latest_first(rows: DataFrame) -> DataFrame:
    return per_date(rows).orderBy(F.col("incident_date").desc_nulls_last())


def per_date_busiest_first(rows: DataFrame) -> DataFrame:
    return by_count_desc(per_date(rows), "ct_date", ["incident_date"])


def per_district_date(rows: DataFrame, districts: tuple[str, ...] = SF_DISTRICTS) -> DataFrame:
    """Per (district, date) for the named districts; one grouped pass."""
    named = dated_crimes(rows).where(F.col("pd_district").isin(*districts))
    report = frequency(named.withColumnRenamed("pd_district", "district"), ["district", "incident_date"], "incident_date", "ct_date")
    return report.orderBy("district", "ct_date", F.col("incident_date").asc_nulls_last())


def per_hour(rows: DataFrame) -> DataFrame:
    timed = rows.withColumn("hour", hour_of_day("time")).where(F.col("hour").isNotNull())
    return frequency(timed, ["hour"], None, "thefts").orderBy("hour")


def per_month(rows: DataFrame) -> DataFrame:
    dated = dated_crimes(rows).where(F.col("incident_date").isNotNull())
    monthly = dated.withColumn("month", F.trunc("incident_date", "month"))
    return frequency(monthly, ["month"], None, "thefts").orderBy("month")
