"""Jobs that store many tables at once store what the single jobs return."""

from __future__ import annotations

from sitescore.plans import counts_sql, reports, reports_sql, scores_sql, setup
from sitescore.profiles import SF_DISTRICTS
from tests.frames import assert_same_rows

SETUP_TABLES = {
    "setup_sf_counts": counts_sql.SF_COUNTS_AT_LEAST_3_SPACES,
    "setup_sf_scores": scores_sql.SF_RACK_SAFETY_SCORES,
    "setup_chi_scores": scores_sql.CHI_RACK_SAFETY_SCORES,
}

EXPLORATION_TABLES = {
    "explore_count_crime": reports_sql.SF_CRIME_COUNT_BY_CATEGORY,
    "explore_count_des_crime": reports_sql.SF_CRIME_COUNT_BY_DESCRIPTION,
    "explore_bike_date_grand": reports_sql.SF_GRAND_THEFT_BICYCLE_DATES,
    "explore_pet_bike_date": reports_sql.SF_PETTY_THEFT_BICYCLE_DATES,
    "explore_bike_loc": reports_sql.SF_BIKE_THEFT_BY_DISTRICT,
    "explore_bike_date_busiest": reports_sql.SF_BIKE_THEFT_BUSIEST_DATES,
    "explore_bike_date": reports_sql.SF_BIKE_THEFT_BY_DATE,
    "explore_bike_day": reports_sql.SF_BIKE_THEFT_BY_WEEKDAY,
    "explore_bike_district_date": reports_sql.SF_BIKE_THEFT_BY_DISTRICT_DATE,
    "explore_auto_loc": reports_sql.SF_AUTO_OFFENSE_BY_DISTRICT,
    "explore_auto_date": reports_sql.SF_AUTO_OFFENSE_BY_DATE,
    "explore_auto_day": reports_sql.SF_AUTO_OFFENSE_BY_WEEKDAY,
    "explore_auto_district_date": reports_sql.SF_AUTO_OFFENSE_BY_DISTRICT_DATE,
}


def test_setup_stores_the_counts_and_scores_of_the_single_jobs(spark, sf01):
    rows = {r["table"]: r["rows"] for r in setup.full_data_setup(spark, sf01).collect()}
    for table, sql in SETUP_TABLES.items():
        assert_same_rows(spark.table(table), sf01, sql)
        assert rows[table.removeprefix("setup_")] == spark.table(table).count()


def test_exploration_stores_every_single_report(spark, sf01):
    rows = {r["report"]: r["rows"] for r in reports.sf_crime_exploration_reports(spark, sf01).collect()}
    for table, sql in EXPLORATION_TABLES.items():
        assert_same_rows(spark.table(table), sf01, sql)
        assert rows[table.removeprefix("explore_")] == spark.table(table).count()
    for kind in ("bike", "auto"):
        assert sum(rows[f"pd_{kind}_date_{district.lower()}"] for district in SF_DISTRICTS) == rows[f"{kind}_district_date"]
