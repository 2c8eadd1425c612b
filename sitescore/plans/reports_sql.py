"""Reference SQL (DuckDB) for the crime reports."""

from sitescore.plans.typed_views_sql import CHI_LINES_SPLIT, SF_CRIMES_TYPED

_DATE = """CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END"""

_BIKE = "descript IN ('GRAND THEFT BICYCLE', 'PETTY THEFT BICYCLE')"

_AUTO = """descript IN ('GRAND THEFT FROM LOCKED AUTO', 'PETTY THEFT FROM LOCKED AUTO',
  'GRAND THEFT FROM UNLOCKED AUTO', 'PETTY THEFT FROM UNLOCKED AUTO', 'STOLEN AUTOMOBILE',
  'STOLEN TRUCK', 'MALICIOUS MISCHIEF, VANDALISM OF VEHICLES')"""

_DISTRICTS = """pd_district IN ('SOUTHERN', 'MISSION', 'CENTRAL', 'NORTHERN', 'PARK', 'RICHMOND',
  'TARAVAL', 'TENDERLOIN', 'INGLESIDE', 'BAYVIEW')"""

SF_CRIME_COUNT_BY_CATEGORY = """
SELECT category, count(category) AS ct_cat FROM sf_crimes GROUP BY category ORDER BY ct_cat DESC, category
"""

SF_CRIME_COUNT_BY_DESCRIPTION = """
SELECT descript AS description, count(descript) AS ct_descr FROM sf_crimes
GROUP BY descript ORDER BY ct_descr DESC, description
"""

SF_GRAND_THEFT_BICYCLE_DATES = f"SELECT {_DATE} AS incident_date FROM sf_crimes WHERE descript = 'GRAND THEFT BICYCLE'"

SF_PETTY_THEFT_BICYCLE_DATES = f"SELECT {_DATE} AS incident_date FROM sf_crimes WHERE descript = 'PETTY THEFT BICYCLE'"

SF_BIKE_THEFTS = f"""
WITH {SF_CRIMES_TYPED}
SELECT * FROM sf_incidents WHERE description IN ('GRAND THEFT BICYCLE', 'PETTY THEFT BICYCLE')
"""

SF_AUTO_OFFENSES = f"""
WITH {SF_CRIMES_TYPED}
SELECT * FROM sf_incidents WHERE {_AUTO.replace("descript", "description")}
"""


def _district(cond: str) -> str:
    return f"""
SELECT pd_district AS district, count(pd_district) AS ct_pddist FROM sf_crimes WHERE {cond}
GROUP BY pd_district ORDER BY ct_pddist DESC, district
"""


def _weekday(cond: str) -> str:
    return f"""
SELECT day_of_week, count(*) AS ct_day FROM sf_crimes WHERE {cond}
GROUP BY day_of_week ORDER BY ct_day, day_of_week
"""


def _date(cond: str, order: str) -> str:
    return f"""
SELECT incident_date, count(incident_date) AS ct_date
FROM (SELECT {_DATE} AS incident_date FROM sf_crimes WHERE {cond})
GROUP BY incident_date ORDER BY {order}
"""


def _district_date(cond: str) -> str:
    return f"""
SELECT district, incident_date, count(incident_date) AS ct_date
FROM (SELECT pd_district AS district, {_DATE} AS incident_date FROM sf_crimes WHERE {cond} AND {_DISTRICTS})
GROUP BY district, incident_date ORDER BY district, ct_date
"""


SF_BIKE_THEFT_BY_DISTRICT = _district(_BIKE)
SF_BIKE_THEFT_BUSIEST_DATES = _date(_BIKE, "ct_date DESC, incident_date")
SF_BIKE_THEFT_BY_DATE = _date(_BIKE, "incident_date DESC NULLS LAST")
SF_BIKE_THEFT_BY_WEEKDAY = _weekday(_BIKE)
SF_BIKE_THEFT_BY_DISTRICT_DATE = _district_date(_BIKE)

SF_AUTO_OFFENSE_BY_DISTRICT = _district(_AUTO)
SF_AUTO_OFFENSE_BY_DATE = _date(_AUTO, "incident_date DESC NULLS LAST")
SF_AUTO_OFFENSE_BY_WEEKDAY = _weekday(_AUTO)
SF_AUTO_OFFENSE_BY_DISTRICT_DATE = _district_date(_AUTO)

SF_BIKE_THEFT_BY_HOUR = f"""
SELECT CAST(substring(time, 1, 2) AS INTEGER) AS hour, count(*) AS thefts FROM sf_crimes
WHERE {_BIKE} AND regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
GROUP BY hour ORDER BY hour
"""

SF_BIKE_THEFT_BY_MONTH = f"""
SELECT CAST(date_trunc('month', incident_date) AS DATE) AS month, count(*) AS thefts
FROM (SELECT {_DATE} AS incident_date FROM sf_crimes WHERE {_BIKE})
WHERE incident_date IS NOT NULL GROUP BY month ORDER BY month
"""

CHI_CRIME_COUNT_BY_CATEGORY = f"""
WITH {CHI_LINES_SPLIT}
SELECT category, count(*) AS ct_cat FROM chi_incidents GROUP BY category ORDER BY ct_cat DESC, category
"""

CHI_CRIME_COUNT_BY_DESCRIPTION = f"""
WITH {CHI_LINES_SPLIT}
SELECT category, description, count(*) AS ct_descr FROM chi_incidents
GROUP BY category, description ORDER BY ct_descr DESC, category, description
"""

CHI_CRIME_COUNT_BY_YEAR_TYPE = f"""
WITH {CHI_LINES_SPLIT}
SELECT year, category, count(*) AS incidents FROM chi_incidents GROUP BY year, category
"""
