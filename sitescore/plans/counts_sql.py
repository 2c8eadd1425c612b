"""Reference SQL (DuckDB, over the raw tables) for the counting jobs.

Written the naive way: a plain range join of every rack with every
incident, so it checks the grid join rather than repeating it.
"""

from sitescore.plans.typed_views_sql import (
    CHI_LINES_SPLIT,
    CHI_RACKS_TYPED,
    IN_BOX,
    IN_BOX_EDGES,
    SF_CRIMES_TYPED,
    SF_RACKS_TYPED,
)

_SF_RECENT = """
recent AS (
  SELECT * FROM sf_incidents
  WHERE incident_date > DATE '2013-01-01'
    AND category IN ('LARCENY/THEFT', 'ROBBERY', 'VEHICLE THEFT')
    AND lat IS NOT NULL AND lon IS NOT NULL
)
"""

_SF_COUNT_COLUMNS = """
       CAST(count_if(i.category = 'LARCENY/THEFT') AS BIGINT) AS larceny,
       CAST(count_if(i.category = 'ROBBERY') AS BIGINT) AS robbery,
       CAST(count_if(i.category = 'VEHICLE THEFT') AS BIGINT) AS vehicle
"""


def _sf_counts(capacity_condition: str) -> str:
    return f"""
WITH {SF_RACKS_TYPED}, {SF_CRIMES_TYPED}, {_SF_RECENT}
SELECT s.address, s.name, {_SF_COUNT_COLUMNS}
FROM sf_sites s JOIN recent i ON {IN_BOX_EDGES}
WHERE {capacity_condition}
GROUP BY s.address, s.name
"""


SF_RACK_CRIME_COUNTS = _sf_counts("s.capacity > 100")

SF_COUNTS_CSV_ROUNDTRIP = SF_RACK_CRIME_COUNTS

SF_COUNTS_AT_LEAST_3_SPACES = _sf_counts("s.capacity >= 3")

SF_COUNTS_KEEP_EMPTY = f"""
WITH {SF_RACKS_TYPED}, {SF_CRIMES_TYPED}, {_SF_RECENT},
keys AS (SELECT DISTINCT address, name FROM sf_sites WHERE capacity >= 3),
counts AS (
  SELECT s.address, s.name, {_SF_COUNT_COLUMNS}
  FROM sf_sites s JOIN recent i ON {IN_BOX_EDGES}
  WHERE s.capacity >= 3
  GROUP BY s.address, s.name
)
SELECT k.address, k.name,
       COALESCE(c.larceny, 0) AS larceny, COALESCE(c.robbery, 0) AS robbery, COALESCE(c.vehicle, 0) AS vehicle
FROM keys k LEFT JOIN counts c ON k.address = c.address AND k.name = c.name
"""

SF_RACK_CRIME_COUNTS_BY_YEAR = f"""
WITH {SF_RACKS_TYPED}, {SF_CRIMES_TYPED},
dated AS (
  SELECT * FROM sf_incidents
  WHERE incident_date IS NOT NULL
    AND category IN ('LARCENY/THEFT', 'ROBBERY', 'VEHICLE THEFT')
    AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT s.address, s.name, i.year, {_SF_COUNT_COLUMNS}
FROM sf_sites s JOIN dated i ON {IN_BOX_EDGES}
WHERE s.capacity >= 3
GROUP BY s.address, s.name, i.year
"""

SF_RACK_SEARCH_BOXES = f"""
WITH {SF_RACKS_TYPED}
SELECT address, name, lat, lon,
       lat - 0.1::DOUBLE / 69.0 AS min_lat,
       lat + 0.1::DOUBLE / 69.0 AS max_lat,
       lon - 0.1::DOUBLE / abs(cos(radians(lat)) * 69.0) AS min_lon,
       lon + 0.1::DOUBLE / abs(cos(radians(lat)) * 69.0) AS max_lon
FROM sf_sites
"""

SF_RACK_CRIME_PAIRS = f"""
WITH {SF_RACKS_TYPED}, {SF_CRIMES_TYPED}, {_SF_RECENT}
SELECT s.address, s.name, i.pd_id, i.category
FROM sf_sites s JOIN recent i ON {IN_BOX}
"""


def _chi_counts(capacity_condition: str) -> str:
    return f"""
WITH {CHI_RACKS_TYPED}, {CHI_LINES_SPLIT},
recent AS (
  SELECT * FROM chi_incidents
  WHERE year > 2013 AND category IN ('THEFT', 'ROBBERY', 'MOTOR VEHICLE THEFT')
    AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT s.site_id, s.address,
       CAST(count_if(i.category = 'THEFT') AS BIGINT) AS larceny,
       CAST(count_if(i.category = 'ROBBERY') AS BIGINT) AS robbery,
       CAST(count_if(i.category = 'MOTOR VEHICLE THEFT') AS BIGINT) AS vehicle
FROM chi_racks_typed s JOIN recent i ON {IN_BOX}
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND {capacity_condition}
GROUP BY s.site_id, s.address
"""


CHI_RACK_CRIME_COUNTS = _chi_counts("s.capacity BETWEEN 20 AND 21")

CHI_COUNTS_AT_LEAST_5_INSTALLS = _chi_counts("s.capacity >= 5")

CHI_COUNTS_KEEP_EMPTY = f"""
WITH counts AS ({CHI_COUNTS_AT_LEAST_5_INSTALLS}),
{CHI_RACKS_TYPED.strip().replace("chi_racks_typed AS", "typed2 AS", 1)},
keys AS (SELECT DISTINCT site_id, address FROM typed2 WHERE lat IS NOT NULL AND lon IS NOT NULL AND capacity >= 5)
SELECT k.site_id, k.address,
       COALESCE(c.larceny, 0) AS larceny, COALESCE(c.robbery, 0) AS robbery, COALESCE(c.vehicle, 0) AS vehicle
FROM keys k LEFT JOIN counts c ON k.site_id = c.site_id AND k.address = c.address
"""

CHI_RACK_CRIME_COUNTS_BY_YEAR = f"""
WITH {CHI_RACKS_TYPED}, {CHI_LINES_SPLIT},
dated AS (
  SELECT * FROM chi_incidents
  WHERE year IS NOT NULL AND category IN ('THEFT', 'ROBBERY', 'MOTOR VEHICLE THEFT')
    AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT s.site_id, s.address, i.year,
       CAST(count_if(i.category = 'THEFT') AS BIGINT) AS larceny,
       CAST(count_if(i.category = 'ROBBERY') AS BIGINT) AS robbery,
       CAST(count_if(i.category = 'MOTOR VEHICLE THEFT') AS BIGINT) AS vehicle
FROM chi_racks_typed s JOIN dated i ON {IN_BOX}
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.capacity >= 5
GROUP BY s.site_id, s.address, i.year
"""

SF_RACK_THEFT_SEASONALITY = f"""
WITH {SF_RACKS_TYPED}, {SF_CRIMES_TYPED},
thefts AS (
  SELECT *, CAST(month(incident_date) AS INTEGER) AS month FROM sf_incidents
  WHERE incident_date IS NOT NULL AND category = 'LARCENY/THEFT' AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT s.address, s.name, i.month, CAST(count(*) AS BIGINT) AS larceny
FROM sf_sites s JOIN thefts i ON {IN_BOX_EDGES}
WHERE s.capacity >= 3
GROUP BY s.address, s.name, i.month
"""
