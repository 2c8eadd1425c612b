"""Reference SQL (DuckDB) for the data quality and de-duplication jobs."""

from sitescore.plans.typed_views_sql import CHI_LINES_SPLIT, SF_RACKS_TYPED

_BAD_DATE = """(CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
   THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END) IS NULL"""

_NON_ASCII_ROW = " OR ".join(
    f"coalesce(regexp_matches({c}, '[^\\x00-\\x7F]'), false)"
    for c in ("incident_num", "category", "descript", "day_of_week", "date", "time",
              "pd_district", "resolution", "address", "location")
)

SF_CRIME_RECORD_ISSUES = f"""
WITH t AS (
  SELECT
    count_if({_BAD_DATE}) AS bad_date,
    count_if(x IS NULL OR y IS NULL) AS null_point,
    count_if(y = 90.0 AND x = -120.5) AS placeholder_point,
    count_if(pd_district IS NULL) AS null_district,
    count_if(pd_district = '') AS blank_district,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sf_crimes)) AS repeated_row,
    count_if({_NON_ASCII_ROW}) AS non_ascii
  FROM sf_crimes
)
SELECT issue, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'bad_date' AS issue, bad_date AS rows FROM t UNION ALL
  SELECT 'null_point', null_point FROM t UNION ALL
  SELECT 'placeholder_point', placeholder_point FROM t UNION ALL
  SELECT 'null_district', null_district FROM t UNION ALL
  SELECT 'blank_district', blank_district FROM t UNION ALL
  SELECT 'repeated_row', repeated_row FROM t UNION ALL
  SELECT 'non_ascii', non_ascii FROM t
)
"""

SF_RACK_RECORD_ISSUES = f"""
WITH {SF_RACKS_TYPED},
keyed AS (SELECT r.*, count(*) OVER (PARTITION BY t.address, t.name) AS key_rows
          FROM sf_racks r POSITIONAL JOIN sf_racks_typed t),
flags AS (
  SELECT count_if(t.lat IS NULL) AS no_point,
         count_if(r.spaces IS NULL) AS null_spaces,
         count_if(coalesce(regexp_matches(r.address, '[^\\x00-\\x7F]'), false)
                  OR coalesce(regexp_matches(r.location_name, '[^\\x00-\\x7F]'), false)) AS non_ascii,
         count_if(r.location_name LIKE '% ') AS trailing_space
  FROM sf_racks r POSITIONAL JOIN sf_racks_typed t
),
rep AS (SELECT count(*) AS repeated_key FROM keyed WHERE key_rows >= 2)
SELECT issue, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'no_point' AS issue, no_point AS rows FROM flags UNION ALL
  SELECT 'null_spaces', null_spaces FROM flags UNION ALL
  SELECT 'non_ascii', non_ascii FROM flags UNION ALL
  SELECT 'repeated_key', repeated_key FROM rep UNION ALL
  SELECT 'trailing_space', trailing_space FROM flags
)
"""

SF_DUPLICATE_CRIME_ROWS = """
SELECT pd_id, count(*) AS copies FROM sf_crimes GROUP BY pd_id HAVING count(*) >= 2
"""

CHI_DUPLICATE_CRIME_IDS = f"""
WITH {CHI_LINES_SPLIT}
SELECT incident_id, count(*) AS lines, min(line_no) AS first_line_no
FROM chi_incidents WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) >= 2
"""

SF_DEDUPLICATED_CRIMES = """
SELECT DISTINCT pd_id, incident_num, category, descript, day_of_week, date, time,
       pd_district, resolution, address, x, y, location
FROM sf_crimes
"""

CHI_DEDUPLICATED_CRIMES = f"""
WITH {CHI_LINES_SPLIT}
SELECT incident_id, line_no, block, category, description, location_description, year, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY line_no) AS rn FROM chi_incidents
) WHERE rn = 1
"""

SCORE_REQUEST_QUALITY = """
SELECT city,
       count(*) AS rows,
       count(DISTINCT request_id) AS requests,
       count(*) - count(DISTINCT request_id) AS repeated,
       count(DISTINCT CASE WHEN lat IS NULL OR lon IS NULL THEN request_id END) AS null_points,
       min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM score_requests GROUP BY city
"""

SF_CRIME_HOTSPOT_CELLS = """
SELECT CAST(floor(y / 0.001::DOUBLE) AS BIGINT) AS cell_lat,
       CAST(floor(x / 0.001::DOUBLE) AS BIGINT) AS cell_lon,
       count(*) AS incidents,
       CAST(count_if(category = 'LARCENY/THEFT') AS BIGINT) AS thefts
FROM sf_crimes WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY cell_lat, cell_lon
"""

SF_REPEATED_RACK_KEYS = f"""
WITH {SF_RACKS_TYPED}
SELECT address, name, count(*) AS racks,
       count(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN (lat, lon) END) AS points
FROM sf_racks_typed GROUP BY address, name HAVING count(*) >= 2
"""

SF_REPEATED_COUNT_KEYS = """
SELECT address, location, count(*) AS rows, count(DISTINCT (larceny, robbery, vehicle)) AS triples
FROM sf_rack_counts GROUP BY address, location HAVING count(*) >= 2
"""

SF_BLOCK_HEAVY_HITTERS = """
SELECT address, count(*) AS rows FROM sf_crimes GROUP BY address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sf_crimes)
"""

SF_DISTINCT_INCIDENTS_BY_DISTRICT_EXACT = """
SELECT pd_district AS district, count(DISTINCT incident_num) AS incidents FROM sf_crimes GROUP BY pd_district
"""

CHI_DISTINCT_BLOCKS_BY_YEAR_EXACT = f"""
WITH {CHI_LINES_SPLIT}
SELECT year, count(DISTINCT block) AS blocks FROM chi_incidents GROUP BY year
"""
