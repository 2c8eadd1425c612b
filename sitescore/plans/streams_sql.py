"""Reference SQL (DuckDB) for the streaming jobs: once the whole export has
passed, each stream's table equals the batch answer over the whole table."""

from sitescore.plans.counts_sql import SF_COUNTS_AT_LEAST_3_SPACES
from sitescore.plans.ingest_sql import CHI_INGEST_CRIMES
from sitescore.plans.recommend_sql import SF_SAFE_PARKING_RECOMMENDATIONS
from sitescore.plans.scores_sql import SF_RACK_SAFETY_SCORES
from sitescore.plans.typed_views_sql import haversine

STREAMING_SF_RACK_CRIME_COUNTS = SF_COUNTS_AT_LEAST_3_SPACES

STREAMING_CHI_LINE_VALIDATION = CHI_INGEST_CRIMES

STREAMING_SF_RECOMMENDATIONS = SF_SAFE_PARKING_RECOMMENDATIONS

INCREMENTAL_SF_SCORE_REFRESH = SF_RACK_SAFETY_SCORES

STREAMING_REQUEST_VOLUME_BY_MINUTE = """
SELECT city, CAST(time_bucket(INTERVAL 1 MINUTE, requested_at) AS TIMESTAMP) AS window_start,
       count(DISTINCT request_id) AS requests
FROM score_requests GROUP BY city, window_start
"""

STREAMING_SF_BIKE_THEFT_DAILY_COUNTS = """
SELECT incident_date, count(*) AS thefts FROM (
  SELECT CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS incident_date
  FROM sf_crimes WHERE descript IN ('GRAND THEFT BICYCLE', 'PETTY THEFT BICYCLE')
) WHERE incident_date IS NOT NULL GROUP BY incident_date
"""

STREAMING_SF_CRIME_ALERTS = rf"""
WITH r AS (
  SELECT DISTINCT request_id, lat, lon,
         CAST(requested_at AS TIMESTAMPTZ) AT TIME ZONE 'America/Los_Angeles' AS asked_at
  FROM score_requests WHERE city = 'sf' AND lat IS NOT NULL AND lon IS NOT NULL
),
c AS (
  SELECT DISTINCT pd_id, category, regexp_replace(address, '[^\x00-\x7F]', '', 'g') AS address, y AS lat, x AS lon,
         try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M') AS happened_at
  FROM sf_crimes
  WHERE category IN ('LARCENY/THEFT', 'ROBBERY', 'VEHICLE THEFT') AND y IS NOT NULL AND x IS NOT NULL
    AND regexp_matches(date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') AND regexp_matches(time, '^[0-9]{{2}}:[0-9]{{2}}$')
)
SELECT request_id, pd_id, category, address, round(distance, 6) AS distance FROM (
  SELECT r.request_id, c.pd_id, c.category, c.address, {haversine("r", "c")} AS distance
  FROM r JOIN c ON c.happened_at >= r.asked_at AND c.happened_at < r.asked_at + INTERVAL 24 HOUR
) WHERE distance <= 0.25
"""
