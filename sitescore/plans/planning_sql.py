"""Reference SQL (DuckDB) for the planning jobs that SQL can state."""

from sitescore.plans.typed_views_sql import SF_CRIMES_TYPED, haversine

SF_BIKE_THEFT_NEAR_REPEATS = f"""
WITH {SF_CRIMES_TYPED},
t AS (
  SELECT DISTINCT pd_id, incident_date, lat, lon FROM sf_incidents
  WHERE description IN ('GRAND THEFT BICYCLE', 'PETTY THEFT BICYCLE')
    AND incident_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 90
),
p AS (
  SELECT CASE WHEN same THEN 'same point' WHEN distance <= 0.1 THEN '0.1 mile' WHEN distance <= 0.25 THEN '0.25 mile' END AS distance_band,
         CASE WHEN days <= 7 THEN 7 WHEN days <= 14 THEN 14 WHEN days <= 28 THEN 28 END AS max_days
  FROM (
    SELECT a.lat = b.lat AND a.lon = b.lon AS same, {haversine("a", "b")} AS distance,
           abs(date_diff('day', a.incident_date, b.incident_date)) AS days
    FROM t a JOIN t b ON a.pd_id < b.pd_id
  )
),
counted AS (
  SELECT d.distance_band, m.max_days,
         (SELECT count(*) FROM p WHERE p.distance_band = d.distance_band AND p.max_days = m.max_days) AS pairs,
         (SELECT count(*) FROM p WHERE p.distance_band = d.distance_band)::DOUBLE
           * (SELECT count(*) FROM p WHERE p.max_days = m.max_days) / nullif((SELECT count(*) FROM p), 0) AS expected
  FROM (SELECT unnest(['same point', '0.1 mile', '0.25 mile']) AS distance_band) d
  CROSS JOIN (SELECT unnest([7, 14, 28]) AS max_days) m
)
SELECT distance_band, max_days, pairs, expected, pairs / nullif(expected, 0) AS ratio FROM counted
"""
