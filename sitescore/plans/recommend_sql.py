"""Reference SQL (DuckDB) for the recommendation jobs: every request paired
with every rack, then filtered, ranked and formatted."""

from sitescore.plans.typed_views_sql import (
    CHI_RACKS_TYPED,
    SF_CRIMES_TYPED,
    SF_RACKS_TYPED,
    haversine,
    requests_of,
    scored,
)

_SF_CAND = f"""
{SF_RACKS_TYPED}, {requests_of("sf")},
sf_cand AS (
  SELECT * FROM (
    SELECT r.request_id, s.address, s.name, s.lat, s.lon, {haversine("r", "s")} AS distance
    FROM sf_requests r CROSS JOIN sf_sites s
  ) WHERE distance <= 0.25
)
"""

_CHI_CAND = f"""
{CHI_RACKS_TYPED}, {requests_of("chi")},
chi_cand AS (
  SELECT * FROM (
    SELECT r.request_id, s.site_id, s.address, {haversine("r", "s")} AS distance
    FROM chi_requests r CROSS JOIN (SELECT * FROM chi_racks_typed WHERE lat IS NOT NULL AND lon IS NOT NULL) s
  ) WHERE distance <= 0.25
)
"""

_SF_SCORED = f"""
WITH {_SF_CAND},
sf_scores AS (WITH {scored("sf_rack_counts", "text")} SELECT address, location, min(score) AS score FROM scored GROUP BY address, location),
sf_scored AS (
  SELECT c.request_id, c.address, c.name, min(c.distance) AS distance, min(b.score) AS score
  FROM sf_cand c JOIN sf_scores b ON c.address = b.address AND c.name = b.location
  GROUP BY c.request_id, c.address, c.name
),
sf_picks AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, address, name) AS INTEGER) AS position
    FROM sf_scored
  ) WHERE position <= 5
)
"""

_CHI_SCORED = f"""
WITH {_CHI_CAND},
chi_scores AS (
  WITH counts AS (SELECT address, rack_id AS site_id, larceny, robbery, vehicle FROM chi_rack_counts),
  {scored("counts", "text")} SELECT site_id, min(score) AS score FROM scored GROUP BY site_id
),
chi_scored AS (
  SELECT c.request_id, c.site_id, min(c.address) AS address, min(c.distance) AS distance, min(b.score) AS score
  FROM chi_cand c JOIN chi_scores b ON c.site_id = b.site_id
  GROUP BY c.request_id, c.site_id
),
chi_picks AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, site_id) AS INTEGER) AS position
    FROM chi_scored
  ) WHERE position <= 5
)
"""

SF_RACKS_WITHIN_RADIUS = f"""
WITH {_SF_CAND}
SELECT request_id, address, name, lat, lon, round(distance, 6) AS distance FROM sf_cand
"""

CHI_RACKS_WITHIN_RADIUS = f"""
WITH {_CHI_CAND}
SELECT request_id, site_id, round(distance, 6) AS distance FROM chi_cand
"""

SF_SCORED_CANDIDATES = f"""
{_SF_SCORED}
SELECT request_id, address, name, round(distance, 6) AS distance, score FROM sf_scored
"""

CHI_SCORED_CANDIDATES = f"""
{_CHI_SCORED}
SELECT request_id, site_id, address, round(distance, 6) AS distance, score FROM chi_scored
"""

SF_SAFE_PARKING_RECOMMENDATIONS = f"""
{_SF_SCORED}
SELECT request_id, position, address, name, round(distance, 6) AS distance, score FROM sf_picks
"""

CHI_SAFE_PARKING_RECOMMENDATIONS = f"""
{_CHI_SCORED}
SELECT request_id, position, site_id, address, round(distance, 6) AS distance, score FROM chi_picks
"""


def _two(c: str, city: str) -> str:
    half_up = f"floor({c} * 100.0 + 0.5) / 100.0"
    return f"printf('%.2f', {half_up if city == 'chi' else c})"


def _responses(city: str, label2: str, field2: str) -> str:
    prelude = _SF_SCORED if city == "sf" else _CHI_SCORED
    return f"""
{prelude},
formatted AS (
  SELECT request_id,
         list(['Address: ' || address, '{label2}' || CAST({field2} AS VARCHAR),
               'Distance: ' || {_two("distance", city)}, 'Score: ' || {_two("score", city)}] ORDER BY position) AS spots
  FROM {city}_picks GROUP BY request_id
),
near AS (SELECT DISTINCT request_id FROM {city}_cand)
SELECT q.request_id,
       CASE WHEN n.request_id IS NULL THEN 'No nearby bike racks found.' END AS message,
       CASE WHEN n.request_id IS NOT NULL THEN coalesce(f.spots, CAST([] AS VARCHAR[][])) END AS spots
FROM (SELECT DISTINCT request_id FROM {city}_requests) q
LEFT JOIN near n ON q.request_id = n.request_id
LEFT JOIN formatted f ON q.request_id = f.request_id
"""


SF_RECOMMENDATION_RESPONSES = _responses("sf", "Location name: ", "name")

CHI_RECOMMENDATION_RESPONSES = _responses("chi", "Rack id: ", "site_id")

REQUESTS_WITHOUT_NEARBY_RACKS = f"""
WITH {_SF_CAND}, {_CHI_CAND},
served AS (SELECT request_id FROM sf_cand UNION SELECT request_id FROM chi_cand),
everyone AS (SELECT DISTINCT request_id, city FROM score_requests)
SELECT e.request_id, e.city FROM everyone e LEFT JOIN served s ON e.request_id = s.request_id
WHERE s.request_id IS NULL
"""

SF_NEAREST_RACK_PER_CRIME = f"""
WITH {SF_RACKS_TYPED}, {SF_CRIMES_TYPED},
inc AS (SELECT DISTINCT pd_id, lat, lon FROM sf_incidents WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
  SELECT * FROM (
    SELECT i.pd_id, s.address, s.name, {haversine("i", "s")} AS d FROM inc i CROSS JOIN sf_sites s
  ) WHERE d <= 0.25
)
SELECT pd_id, address, name, distance FROM (
  SELECT pd_id, address, name, round(d, 6) AS distance,
         row_number() OVER (PARTITION BY pd_id ORDER BY round(d, 6), address, name) AS rn
  FROM pairs
) WHERE rn = 1
"""

SF_NEAREST_RACKS_TO_REQUESTS = f"""
WITH {SF_RACKS_TYPED}, {requests_of("sf")},
pairs AS (
  SELECT r.request_id, s.address, s.name, s.lat, s.lon, round({haversine("r", "s")}, 6) AS distance
  FROM sf_requests r CROSS JOIN sf_sites s
)
SELECT request_id, position, address, name, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance, address, name, lat, lon) AS INTEGER) AS position
  FROM pairs
) WHERE position <= 5
"""

CHI_NEAREST_RACKS_TO_REQUESTS = f"""
WITH {CHI_RACKS_TYPED}, {requests_of("chi")},
pairs AS (
  SELECT r.request_id, s.site_id, s.lat, s.lon, round({haversine("r", "s")}, 6) AS distance
  FROM chi_requests r CROSS JOIN (SELECT * FROM chi_racks_typed WHERE lat IS NOT NULL AND lon IS NOT NULL) s
)
SELECT request_id, position, site_id, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance, site_id, lat, lon) AS INTEGER) AS position
  FROM pairs
) WHERE position <= 5
"""

def _coverage(city: str) -> str:
    prelude = _SF_SCORED if city == "sf" else _CHI_SCORED
    return f"""
{prelude},
answered AS (SELECT DISTINCT request_id FROM {city}_scored)
SELECT CAST(floor(q.lat / 0.01::DOUBLE) AS BIGINT) AS cell_lat,
       CAST(floor(q.lon / 0.01::DOUBLE) AS BIGINT) AS cell_lon,
       count(*) AS requests,
       CAST(count(a.request_id) AS BIGINT) AS answered,
       count(a.request_id) / count(*) AS answered_share
FROM (SELECT DISTINCT request_id, lat, lon FROM {city}_requests) q
LEFT JOIN answered a ON q.request_id = a.request_id
GROUP BY cell_lat, cell_lon
"""


SF_RECOMMENDATION_COVERAGE = _coverage("sf")

CHI_RECOMMENDATION_COVERAGE = _coverage("chi")
