"""Reference SQL (DuckDB) for the scoring jobs, using plain window ranks."""

from sitescore.plans.counts_sql import (
    CHI_COUNTS_AT_LEAST_5_INSTALLS,
    SF_COUNTS_AT_LEAST_3_SPACES,
    SF_COUNTS_KEEP_EMPTY,
    CHI_RACK_CRIME_COUNTS_BY_YEAR,
    SF_RACK_CRIME_COUNTS_BY_YEAR,
)
from sitescore.plans.typed_views_sql import CHI_RACKS_TYPED, IN_BOX_EDGES, SF_CRIMES_TYPED, scored

SF_UPLOAD_SCORES = f"""
WITH {scored("sf_rack_counts", "text")}
SELECT address, location, larc_rank, robb_rank, veh_rank, avg_rank, score FROM scored
"""

CHI_UPLOAD_SCORES = f"""
WITH counts AS (SELECT address, rack_id AS site_id, larceny, robbery, vehicle FROM chi_rack_counts),
{scored("counts", "text")}
SELECT address, site_id, larc_rank, robb_rank, veh_rank, avg_rank, score FROM scored
"""

SF_UPLOAD_SCORES_NUMERIC = f"""
WITH {scored("sf_rack_counts", "numeric")}
SELECT address, location, larceny, robbery, vehicle, larc_rank, robb_rank, veh_rank, avg_rank, score FROM scored
"""

CHI_UPLOAD_SCORES_NUMERIC = f"""
WITH counts AS (SELECT address, rack_id AS site_id, larceny, robbery, vehicle FROM chi_rack_counts),
{scored("counts", "numeric")}
SELECT address, site_id, avg_rank, score FROM scored
"""

SF_SCORE_ORDER_COMPARISON = f"""
WITH t AS (
  WITH {scored("sf_rack_counts", "text")} SELECT * FROM scored
), n AS (
  WITH {scored("sf_rack_counts", "numeric")} SELECT * FROM scored
),
tt AS (SELECT DISTINCT address, location, larceny, robbery, vehicle, score AS score_text FROM t),
nn AS (SELECT DISTINCT address, location, larceny, robbery, vehicle, score AS score_numeric FROM n)
SELECT tt.address, tt.location, tt.larceny, tt.robbery, tt.vehicle, score_text, score_numeric,
       score_text - score_numeric AS difference
FROM tt JOIN nn USING (address, location, larceny, robbery, vehicle)
"""


def _safety(counts_sql: str, key: str) -> str:
    return f"""
WITH counts AS ({counts_sql}),
{scored("counts", "numeric")}
SELECT {key}, larceny, robbery, vehicle, avg_rank, score FROM scored
"""


SF_RACK_SAFETY_SCORES = _safety(SF_COUNTS_AT_LEAST_3_SPACES, "address, name")

CHI_RACK_SAFETY_SCORES = _safety(CHI_COUNTS_AT_LEAST_5_INSTALLS, "site_id, address")

SF_TOP_RACKS_BY_LARCENY = """
SELECT address, location, larceny, rank FROM (
  SELECT address, location, larceny, CAST(rank() OVER (ORDER BY larceny DESC) AS BIGINT) AS rank
  FROM sf_rack_counts
) WHERE rank <= 10
"""

_CHI_RACK_SCORES = f"""
WITH counts AS (SELECT address, rack_id AS site_id, larceny, robbery, vehicle FROM chi_rack_counts),
{scored("counts", "text")},
per_rack AS (SELECT site_id, min(score) AS score FROM scored GROUP BY site_id),
{CHI_RACKS_TYPED},
rack_scores AS (
  SELECT p.site_id, p.score, r.comm_name FROM per_rack p JOIN chi_racks_typed r ON p.site_id = r.site_id
)
"""

CHI_SCORES_BY_COMMUNITY = f"""
{_CHI_RACK_SCORES}
SELECT comm_name, count(*) AS racks, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM rack_scores GROUP BY comm_name
"""

CHI_SAFEST_RACKS_PER_COMMUNITY = f"""
{_CHI_RACK_SCORES}
SELECT comm_name, position, site_id, score FROM (
  SELECT comm_name, site_id, score,
         CAST(row_number() OVER (PARTITION BY comm_name ORDER BY score DESC, site_id ASC) AS INTEGER) AS position
  FROM rack_scores
) WHERE position <= 3
"""

ALL_CITY_UPLOAD_SCORES = f"""
WITH sf AS (
  WITH {scored("sf_rack_counts", "text")} SELECT address, location, score FROM scored
), chi AS (
  WITH counts AS (SELECT address, rack_id AS site_id, larceny, robbery, vehicle FROM chi_rack_counts),
  {scored("counts", "text")} SELECT address, site_id, score FROM scored
)
SELECT 'sf' AS city, address || ',' || location AS site_key, address, score FROM sf
UNION ALL
SELECT 'chi' AS city, CAST(site_id AS VARCHAR) AS site_key, address, score FROM chi
"""

RANK_COUNTS_TEXT = f"""
WITH {scored("sf_rack_counts", "text")}
SELECT address, location, larceny, robbery, vehicle, larc_rank, robb_rank, veh_rank FROM ranked
"""

SF_RACK_SCORE_HISTORY = f"""
WITH counts AS ({SF_RACK_CRIME_COUNTS_BY_YEAR}),
ranked AS (
  SELECT *,
         CAST(rank() OVER (PARTITION BY year ORDER BY larceny DESC) AS BIGINT) AS larc_rank,
         CAST(rank() OVER (PARTITION BY year ORDER BY robbery DESC) AS BIGINT) AS robb_rank,
         CAST(rank() OVER (PARTITION BY year ORDER BY vehicle DESC) AS BIGINT) AS veh_rank
  FROM counts
),
averaged AS (SELECT *, (larc_rank + robb_rank + veh_rank) / 3::DOUBLE AS avg_rank FROM ranked)
SELECT address, name, year, larceny, robbery, vehicle, avg_rank,
       avg_rank * 10::DOUBLE / (max(avg_rank) OVER (PARTITION BY year)) AS score
FROM averaged
"""

CHI_RACK_SCORE_HISTORY = f"""
WITH counts AS ({CHI_RACK_CRIME_COUNTS_BY_YEAR}),
ranked AS (
  SELECT *,
         CAST(rank() OVER (PARTITION BY year ORDER BY larceny DESC) AS BIGINT) AS larc_rank,
         CAST(rank() OVER (PARTITION BY year ORDER BY robbery DESC) AS BIGINT) AS robb_rank,
         CAST(rank() OVER (PARTITION BY year ORDER BY vehicle DESC) AS BIGINT) AS veh_rank
  FROM counts
),
averaged AS (SELECT *, (larc_rank + robb_rank + veh_rank) / 3::DOUBLE AS avg_rank FROM ranked)
SELECT site_id, address, year, larceny, robbery, vehicle, avg_rank,
       avg_rank * 10::DOUBLE / (max(avg_rank) OVER (PARTITION BY year)) AS score
FROM averaged
"""

SF_RACK_EXPOSURE_PERCENTILES = f"""
WITH shares AS (
  SELECT address, name,
         100.0 * (RANK() OVER (ORDER BY larceny) - 1) / COUNT(*) OVER () AS larceny_pct,
         100.0 * (RANK() OVER (ORDER BY robbery) - 1) / COUNT(*) OVER () AS robbery_pct,
         100.0 * (RANK() OVER (ORDER BY vehicle) - 1) / COUNT(*) OVER () AS vehicle_pct
  FROM ({SF_COUNTS_KEEP_EMPTY})
)
SELECT *, (larceny_pct + robbery_pct + vehicle_pct) / 3 AS exposure FROM shares
"""

SF_CAR_PARKING_SAFETY_SCORES = f"""
WITH {SF_CRIMES_TYPED},
places AS (
  SELECT lat, lon, MIN(address) AS address FROM sf_incidents
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 90 GROUP BY lat, lon
),
offenses AS (
  SELECT lat, lon,
         CAST(description IN ('STOLEN AUTOMOBILE', 'STOLEN TRUCK') AS INT) AS stolen,
         CAST(description LIKE '% FROM %LOCKED AUTO' AS INT) AS broken_into,
         CAST(description = 'MALICIOUS MISCHIEF, VANDALISM OF VEHICLES' AS INT) AS vandalized
  FROM sf_incidents WHERE incident_date > DATE '2013-01-01'
),
counts AS (
  SELECT s.lat, s.lon, s.address, COALESCE(SUM(i.stolen), 0)::BIGINT AS stolen,
         COALESCE(SUM(i.broken_into), 0)::BIGINT AS broken_into, COALESCE(SUM(i.vandalized), 0)::BIGINT AS vandalized
  FROM places s LEFT JOIN offenses i ON {IN_BOX_EDGES}
  GROUP BY s.lat, s.lon, s.address
),
ranked AS (
  SELECT *, (RANK() OVER (ORDER BY stolen DESC) + RANK() OVER (ORDER BY broken_into DESC)
             + RANK() OVER (ORDER BY vandalized DESC)) / 3.0::DOUBLE AS avg_rank
  FROM counts
)
SELECT *, avg_rank * 10 / MAX(avg_rank) OVER () AS score FROM ranked
"""
