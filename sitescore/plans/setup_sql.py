"""Reference SQL (DuckDB) for the quick setup, straight from the exports."""

from sitescore.plans.typed_views_sql import CHI_RACKS_TYPED, SF_RACKS_TYPED, scored

QUICK_DATA_SETUP = f"""
WITH {SF_RACKS_TYPED}, {CHI_RACKS_TYPED},
sf_lowest AS (
  SELECT address, location AS name, min(score) AS score
  FROM (WITH {scored("sf_rack_counts", "text")} SELECT * FROM scored) GROUP BY address, location
),
chi_lowest AS (
  SELECT rack_id AS site_id, min(score) AS score
  FROM (WITH {scored("chi_rack_counts", "text")} SELECT * FROM scored) GROUP BY rack_id
)
SELECT 'sf' AS city, CAST(NULL AS BIGINT) AS site_id, r.address, r.name,
       CASE WHEN r.lon IS NOT NULL THEN r.lat END AS lat, CASE WHEN r.lat IS NOT NULL THEN r.lon END AS lon, s.score
FROM sf_racks_typed r LEFT JOIN sf_lowest s ON r.address = s.address AND r.name = s.name
UNION ALL
SELECT 'chi', r.site_id, r.address, NULL, r.lat, r.lon, s.score
FROM chi_racks_typed r LEFT JOIN chi_lowest s ON r.site_id = s.site_id
"""
