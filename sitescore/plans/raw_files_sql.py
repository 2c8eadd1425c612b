"""DuckDB SQL for the jobs on raw CSV text, over the tables they are made from."""

SF_CRIME_EXPOSURE_BY_PLACEMENT = r"""
WITH rated AS (
  SELECT COALESCE(r.placement, '') AS placement,
         (SELECT [AVG(c.larceny), AVG(c.robbery), AVG(c.vehicle)] FROM sf_rack_counts c
          WHERE c.address = regexp_replace(r.address, '[^\x00-\x7F]', '', 'g')
            AND c.location = regexp_replace(r.location_name, '[^\x00-\x7F]', '', 'g')) AS means
  FROM sf_racks r
)
SELECT placement, COUNT(*) AS racks, COUNT(means[1]) AS counted,
       AVG(means[1]) AS larceny, AVG(means[2]) AS robbery, AVG(means[3]) AS vehicle
FROM rated GROUP BY placement
"""
