"""DuckDB CTEs that type the raw exports exactly as the Spark ingest does.

The reference SQL of each job starts from these, so a job and its SQL
agree on cleaning, date parsing, point extraction and CSV splitting, and
differ only in how the work is done (plain range joins and window ranks in
the SQL; grid joins and histogram ranks in Spark).
"""

SF_RACKS_TYPED = r"""
sf_racks_typed AS (
  SELECT regexp_replace(address, '[^\x00-\x7F]', '', 'g') AS address,
         regexp_replace(location_name, '[^\x00-\x7F]', '', 'g') AS name,
         spaces AS capacity,
         TRY_CAST(regexp_extract(location, '(?s)^.*\(\s*([-+]?[0-9]*\.?[0-9]+)\s*,\s*([-+]?[0-9]*\.?[0-9]+)\s*\)', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(location, '(?s)^.*\(\s*([-+]?[0-9]*\.?[0-9]+)\s*,\s*([-+]?[0-9]*\.?[0-9]+)\s*\)', 2) AS DOUBLE) AS lon
  FROM sf_racks
),
sf_sites AS (SELECT * FROM sf_racks_typed WHERE lat IS NOT NULL AND lon IS NOT NULL)
"""

SF_CRIMES_TYPED = r"""
sf_incidents AS (
  SELECT TRY_CAST(incident_num AS BIGINT) AS incident_id,
         pd_id,
         regexp_replace(category, '[^\x00-\x7F]', '', 'g') AS category,
         regexp_replace(descript, '[^\x00-\x7F]', '', 'g') AS description,
         CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS incident_date,
         CAST(year(CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS year,
         day_of_week,
         regexp_replace(pd_district, '[^\x00-\x7F]', '', 'g') AS district,
         regexp_replace(address, '[^\x00-\x7F]', '', 'g') AS address,
         y AS lat,
         x AS lon
  FROM sf_crimes
)
"""

CHI_RACKS_TYPED = r"""
chi_racks_typed AS (
  SELECT rack_id AS site_id,
         regexp_replace(address, '[^\x00-\x7F]', '', 'g') AS address,
         ward, comm, comm_name, tot_install AS capacity, lat, lon
  FROM chi_racks
)
"""

CHI_LINES_SPLIT = r"""
chi_lines_split AS (
  SELECT line_no, line, fields, len(fields) AS n_fields,
         CASE WHEN fields[1] = 'ID' THEN 'header'
              WHEN len(fields) <> 22 THEN 'field_count'
              WHEN fields[20] = '' OR fields[21] = '' THEN 'missing_coordinates' END AS reason
  FROM (
    SELECT line_no, line,
           list_transform(
             regexp_extract_all(regexp_replace(line, '[^\x00-\x7F]', '', 'g') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
             lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                       THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
    FROM chi_crime_lines
  )
),
chi_incidents AS (
  SELECT line_no,
         TRY_CAST(fields[1] AS BIGINT) AS incident_id,
         fields[4] AS block,
         fields[6] AS category,
         fields[7] AS description,
         fields[8] AS location_description,
         TRY_CAST(fields[18] AS INTEGER) AS year,
         TRY_CAST(fields[20] AS DOUBLE) AS lat,
         TRY_CAST(fields[21] AS DOUBLE) AS lon
  FROM chi_lines_split WHERE reason IS NULL
)
"""


def requests_of(city: str) -> str:
    """Distinct requests of one city with a point."""
    return rf"""
{city}_requests AS (
  SELECT DISTINCT request_id, lat, lon FROM score_requests
  WHERE city = '{city}' AND lat IS NOT NULL AND lon IS NOT NULL
)
"""


# Counting box tests of an incident (i) against a site (s): by the computed edges, and by distance.
IN_BOX_EDGES = r"""i.lat BETWEEN s.lat - 0.1::DOUBLE / 69.0 AND s.lat + 0.1::DOUBLE / 69.0
         AND i.lon BETWEEN s.lon - 0.1::DOUBLE / abs(cos(radians(s.lat)) * 69.0)
                       AND s.lon + 0.1::DOUBLE / abs(cos(radians(s.lat)) * 69.0)"""

IN_BOX = r"""abs(i.lat - s.lat) <= 0.1::DOUBLE / 69.0
         AND abs(i.lon - s.lon) <= 0.1::DOUBLE / abs(cos(radians(s.lat)) * 69.0)"""


def haversine(a: str, b: str) -> str:
    """Distance in miles between points ``a`` and ``b`` (table aliases)."""
    return rf"""(3956.0 * 2 * asin(sqrt(least(1.0,
      pow(sin(radians({a}.lat - {b}.lat) / 2), 2)
      + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({a}.lon - {b}.lon) / 2), 2)))))"""


def scored(counts: str, order: str) -> str:
    """Rank, average-rank and score columns over a counts relation."""
    def key(c: str) -> str:
        return f"CAST({c} AS VARCHAR)" if order == "text" else c

    return rf"""
ranked AS (
  SELECT *,
         CAST(rank() OVER (ORDER BY {key('larceny')} DESC) AS BIGINT) AS larc_rank,
         CAST(rank() OVER (ORDER BY {key('robbery')} DESC) AS BIGINT) AS robb_rank,
         CAST(rank() OVER (ORDER BY {key('vehicle')} DESC) AS BIGINT) AS veh_rank
  FROM {counts}
),
averaged AS (SELECT *, (larc_rank + robb_rank + veh_rank) / 3::DOUBLE AS avg_rank FROM ranked),
scored AS (SELECT *, avg_rank * 10::DOUBLE / (max(avg_rank) OVER ()) AS score FROM averaged)
"""
