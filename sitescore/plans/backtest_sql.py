"""Reference SQL (DuckDB) for the backtest: plain joins, window ranks and a correlation."""

from sitescore.plans.typed_views_sql import (
    CHI_LINES_SPLIT,
    CHI_RACKS_TYPED,
    IN_BOX,
    IN_BOX_EDGES,
    SF_CRIMES_TYPED,
    SF_RACKS_TYPED,
    scored,
)


def _city(city: str, sites: str, key: str, in_box: str, incidents: str, kinds: tuple[str, str, str]) -> tuple[str, str]:
    """Common tables of a city's counts, and the query of its two rows."""
    larceny, robbery, vehicle = kinds
    branches = []
    for order in ("numeric", "text"):
        branches.append(f"""
SELECT * FROM (
  WITH {scored(f"{city}_earlier", order)},
  pairs AS (
    SELECT score, coalesce(l.crimes, 0) AS crimes FROM scored s LEFT JOIN {city}_later l USING ({key})
  ),
  ranks AS (
    SELECT rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0::DOUBLE AS a,
           rank() OVER (ORDER BY crimes) + (count(*) OVER (PARTITION BY crimes) - 1) / 2.0::DOUBLE AS b
    FROM pairs
  )
  SELECT '{city}' AS city, '{order}' AS ordering, count(*) AS sites,
         CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
  FROM ranks
)""")
    tables = f"""
{city}_near AS (
  SELECT {", ".join(f"s.{k.strip()}" for k in key.split(","))}, i.category, i.year
  FROM ({sites}) s JOIN ({incidents}) i ON {in_box}
),
{city}_earlier AS (
  SELECT {key}, count_if(category = '{larceny}') AS larceny, count_if(category = '{robbery}') AS robbery,
         count_if(category = '{vehicle}') AS vehicle
  FROM {city}_near WHERE year < 2016 GROUP BY {key}
),
{city}_later AS (SELECT {key}, count(*) AS crimes FROM {city}_near WHERE year = 2016 GROUP BY {key})"""
    return tables, " UNION ALL ".join(branches)


_SF_KINDS = ("LARCENY/THEFT", "ROBBERY", "VEHICLE THEFT")
_CHI_KINDS = ("THEFT", "ROBBERY", "MOTOR VEHICLE THEFT")

_SF_TABLES, _SF_ROWS = _city(
    "sf", "SELECT * FROM sf_sites WHERE capacity >= 3", "address, name", IN_BOX_EDGES,
    f"SELECT * FROM sf_incidents WHERE incident_date > DATE '2013-01-01' AND category IN {_SF_KINDS}", _SF_KINDS,
)
_CHI_TABLES, _CHI_ROWS = _city(
    "chi", "SELECT * FROM chi_racks_typed WHERE capacity >= 5", "site_id, address", IN_BOX,
    f"SELECT * FROM chi_incidents WHERE year > 2013 AND category IN {_CHI_KINDS}", _CHI_KINDS,
)

SAFETY_SCORE_BACKTEST = f"""
WITH {SF_RACKS_TYPED}, {SF_CRIMES_TYPED}, {CHI_RACKS_TYPED}, {CHI_LINES_SPLIT}, {_SF_TABLES}, {_CHI_TABLES}
{_SF_ROWS} UNION ALL {_CHI_ROWS}
"""
