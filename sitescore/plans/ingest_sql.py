"""Reference SQL (DuckDB) for the ingest jobs."""

from sitescore.plans.typed_views_sql import CHI_LINES_SPLIT, CHI_RACKS_TYPED, SF_CRIMES_TYPED, SF_RACKS_TYPED

SF_INGEST_RACKS = f"WITH {SF_RACKS_TYPED} SELECT * FROM sf_racks_typed"

SF_INGEST_CRIMES = f"WITH {SF_CRIMES_TYPED} SELECT * FROM sf_incidents"

CHI_INGEST_RACKS = f"WITH {CHI_RACKS_TYPED} SELECT * FROM chi_racks_typed"

CHI_INGEST_CRIMES = f"WITH {CHI_LINES_SPLIT} SELECT * FROM chi_incidents"

CHI_REJECTED_CRIME_LINES = f"""
WITH {CHI_LINES_SPLIT}
SELECT line_no, reason, CAST(n_fields AS INTEGER) AS fields, line FROM chi_lines_split WHERE reason IS NOT NULL
"""
