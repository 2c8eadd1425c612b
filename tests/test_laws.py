"""Laws the jobs promise, checked on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitescore.functions import strip_non_ascii
from sitescore.plans import ingest, scores
from sitescore.sources import Exports

TABLES = ["sf01", "odd"]


@pytest.mark.parametrize("tables", TABLES)
@pytest.mark.parametrize(
    "job",
    [scores.sf_upload_scores, scores.chi_upload_scores, scores.sf_upload_scores_numeric, scores.sf_rack_safety_scores],
    ids=lambda f: f.__name__,
)
def test_scores_lie_in_zero_to_ten_and_peak_at_ten(spark, request, tables, job):
    values = [r["score"] for r in job(spark, request.getfixturevalue(tables)).select("score").collect()]
    assert values and all(0 < v <= 10 + 1e-12 for v in values)
    assert max(values) == pytest.approx(10.0)


@pytest.mark.parametrize("tables", TABLES)
def test_fewer_crimes_never_score_lower(spark, request, tables):
    rows = scores.sf_upload_scores_numeric(spark, request.getfixturevalue(tables)).collect()
    for a in rows:
        for b in rows:
            if a["larceny"] <= b["larceny"] and a["robbery"] <= b["robbery"] and a["vehicle"] <= b["vehicle"]:
                assert a["score"] >= b["score"] - 1e-12


@pytest.mark.parametrize("tables", TABLES)
def test_identical_count_rows_get_identical_scores(spark, request, tables):
    rows = scores.sf_upload_scores(spark, request.getfixturevalue(tables)).collect()
    seen = {}
    raw = Exports(spark, request.getfixturevalue(tables)).sf_rack_counts.collect()
    assert len(rows) == len(raw)
    for r in rows:
        key = (r["address"], r["location"], r["larc_rank"], r["robb_rank"], r["veh_rank"])
        seen.setdefault(key, set()).add(r["score"])
    assert all(len(v) == 1 for v in seen.values())


@pytest.mark.parametrize("tables", TABLES)
def test_rack_ingest_laws(spark, request, tables):
    data = request.getfixturevalue(tables)
    racks = ingest.sf_ingest_racks(spark, data)
    assert racks.count() == Exports(spark, data).sf_racks.count()
    assert racks.where(F.col("lat").isNull() != F.col("lon").isNull()).count() == 0
    ascii_only = F.col("address").rlike(r"^[\x00-\x7F]*$") & F.col("name").rlike(r"^[\x00-\x7F]*$")
    assert racks.where(~ascii_only).count() == 0
    twice = racks.where(
        (strip_non_ascii("address") != F.col("address")) | (strip_non_ascii("name") != F.col("name"))
    )
    assert twice.count() == 0


@pytest.mark.parametrize("tables", TABLES)
def test_crime_ingest_keeps_every_row_and_types_dates(spark, request, tables):
    data = request.getfixturevalue(tables)
    incidents = ingest.sf_ingest_crimes(spark, data)
    assert incidents.count() == Exports(spark, data).sf_crimes.count()
    assert incidents.where(F.col("incident_date").isNull() != F.col("year").isNull()).count() == 0


@pytest.mark.parametrize("tables", TABLES)
def test_every_line_is_either_typed_or_quarantined(spark, request, tables):
    data = request.getfixturevalue(tables)
    typed = ingest.chi_ingest_crimes(spark, data)
    quarantined = ingest.chi_rejected_crime_lines(spark, data)
    lines = Exports(spark, data).chi_crime_lines
    assert typed.count() + quarantined.count() == lines.count()
    assert typed.join(quarantined, "line_no").count() == 0


@pytest.mark.parametrize("tables", TABLES)
def test_rack_ids_survive_ingest(spark, request, tables):
    data = request.getfixturevalue(tables)
    typed = sorted(r["site_id"] for r in ingest.chi_ingest_racks(spark, data).collect())
    raw = sorted(r["rack_id"] for r in Exports(spark, data).chi_racks.collect())
    assert typed == raw
