"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest

from sitescore.plans import quality, quality_sql, scores, scores_sql
from tests.frames import duckdb_rows


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_distinct_incidents_by_district_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r["district"]: r["incidents"] for r in quality.sf_distinct_incidents_by_district_approx(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, quality_sql.SF_DISTINCT_INCIDENTS_BY_DISTRICT_EXACT)
    want = dict(exact)
    assert set(got) == set(want)
    for district, n in want.items():
        if n < 100:
            assert got[district] == n
        else:
            assert abs(got[district] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_distinct_blocks_by_year_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r["year"]: r["blocks"] for r in quality.chi_distinct_blocks_by_year_approx(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, quality_sql.CHI_DISTINCT_BLOCKS_BY_YEAR_EXACT)
    want = dict(exact)
    assert set(got) == set(want)
    for year, n in want.items():
        assert abs(got[year] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_score_deciles_have_rank_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r["p"]: r["score"] for r in scores.sf_score_percentiles_approx(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, scores_sql.SF_UPLOAD_SCORES)
    values = sorted(r[-1] for r in rows)
    n = len(values)
    assert sorted(got) == list(range(10, 100, 10))
    for p, score in got.items():
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - score) <= 1e-12]
        assert ranks, f"decile {p} value {score} is not a score"
        target = p / 100 * n
        assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)
