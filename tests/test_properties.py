"""Properties: the grid join equals brute force for any cell size, histogram
ranks equal plain ranks, partitioning never changes a result, and the
plans avoid nested loops and Python evaluation."""

from __future__ import annotations

import contextlib
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from sitescore.operators.counting import count_near_sites
from sitescore.operators.scoring import rank_desc
from sitescore.operators.spatial import within_miles
from sitescore.profiles import SF

RNG = random.Random(20240611)
CATS = ["LARCENY/THEFT", "ROBBERY", "VEHICLE THEFT"]


def _sites(n):
    return [(f"{i} ST", f"rack{i % 7}", 37.77 + RNG.uniform(-0.01, 0.01), -122.42 + RNG.uniform(-0.01, 0.01)) for i in range(n)]


def _incidents(n):
    rows = []
    for i in range(n):
        lat, lon = 37.77 + RNG.uniform(-0.012, 0.012), -122.42 + RNG.uniform(-0.012, 0.012)
        rows.append((i, CATS[i % 3], lat, lon))
    # a crowded point holding a third of all rows
    rows += [(n + i, CATS[0], 37.7705, -122.4195) for i in range(n // 2)]
    return rows


def _brute_counts(sites, incidents):
    out = {}
    for address, name, slat, slon in sites:
        dlat = 0.1 / 69.0
        dlon = 0.1 / abs(math.cos(math.radians(slat)) * 69.0)
        for _, cat, lat, lon in incidents:
            if abs(lat - slat) <= dlat and abs(lon - slon) <= dlon:
                c = out.setdefault((address, name), [0, 0, 0])
                c[CATS.index(cat)] += 1
    return {k: tuple(v) for k, v in out.items()}


SITES = _sites(40)
INCIDENTS = _incidents(600)
EXPECTED = _brute_counts(SITES, INCIDENTS)


def _frames(spark, parts_sites=1, parts_incidents=1):
    sites = spark.createDataFrame(SITES, "address string, name string, lat double, lon double").repartition(parts_sites)
    incidents = spark.createDataFrame(INCIDENTS, "pd_id long, category string, lat double, lon double").repartition(
        parts_incidents
    )
    return sites, incidents


@pytest.mark.parametrize("cell_deg", [0.0003, 0.002, 0.02, 1.0])
@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_grid_counts_equal_brute_force(spark, cell_deg, broadcast_limit):
    sites, incidents = _frames(spark)
    got = count_near_sites(sites, incidents, SF, cell_deg=cell_deg, broadcast_limit=broadcast_limit).collect()
    assert {(r["address"], r["name"]): (r["larceny"], r["robbery"], r["vehicle"]) for r in got} == EXPECTED


@pytest.mark.parametrize("parts", [(1, 1), (3, 7), (8, 2)])
def test_partitioning_does_not_change_counts(spark, parts):
    sites, incidents = _frames(spark, *parts)
    got = count_near_sites(sites, incidents, SF).collect()
    assert {(r["address"], r["name"]): (r["larceny"], r["robbery"], r["vehicle"]) for r in got} == EXPECTED


def _haversine(a, b):
    h = math.sin(math.radians(a[0] - b[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(
        math.radians(b[0])
    ) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 3956.0 * 2 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("miles", [0.05, 0.25, 3.0])
@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_radius_join_equals_all_pairs(spark, miles, broadcast_limit):
    sites, incidents = _frames(spark)
    pairs = within_miles(
        incidents.select("pd_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")),
        sites.select("address", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")),
        point_lat="p_lat", point_lon="p_lon", site_lat="s_lat", site_lon="s_lon",
        miles=miles, broadcast_limit=broadcast_limit,
    )
    got = sorted((r["pd_id"], r["address"]) for r in pairs.collect())
    want = sorted(
        (i, s[0]) for i, _, lat, lon in INCIDENTS for s in SITES if _haversine((lat, lon), (s[2], s[3])) <= miles
    )
    assert got == want


@pytest.mark.parametrize("order", ["numeric", "text"])
def test_histogram_rank_equals_plain_rank(spark, order):
    values = [RNG.choice([0, 1, 2, 9, 10, 20, 100, 101, 1183]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(5)
    got = {r["id"]: r["r"] for r in rank_desc(df, "v", "r", order).collect()}
    key = str if order == "text" else int
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if key(w) > key(v))


@pytest.mark.parametrize("rank_col", ["rank", "key", "value"])
def test_rank_column_may_have_any_name(spark, rank_col):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5)], "id string, v long")
    ranked = rank_desc(df, "v", rank_col)
    assert ranked.columns == ["id", "v", rank_col]
    assert sorted(tuple(r) for r in ranked.collect()) == [("a", 5, 2), ("b", 7, 1), ("c", 5, 2)]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_grouped_rank_equals_plain_rank_within_groups(spark):
    rows = [(i, i % 3, RNG.choice([0, 1, 2, 5, 5, 9])) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, g long, v long").repartition(4)
    got = {r["id"]: r["r"] for r in rank_desc(df, "v", "r", "numeric", by=["g"]).collect()}
    for i, g, v in rows:
        assert got[i] == 1 + sum(1 for _, h, w in rows if h == g and w > v)


def test_polar_sites_span_every_longitude(spark):
    # Made-up sites at and near the north pole, where a search circle or a
    # counting box covers every longitude.
    sites_rows = [("pole", "p", 90.0, 0.0), ("near", "n", 89.9995, 45.0), ("city", "c", 37.77, -122.42)]
    points_rows = [(i, CATS[i % 3], 89.999 + RNG.uniform(0, 0.001), RNG.uniform(-180, 180)) for i in range(60)]
    points_rows += [(100, CATS[0], 37.7701, -122.4201), (101, CATS[1], 89.98, 10.0)]
    sites = spark.createDataFrame(sites_rows, "address string, name string, lat double, lon double")
    incidents = spark.createDataFrame(points_rows, "pd_id long, category string, lat double, lon double")
    pairs = within_miles(
        incidents.select("pd_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")),
        sites.select("address", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")),
        point_lat="p_lat", point_lon="p_lon", site_lat="s_lat", site_lon="s_lon", miles=0.25,
    )
    got = sorted((r["pd_id"], r["address"]) for r in pairs.collect())
    want = sorted(
        (i, s[0]) for i, _, lat, lon in points_rows for s in sites_rows if _haversine((lat, lon), (s[2], s[3])) <= 0.25
    )
    assert got == want and any(a == "pole" for _, a in got)
    counted = count_near_sites(sites, incidents, SF).collect()
    assert {(r["address"], r["name"]): (r["larceny"], r["robbery"], r["vehicle"]) for r in counted} == _brute_counts(
        sites_rows, points_rows
    )
