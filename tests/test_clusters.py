"""Proximity clusters equal a brute-force union-find over all rack pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sitescore.operators.spatial import within_miles
from sitescore.plans import clusters
from sitescore.plans.typed_views_sql import CHI_RACKS_TYPED, SF_RACKS_TYPED, haversine
from tests.frames import duckdb_rows


def _components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_chi_clusters_match_union_find(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
    WITH {CHI_RACKS_TYPED}, s AS (SELECT * FROM chi_racks_typed WHERE lat IS NOT NULL AND lon IS NOT NULL)
    SELECT a.site_id, b.site_id FROM s a CROSS JOIN s b WHERE {haversine("a", "b")} <= 0.1
    """
    _, pairs = duckdb_rows(data_dir, sql)
    _, nodes = duckdb_rows(data_dir, f"WITH {CHI_RACKS_TYPED} SELECT site_id FROM chi_racks_typed WHERE lat IS NOT NULL AND lon IS NOT NULL")
    want = _components([n[0] for n in nodes], pairs)
    got = {r["site_id"]: (r["cluster_id"], r["size"]) for r in clusters.chi_rack_proximity_clusters(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_sf_clusters_match_union_find(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes_sql = f"WITH {SF_RACKS_TYPED} SELECT DISTINCT address, name, lat, lon FROM sf_sites"
    _, nodes = duckdb_rows(data_dir, nodes_sql)
    sql = f"""
    WITH {SF_RACKS_TYPED}, s AS (SELECT DISTINCT address, name, lat, lon FROM sf_sites)
    SELECT a.address, a.name, a.lat, a.lon, b.address, b.name, b.lat, b.lon
    FROM s a CROSS JOIN s b WHERE {haversine("a", "b")} <= 0.1
    """
    _, rows = duckdb_rows(data_dir, sql)
    pairs = [(tuple(r[:4]), tuple(r[4:])) for r in rows]
    want = _components([tuple(n) for n in nodes], pairs)
    got = {
        (r["address"], r["name"], r["lat"], r["lon"]): ((r["cluster_address"], r["cluster_name"]), r["size"])
        for r in clusters.sf_rack_proximity_clusters(spark, data_dir).collect()
    }
    assert set(got) == set(want)
    for node, (least, size) in want.items():
        assert got[node] == ((least[0], least[1]), size)


@pytest.mark.parametrize("lat, lon, spread", [(37.77, -122.42, 0.01), (0.0, 179.999, 0.01), (-70.0, 10.0, 0.02), (89.995, 0.0, 0.01)])
def test_clusters_of_crowded_points_match_union_find(spark, lat, lon, spread):
    draw = random.Random(7)
    rows = [(i, lat + draw.uniform(-spread, spread) / 2, lon + draw.uniform(-spread, spread) * 2) for i in range(150)]
    rows += [(150 + i, *rows[0][1:]) for i in range(50)]
    nodes = spark.createDataFrame(rows, "id long, lat double, lon double")
    a, b = nodes.toDF("a", "lat_a", "lon_a"), nodes.toDF("b", "lat_b", "lon_b")
    near = within_miles(a, b, point_lat="lat_a", point_lon="lon_a", site_lat="lat_b", site_lon="lon_b", miles=0.05)
    want = _components([r[0] for r in rows], [(r["a"], r["b"]) for r in near.collect()])
    got = {r["id"]: r["label"] for r in clusters.proximity_clusters(nodes, 0.05).collect()}
    assert got == {i: least for i, (least, _) in want.items()}


def test_racks_at_one_place_make_no_pairs(spark):
    places = spark.range(200_000).select("id", F.lit(37.77).alias("lat"), F.lit(-122.42).alias("lon"))
    assert clusters.proximity_clusters(places).where("label = 0").count() == 200_000
