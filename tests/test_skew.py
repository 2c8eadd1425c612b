"""Crowded keys, groups and cells are split, and results stay the same."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitescore.operators import components
from sitescore.operators.components import connected_components
from sitescore.operators.counting import box_pairs
from sitescore.operators.skew import PART, crowded_keys, crowded_pairs, dealt, repeated
from sitescore.operators.spatial import within_miles
from sitescore.session import cut_lineage


def test_no_part_gets_more_than_a_task_share(spark):
    many = spark.range(8000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 1000).alias("k"))
    few = many.select("k", (F.col("k") * 2).alias("double")).distinct()
    crowded = crowded_keys(many, ["k"])
    spread = dealt(many, crowded, ["k"])
    share = 8000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread.groupBy("k", PART).count().agg(F.max("count")).first()[0] <= share * 1.1
    joined = spread.join(repeated(few, crowded, ["k"]), ["k", PART])
    assert joined.count() == 8000 and joined.where("double != 2 * k").count() == 0


def test_no_part_makes_more_pairs_than_a_task_share(spark):
    many = spark.range(8000).select("id", (F.col("id") % 100).alias("k"))
    few = spark.range(199).select(F.greatest(F.lit(0), F.col("id") - 99).alias("k"), F.col("id").alias("other"))  # key 0 has 100 rows
    crowded = crowded_pairs(many, few, ["k"])
    joined = dealt(many, crowded, ["k"]).join(repeated(few, crowded, ["k"]), ["k", PART])
    assert joined.select("id", "other").distinct().count() == joined.count() == 80 * 199
    share = 80 * 199 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert joined.groupBy("k", PART).count().agg(F.max("count")).first()[0] <= share


def test_pairs_of_one_file_and_one_place_are_made_by_all_tasks(spark):
    crimes = [(i // 2, "ROBBERY", 37.75, -122.42) for i in range(4_000)]  # every row twice
    odd = [(None, None, 37.75, -122.42), (-1, "ROBBERY", None, -122.42), (-2, "ROBBERY", 37.75, float("nan")), (-3, "ROBBERY", 37.8, -122.42)]
    incidents = spark.createDataFrame(crimes + odd, "pd_id long, category string, lat double, lon double").coalesce(1)
    sites = spark.createDataFrame([("1 A ST", None, 37.75, -122.42), ("1 A ST", "B", 37.7501, -122.42)], "address string, name string, lat double, lon double")
    pairs = box_pairs(sites, incidents, site_cols=["address", "name"], incident_cols=["pd_id", "category"])

    want = Counter(("1 A ST", name, pd_id, kind) for pd_id, kind, *_ in [*crimes, odd[0]] for name in (None, "B"))
    shuffled = box_pairs(sites, incidents, site_cols=["address", "name"], incident_cols=["pd_id", "category"], broadcast_limit=0)
    assert Counter(tuple(r) for r in pairs.collect()) == Counter(tuple(r) for r in shuffled.collect()) == want
    loads = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert max(loads) <= 1.5 * 8_002 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_component_around_a_hub_and_chains(spark):
    rng = random.Random(1)
    links = [(500, i) for i in range(501, 900)] + [(i, i + 1) for i in range(100, 140)] + [(900, 100)]
    rng.shuffle(links)
    nodes = spark.range(1000).select("id")
    got = {r["id"]: r["label"] for r in connected_components(nodes, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {i: 500 if 500 <= i < 900 else 100 if 100 <= i <= 140 or i == 900 else i for i in range(1000)}
    assert connected_components(nodes.limit(0), spark.createDataFrame([], "src long, dst long")).count() == 0


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_pairs_across_the_line_where_longitudes_meet(spark, broadcast_limit):
    places = [(1, 10.0, 179.999), (2, 10.0, -179.999), (3, 10.0, 180.0), (4, 10.0, -180.0), (5, 10.0, 0.0), (6, 10.0, 179.99)]
    points = spark.createDataFrame(places, "p long, p_lat double, p_lon double")
    sites = spark.createDataFrame(places, "s long, s_lat double, s_lon double")
    found = within_miles(
        points, sites, point_lat="p_lat", point_lon="p_lon", site_lat="s_lat", site_lon="s_lon", miles=0.25, broadcast_limit=broadcast_limit
    )
    near = {(a, b) for a in range(1, 5) for b in range(1, 5)} | {(5, 5), (6, 6)}
    assert sorted((r["p"], r["s"]) for r in found.collect()) == sorted(near)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: stored.append(1) or cut_lineage(df))
    ids = random.Random(5).sample(range(1_600), 1_600)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    labels = components.connected_components(spark.range(1_600), chain)
    assert labels.where("label = 0").count() == 1_600
    assert len(stored) <= 2 + 2 * 15  # two tables at first, then two in each round
