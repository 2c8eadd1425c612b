"""Choosing places one after another, always the one that serves the most.

The choice looks sequential, but most of it is not: a place that beats every
other place with which it shares an open request is chosen sooner or later,
whatever happens elsewhere, and serves just what it would serve now. So each
round takes all such places at once. What a place can serve only falls, hence
the order of the choices is the order of what they serve.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.operators.spatial import within_miles
from sitescore.session import cut_lineage

PLACE = ["city", "lat", "lon"]
SPOT = ["city", "r_lat", "r_lon"]


def places_to_serve_all(spots: DataFrame, miles: float) -> DataFrame:
    """The places that serve every request, in the order in which they are chosen.

    spots: ``city``, ``lat``, ``lon`` and ``n``, the number of requests at that
    point; each point once. A place is one of the spots and serves those of its
    city within ``miles``. Equal places are taken by least lat, then least lon.
    Returns ``city``, ``position``, ``lat``, ``lon``, ``served``.
    """
    requests = spots.select("city", F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "n")
    places = spots.select(F.col("city").alias("_city"), "lat", "lon")
    reach = within_miles(requests, places, point_lat="r_lat", point_lon="r_lon", site_lat="lat", site_lon="lon", miles=miles)
    reach = cut_lineage(reach.where("city = _city").select(*SPOT, "lat", "lon", "n"))

    chosen = []
    while not reach.isEmpty():
        serves = reach.groupBy(*PLACE).agg(F.sum("n").alias("served"))
        merit = F.struct("served", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west"))
        rated = cut_lineage(reach.join(serves, PLACE).withColumn("merit", merit))
        best = rated.groupBy(*SPOT).agg(F.max("merit").alias("best"))
        unbeaten = F.every(F.col("merit") == F.col("best"))
        picks = rated.join(best, SPOT).groupBy(*PLACE).agg(unbeaten.alias("unbeaten"), F.first("served").alias("served"))
        picks = cut_lineage(picks.where("unbeaten").drop("unbeaten"))
        chosen.append(picks)
        served = reach.join(picks, PLACE, "left_semi").select(*SPOT).distinct()
        reach = cut_lineage(reach.join(served, SPOT, "left_anti").select(*reach.columns))

    if not chosen:
        return spots.select("city", F.lit(1).alias("position"), "lat", "lon", F.col("n").alias("served")).limit(0)
    in_order = Window.partitionBy("city").orderBy(F.desc("served"), "lat", "lon")
    plan = reduce(DataFrame.unionByName, chosen).withColumn("position", F.row_number().over(in_order))
    return plan.select("city", "position", "lat", "lon", "served")
