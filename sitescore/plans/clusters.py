"""Rack proximity clusters: racks chained within 0.1 mile of each other.

Near-duplicate racks (the same rack listed twice with slightly different
points, or neighbouring racks pooled under one key) show up as clusters;
merging them before scoring keeps one place from counting twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescore.functions import haversine_miles
from sitescore.functions.geo import EARTH_RADIUS_MILES
from sitescore.operators.components import connected_components
from sitescore.operators.spatial import within_miles
from sitescore.profiles import BOX_MILES
from sitescore.session import cut_lineage
from sitescore.sources import Exports, chi_sites_with_points, sf_sites_with_points

#: Patches along each side of a block.
PATCHES = 4


def _patches(nodes: DataFrame, miles: float) -> DataFrame:
    """``nodes`` with ``block`` and ``patch``, the least id of each.

    All points of a block lie within ``miles`` of each other. A block has 4 x 4 patches.
    """
    high = 0.7 * math.degrees(miles / EARTH_RADIUS_MILES)
    band = F.floor(F.col("lat") / F.lit(high))
    # a degree of longitude is widest at the edge nearer to the equator
    wide = F.lit(high) / F.cos(F.radians(F.least(F.abs(band), F.abs(band + 1)) * F.lit(high)))
    # beside the poles and beyond, every point is a block
    plain = F.abs("lat") < 89.0

    def cell(parts: int) -> Column:
        row, column = F.floor(F.col("lat") * parts / F.lit(high)), F.floor(F.col("lon") * parts / wide)
        return F.struct(F.when(plain, row.cast("double")).otherwise(F.col("lat")), F.when(plain, column.cast("double")).otherwise(F.col("lon")))

    cells = nodes.select("id", "lat", "lon", plain.alias("_plain"), cell(1).alias("_block"), cell(PATCHES).alias("_patch"))
    block = ["_plain", "_block"]
    patches = cells.groupBy(*block, "_patch").agg(F.min("id").alias("patch"))
    patches = patches.withColumn("block", F.min("patch").over(Window.partitionBy(*block)))
    return cells.join(patches, [*block, "_patch"]).select("id", "lat", "lon", "block", "patch")


def proximity_clusters(nodes: DataFrame, miles: float = BOX_MILES) -> DataFrame:
    """Least id of the nodes chained to each node by steps of at most ``miles`` (haversine).

    nodes: ``id`` (long), ``lat``, ``lon``. Returns ``id``, ``label``.

    Racks stand close together, so pairs grow with the square of their number.
    Instead, nodes of one block belong together at once, and blocks are linked by
    one node of each patch. Only where that leaves neighbouring patches apart
    are all their points compared.
    """
    nodes = cut_lineage(_patches(nodes, miles))
    heads = nodes.where("id = patch")
    reach = miles * (1 + 2 / PATCHES)
    pairs = within_miles(
        heads.select(F.col("patch").alias("patch_a"), F.col("block").alias("src"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")),
        heads.select(F.col("patch").alias("patch_b"), F.col("block").alias("dst"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")),
        point_lat="p_lat", point_lon="p_lon", site_lat="s_lat", site_lon="s_lon", miles=reach,
    )
    pairs = cut_lineage(pairs.where("src < dst").select("patch_a", "patch_b", "src", "dst", "distance"))
    linked = pairs.where(F.col("distance") <= F.lit(miles)).select("src", "dst")
    blocks = connected_components(nodes.select(F.col("block").alias("id")).distinct(), linked)

    src, dst = [blocks.select(F.col("id").alias(c), F.col("label").alias(f"{c}_label")) for c in ("src", "dst")]
    apart = pairs.join(src, "src").join(dst, "dst").where("src_label != dst_label")
    points = nodes.select("patch", "lat", "lon").distinct()
    a, b = [points.select(F.col("patch").alias(f"patch_{c}"), F.col("lat").alias(f"lat_{c}"), F.col("lon").alias(f"lon_{c}")) for c in "ab"]
    near = (F.col("patch_b") == F.col("to")) & (haversine_miles("lat_a", "lon_a", "lat_b", "lon_b") <= F.lit(miles))
    met = apart.withColumnRenamed("patch_b", "to").join(a, "patch_a").join(b, near, "left_semi")
    bridges = cut_lineage(met.select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct())
    if not bridges.isEmpty():
        joined = connected_components(blocks.select(F.col("label").alias("id")).distinct(), bridges)
        blocks = blocks.join(joined.select(F.col("id").alias("label"), F.col("label").alias("_all")), "label").select("id", F.col("_all").alias("label"))
    return nodes.select("id", "block").join(blocks.withColumnRenamed("id", "block"), "block").select("id", "label")


def chi_rack_proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CHI rack with a point, its cluster (least site_id) and cluster size."""
    racks = chi_sites_with_points(Exports(spark, data_dir).chi_racks)
    nodes = racks.select(F.col("site_id").alias("id"), "lat", "lon")
    labels = cut_lineage(proximity_clusters(nodes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("site_id"), F.col("label").alias("cluster_id"), "size"
    )


def sf_rack_proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct SF rack (key and point), the least key in its cluster and
    the cluster's size in distinct racks.

    Racks are numbered in (address, name, lat, lon) order, so the least
    number in a component is its least key; the numbering is stored before use.
    """
    racks = sf_sites_with_points(Exports(spark, data_dir).sf_racks).select("address", "name", "lat", "lon").distinct()
    nodes = cut_lineage(racks.orderBy("address", "name", "lat", "lon").withColumn("id", F.monotonically_increasing_id()))
    labels = cut_lineage(proximity_clusters(nodes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    heads = nodes.select(
        F.col("id").alias("label"), F.col("address").alias("cluster_address"), F.col("name").alias("cluster_name")
    )
    out = labels.join(nodes, "id").join(sizes, "label").join(heads, "label")
    return out.select("address", "name", "lat", "lon", "cluster_address", "cluster_name", "size")
