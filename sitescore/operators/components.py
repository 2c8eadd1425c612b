"""Connected components of a graph held as DataFrames.

Node ids are longs whose order is the order of preference: each component
is labelled with its least id. Every round a node takes the least label
among itself and its neighbours (hooking). Then nodes that share a label take
the least label that any of them has found (jumping), so whole groups merge in
each round instead of passing a label on from node to node. Labels are numbers,
so both steps are hash aggregates and joins on a long. Each round's labels are
checkpointed with the previous label beside them, so lineage stays one round deep
and the fixed-point test is a scan of the checkpoint, not another join.

A hub with many links, and a label that many nodes share, are split over tasks
(``skew``), so a component may hold any share of all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.operators.skew import PART, crowded_keys, dealt, repeated
from sitescore.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Least node id of each node's component.

    nodes: ``id`` (long). edges: ``src``, ``dst`` (either direction is
    enough). Returns ``id``, ``label``.
    """
    links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = cut_lineage(links.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")))

    hubs = crowded_keys(links, ["src"])
    links = dealt(links, hubs, ["src"])

    while True:
        sources = repeated(labels.withColumnRenamed("id", "src"), hubs, ["src"])
        from_neighbours = links.join(sources, ["src", PART]).select(
            F.col("dst").alias("id"), "label", F.lit(None).cast("long").alias("_old")
        )
        own = labels.select("id", "label", F.col("label").alias("_old"))
        hooked = cut_lineage(
            own.unionByName(from_neighbours).groupBy("id").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        )
        shared = crowded_keys(hooked, ["label"])
        groups = hooked.select(F.col("_old").alias("label"), F.col("label").alias("_next"))
        target = groups.unionByName(hooked.select(F.col("id").alias("label"), F.col("label").alias("_next")))
        target = target.groupBy("label").agg(F.min("_next").alias("_next"))
        jumped = dealt(hooked, shared, ["label"]).join(repeated(target, shared, ["label"]), ["label", PART], "left")
        jumped = cut_lineage(jumped.select("id", F.least("label", F.coalesce("_next", "label")).alias("label"), "_old"))
        labels = jumped.select("id", "label")
        if jumped.where(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return labels
