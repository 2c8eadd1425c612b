"""Joins in which a few keys hold most of the rows.

``many`` is the side on which keys repeat, ``few`` the side that is looked up.
Keys with more than one task's share of the rows are split: their rows are dealt
over numbered parts, and their rows of ``few`` are repeated for each part. Then
both sides join on the key and the part:

    crowded = crowded_keys(many, ["k"])
    dealt(many, crowded, ["k"]).join(repeated(few, crowded, ["k"]), ["k", PART])
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.session import cut_lineage

PART = "_part"


def crowded_keys(many: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more rows than a task gets if all get the same, and their number of parts.

    There are fewer of them than tasks, so the table is small at any size.
    """
    spark = many.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    loads = many.groupBy(*keys).agg(F.count("*").alias("_n"))
    share = -(-many.count() // tasks)
    crowded = loads.where(F.col("_n") > share).select(*keys, F.ceil(F.col("_n") / max(share, 1)).alias("_parts"))
    return F.broadcast(spark.createDataFrame(crowded.collect(), crowded.schema))


def crowded_pairs(many: DataFrame, few: DataFrame, keys: list[str]) -> DataFrame:
    """``crowded_keys`` for joins that make many more pairs than ``many`` has rows.

    Loads are pairs, rows of ``many`` times rows of ``few``. A part is a quarter
    of what a task makes if all make the same, so tasks that get a few parts
    more than others stay near them. The table has fewer than four rows a task.
    """
    spark = many.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = few.groupBy(*keys).agg(F.count("*").alias("_m"))
    loads = cut_lineage(many.groupBy(*keys).agg(F.count("*").alias("_n")).join(met, keys))
    pairs = F.col("_n") * F.col("_m")
    part = max(1, (loads.agg(F.sum(pairs)).first()[0] or 0) // (4 * tasks))
    crowded = loads.where(pairs > part).select(*keys, F.least(F.ceil(pairs / part), F.col("_n")).alias("_parts"))
    return F.broadcast(spark.createDataFrame(crowded.collect(), crowded.schema))


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over the tasks, whatever their values.

    For rows that a filter left in a few tasks and that a join with a broadcast
    table then multiplies. There are as many parts as tasks that read the table,
    so they grow with it, but no fewer than a shuffle has. ``rows`` should come
    from a table without a shuffle, which would run just to count its tasks.
    """
    tasks = max(rows.rdd.getNumPartitions(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, F.monotonically_increasing_id())


def dealt(many: DataFrame, crowded: DataFrame, keys: list[str]) -> DataFrame:
    """``many`` with the part that each row goes to."""
    numbered = many.withColumn("_row", F.monotonically_increasing_id()).join(crowded, keys, "left")
    return numbered.withColumn(PART, F.pmod(F.xxhash64("_row"), F.coalesce("_parts", F.lit(1)))).drop("_row", "_parts")


def repeated(few: DataFrame, crowded: DataFrame, keys: list[str]) -> DataFrame:
    """``few`` with one row for each part of its key."""
    parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)
    return few.join(crowded, keys, "left").withColumn(PART, F.explode(parts)).drop("_parts")
