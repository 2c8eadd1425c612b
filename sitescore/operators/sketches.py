"""Approximate aggregates with bounded error.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at a 1%
relative standard deviation, which keeps large groups well inside a 5%
error. Groups whose estimate is small are then counted exactly, because a
sketch's error on a handful of values is a visible miscount; only the rows
of those small groups are shuffled for the exact pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.session import cut_lineage

SKETCH_RSD = 0.01
EXACT_BELOW = 1000


def distinct_count(df: DataFrame, keys: list[str], value: str, alias: str, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per group of ``keys``: the number of distinct non-null ``value``s,
    estimated, and exact wherever the estimate is under ``exact_below``."""
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, SKETCH_RSD).alias("_est"))
    if not exact_below:
        return est.withColumnRenamed("_est", alias)
    small = est.where(F.col("_est") < exact_below).select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    exact = (
        df.join(small, cond, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct(value).alias("_exact"))
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_exact")
    )
    out = est.join(exact, cond, "left")
    return out.select(*keys, F.coalesce("_exact", "_est").cast("bigint").alias(alias))


def heavy_hitters(df: DataFrame, key: str, share: float, alias: str = "rows") -> DataFrame:
    """Values of ``key`` holding at least ``share`` of all rows, with counts.

    Counting is exact and reads the table once: per-value counts combine
    inside each task before the shuffle (so even a value holding a third of
    the table moves as one row per task), are checkpointed, and the total
    is summed from them.
    """
    counts = cut_lineage(df.groupBy(key).agg(F.count(F.lit(1)).alias(alias)))
    total = counts.agg(F.sum(alias)).first()[0] or 0
    return counts.where(F.col(alias) >= F.lit(share * total))
