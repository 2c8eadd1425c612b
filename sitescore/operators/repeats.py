"""Do incidents bring further ones nearby soon after?

Pairs of incidents are counted by how far apart they are in space and in time,
and compared with the count that chance would give (the Knox test). No pair of
incidents is ever listed: incidents at one point on one day form one weighted
cell, so the work follows the number of places and days, not of incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.operators.spatial import within_miles
from sitescore.session import cut_lineage

SAME_POINT = "same point"


def _pairs(same: Column, n: Column, m: Column) -> Column:
    """Unordered pairs between two groups, or within one group."""
    return F.when(same, F.shiftright(n * (n - 1), 1)).otherwise(n * m)


def _day_band(gap: Column, day_bands: list[int]) -> Column:
    return F.get(F.filter(F.array(*map(F.lit, day_bands)), lambda most: gap <= most), 0)


def near_repeats(incidents: DataFrame, mile_bands: dict[str, float], day_bands: list[int]) -> DataFrame:
    """Pairs in every distance and day band, and how many chance would give.

    incidents: ``lat``, ``lon`` and ``day`` (date), one row each, none null.
    mile_bands: upper limits by name, ascending; pairs at one point have a band
    of their own, ``same point``. day_bands: upper limits, ascending.
    Returns ``distance_band``, ``max_days``, ``pairs``, ``expected``, ``ratio``.
    """
    last_day = day_bands[-1]
    cells = cut_lineage(incidents.groupBy("lat", "lon", "day").agg(F.count("*").alias("n")))
    total = cells.agg(F.sum("n")).first()[0] or 0
    all_pairs = total * (total - 1) // 2

    spots = cut_lineage(cells.groupBy("lat", "lon").agg(F.count("*").alias("days"), F.sum("n").alias("n")))
    sides = [spots.select(*[F.col(c).alias(f"{side}_{c}") for c in spots.columns]) for side in ("a", "b")]
    close = within_miles(
        *sides, point_lat="a_lat", point_lon="a_lon", site_lat="b_lat", site_lon="b_lon", miles=max(mile_bands.values())
    )
    same_spot = (F.col("a_lat") == F.col("b_lat")) & (F.col("a_lon") == F.col("b_lon"))
    band = F.when(same_spot, SAME_POINT)
    for name, most in mile_bands.items():
        band = band.when(F.col("distance") <= most, name)
    # each pair once, first the spot with fewer days: its days are moved to the other one below
    once = F.struct("a_days", "a_lat", "a_lon") <= F.struct("b_days", "b_lat", "b_lon")
    close = cut_lineage(close.where(once).withColumn("distance_band", band))
    by_distance = close.groupBy("distance_band").agg(
        F.sum(_pairs(F.col("distance_band") == SAME_POINT, F.col("a_n"), F.col("b_n"))).alias("near")
    )

    days = cells.groupBy("day").agg(F.sum("n").alias("n"))
    later = days.select(F.col("day").alias("other"), F.col("n").alias("m"))
    gaps = days.withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(last_day)))).withColumn("other", F.date_add("day", F.col("gap")))
    by_days = (
        gaps.join(F.broadcast(later), "other")  # one row a calendar day, however many incidents
        .groupBy(_day_band(F.col("gap"), day_bands).alias("max_days"))
        .agg(F.sum(_pairs(F.col("gap") == 0, F.col("n"), F.col("m"))).alias("soon"))
    )

    # Days within reach of each other lie in the same or in neighbouring periods. The second
    # side has one row for each cell, the first one for each cell and place nearby: only the
    # second is repeated for the periods around.
    period = F.floor(F.unix_date("day") / (last_day + 1))
    around = F.explode(F.sequence(period - 1, period + 1))
    first = cells.select(F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.col("day").alias("a_day"), "n", period.alias("period"))
    second = cells.select(
        F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), F.col("day").alias("b_day"), F.col("n").alias("m"), around.alias("period")
    )
    gap = F.abs(F.datediff("a_day", "b_day"))
    same_spot = F.col("distance_band") == SAME_POINT
    by_both = (
        close.select("a_lat", "a_lon", "b_lat", "b_lon", "distance_band")
        .join(first, ["a_lat", "a_lon"])
        .join(second, ["b_lat", "b_lon", "period"])
        .where((gap <= last_day) & (~same_spot | (F.col("a_day") <= F.col("b_day"))))
        .groupBy("distance_band", _day_band(gap, day_bands).alias("max_days"))
        .agg(F.sum(_pairs(same_spot & (gap == 0), F.col("n"), F.col("m"))).alias("pairs"))
    )

    bands = incidents.sparkSession.createDataFrame(
        [(name, most) for name in (SAME_POINT, *mile_bands) for most in day_bands], "distance_band string, max_days int"
    )
    out = bands.join(by_distance, "distance_band", "left").join(by_days, "max_days", "left")
    out = out.join(by_both, ["distance_band", "max_days"], "left").fillna(0, ["near", "soon", "pairs"])
    chance = F.col("near").cast("double") * F.col("soon") / F.lit(float(all_pairs)) if all_pairs else F.lit(None).cast("double")
    out = out.withColumn("expected", chance)
    ratio = F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected"))
    return out.select("distance_band", "max_days", "pairs", "expected", ratio.alias("ratio"))
