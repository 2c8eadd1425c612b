"""Do safety scores foretell crime? Scores from earlier years against what happened next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.operators.counting import count_near_sites, recent_incidents
from sitescore.operators.scoring import ORDERS, score_counts, with_ranks
from sitescore.profiles import CHI, METRICS, SF
from sitescore.sources import Exports, chi_incidents, chi_sites_with_points, sf_sites_with_points, typed_sf_crimes
from sitescore.sources.sinks import replace_table

TEST_YEAR = 2016


def rank_correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: ``n``, the rows of ``df``, and ``correlation``, Spearman's between two columns of doubles.

    Equal values share their mean rank. Twice that rank differs only by a
    constant from the rank from above less the rank from below, so two plain
    ranks of each column are enough. Null if a column has a single value, or no
    rows.
    """
    sides = df.select(F.col(a).alias("a"), F.col(b).alias("b"), (-F.col(a)).alias("less_a"), (-F.col(b)).alias("less_b"))
    ranked = with_ranks(sides, {f"{side}_rank": side for side in sides.columns})
    place_a, place_b = F.col("a_rank") - F.col("less_a_rank"), F.col("b_rank") - F.col("less_b_rank")
    ranked = ranked.select(place_a.cast("double").alias("a"), place_b.cast("double").alias("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return ranked.agg(F.count("*").alias("n"), correlation.alias("correlation"))


def safety_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well scores made from the crimes before 2016 order the racks by their crimes of 2016.

    One row for each city and ranking of the counts: the number of scored racks
    and the rank correlation of score and later crimes. Below 0 means that racks
    with a safer score saw fewer crimes.
    """
    exports = Exports(spark, data_dir)
    cities = {
        SF: (sf_sites_with_points(exports.sf_racks).where("capacity >= 3"), typed_sf_crimes(exports.sf_crimes)),
        CHI: (chi_sites_with_points(exports.chi_racks).where("capacity >= 5"), chi_incidents(exports.chi_crime_lines)),
    }
    results = []
    for city, (sites, incidents) in cities.items():
        known = recent_incidents(incidents, city).where(F.col("year") <= TEST_YEAR)
        counts = count_near_sites(sites, known.withColumn("later", F.col("year") == TEST_YEAR), city, by=["later"])
        counts = replace_table(counts, f"{city.name}_backtest_counts")
        key = list(city.key)
        later = counts.where("later").select(*key, sum(F.col(m) for m in METRICS).cast("double").alias("crimes"))
        for order in ORDERS:
            scored = score_counts(counts.where("NOT later"), order).select(*key, "score")
            result = rank_correlation(scored.join(later, key, "left").fillna(0.0, ["crimes"]), "score", "crimes")
            results.append(result.select(F.lit(city.name).alias("city"), F.lit(order).alias("ordering"), F.col("n").alias("sites"), "correlation"))
    return reduce(DataFrame.unionByName, results)
