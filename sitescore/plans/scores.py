"""Scoring jobs: from uploaded counts files and end to end from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescore.operators.counting import count_near_sites, recent_incidents
from sitescore.operators.scoring import rank_counts, rank_desc, score_counts
from sitescore.plans.counts import chi_counts, sf_counts, sf_counts_keep_empty
from sitescore.profiles import AUTO_OFFENSE_DESCRIPTIONS, CAR_OFFENSES, METRICS
from sitescore.sources import Exports, typed_chi_racks, typed_sf_crimes
from sitescore.sources.raw import CHI_RACK_COUNTS_SCHEMA, SF_RACK_COUNTS_SCHEMA
from sitescore.sources.sinks import read_counts_csv, replace_table


def sf_upload_scored(exports: Exports, order: str) -> DataFrame:
    """Every SF uploaded count row scored on its own (address, location, ...)."""
    return score_counts(exports.sf_rack_counts, order)


def chi_upload_scored(exports: Exports, order: str) -> DataFrame:
    counts = exports.chi_rack_counts.withColumnRenamed("rack_id", "site_id")
    return score_counts(counts, order)


def _publish_score_tables(scored: DataFrame, key: list[str], prefix: str) -> DataFrame:
    """Store rank, average-rank and score tables, each replacing the last run's."""
    full = replace_table(scored, f"{prefix}_scored")
    replace_table(full.select(*key, "larc_rank", "robb_rank", "veh_rank"), f"{prefix}_rank")
    replace_table(full.select(*key, "avg_rank"), f"{prefix}_avg_rank")
    replace_table(full.select(*key, "score"), f"{prefix}_score")
    return full


def sf_upload_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF scores from the uploaded counts, ranked as text as published."""
    scored = sf_upload_scored(Exports(spark, data_dir), "text")
    cols = ["address", "location", "larc_rank", "robb_rank", "veh_rank", "avg_rank", "score"]
    return _publish_score_tables(scored.select(*cols), ["address", "location"], "sf").select(*cols)


def chi_upload_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHI scores from the uploaded counts, ranked as text as published."""
    scored = chi_upload_scored(Exports(spark, data_dir), "text")
    cols = ["address", "site_id", "larc_rank", "robb_rank", "veh_rank", "avg_rank", "score"]
    return _publish_score_tables(scored.select(*cols), ["address", "site_id"], "chi").select(*cols)


def sf_upload_scores_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF scores from the uploaded counts with counts ranked as numbers."""
    scored = sf_upload_scored(Exports(spark, data_dir), "numeric")
    return scored.select(
        "address", "location", "larceny", "robbery", "vehicle",
        "larc_rank", "robb_rank", "veh_rank", "avg_rank", "score",
    )


def chi_upload_scores_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHI scores from the uploaded counts with counts ranked as numbers."""
    scored = chi_upload_scored(Exports(spark, data_dir), "numeric")
    return scored.select("address", "site_id", "avg_rank", "score")


def sf_score_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct SF count row's score under text and under numeric ranking."""
    exports = Exports(spark, data_dir)
    cols = ["address", "location", "larceny", "robbery", "vehicle"]
    text = sf_upload_scored(exports, "text").groupBy(*cols).agg(F.min("score").alias("score_text"))
    numeric = sf_upload_scored(exports, "numeric").groupBy(*cols).agg(F.min("score").alias("score_numeric"))
    both = text.join(numeric, [text[c].eqNullSafe(numeric[c]) for c in cols], "inner").select(
        *[text[c] for c in cols], "score_text", "score_numeric"
    )
    return both.withColumn("difference", F.col("score_text") - F.col("score_numeric"))


def _safety_scores(counts: DataFrame, key: list[str], prefix: str) -> DataFrame:
    stored = replace_table(counts, f"{prefix}_safety_counts")
    scored = score_counts(stored, "numeric")
    cols = [*key, "larceny", "robbery", "vehicle", "avg_rank", "score"]
    return replace_table(scored.select(*cols), f"{prefix}_safety_scores")


def sf_rack_safety_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end SF scores for racks with 3+ spaces: count nearby recent
    crimes, keep the counts, rank them as numbers and scale the best to 10."""
    counts = sf_counts(Exports(spark, data_dir), F.col("capacity") >= 3)
    return _safety_scores(counts, ["address", "name"], "sf")


def chi_rack_safety_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end CHI scores for racks with 5+ installs."""
    counts = chi_counts(Exports(spark, data_dir), F.col("capacity") >= 5)
    return _safety_scores(counts, ["site_id", "address"], "chi")


def sf_top_racks_by_larceny(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded SF count rows ranked 10 or better by larceny (ties kept)."""
    ranked = rank_desc(Exports(spark, data_dir).sf_rack_counts, "larceny", "rank")
    return ranked.where(F.col("rank") <= 10).select("address", "location", "larceny", "rank")


def chi_rack_scores(exports: Exports) -> DataFrame:
    """Published-style CHI scores, one per rack (its lowest), with rack data."""
    per_rack = chi_upload_scored(exports, "text").groupBy("site_id").agg(F.min("score").alias("score"))
    racks = typed_chi_racks(exports.chi_racks)
    return per_rack.join(racks.select("site_id", "comm", "comm_name"), "site_id", "inner")


def chi_scores_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest published-style score of CHI racks per community."""
    scored = chi_rack_scores(Exports(spark, data_dir))
    return scored.groupBy("comm_name").agg(
        F.count(F.lit(1)).alias("racks"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def chi_safest_racks_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-scored CHI racks of each community area."""
    scored = chi_rack_scores(Exports(spark, data_dir))
    w = Window.partitionBy("comm_name").orderBy(F.col("score").desc(), F.col("site_id").asc())
    top = scored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= 3)
    return top.select("comm_name", "position", "site_id", "score")


def all_city_upload_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both cities' uploaded counts, each within its own city, and
    publish one score table per city; returns both, labelled by city."""
    exports = Exports(spark, data_dir)
    sf = replace_table(sf_upload_scored(exports, "text").select("address", "location", "score"), "sf_upload_score")
    chi = replace_table(chi_upload_scored(exports, "text").select("address", "site_id", "score"), "chi_upload_score")
    sf_rows = sf.select(
        F.lit("sf").alias("city"), F.concat_ws(",", "address", "location").alias("site_key"), "address", "score"
    )
    chi_rows = chi.select(
        F.lit("chi").alias("city"), F.col("site_id").cast("string").alias("site_key"), "address", "score"
    )
    return sf_rows.unionByName(chi_rows)


def sf_score_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the published-style SF scores (rank error well
    under 1% of rows), to set score bands."""
    scored = sf_upload_scored(Exports(spark, data_dir), "text")
    ps = [p / 100 for p in range(10, 100, 10)]
    row = scored.agg(F.percentile_approx("score", ps, 10000).alias("q"))
    return row.select(
        F.posexplode("q").alias("i", "score")
    ).select(((F.col("i") + 1) * 10).cast("int").alias("p"), "score")


def rank_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three ranks of every uploaded SF count row with counts compared
    as text, the order behind the published scores."""
    ranked = rank_counts(Exports(spark, data_dir).sf_rack_counts, "text")
    return ranked.select("address", "location", "larceny", "robbery", "vehicle", "larc_rank", "robb_rank", "veh_rank")


def sf_rack_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SF rack key (3+ spaces) and year: that year's nearby counts and
    the numeric-order score among all keys with a crime nearby that year,
    to show how a rack's standing moves over time."""
    counts = sf_counts(Exports(spark, data_dir), F.col("capacity") >= 3, by_year=True)
    stored = replace_table(counts, "sf_yearly_counts")
    scored = score_counts(stored, "numeric", by=["year"])
    return scored.select("address", "name", "year", "larceny", "robbery", "vehicle", "avg_rank", "score")


def chi_rack_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CHI rack (5+ installs) and year: that year's nearby counts and the
    numeric-order score among racks with a crime nearby that year."""
    counts = chi_counts(Exports(spark, data_dir), F.col("capacity") >= 5, by_year=True)
    stored = replace_table(counts, "chi_yearly_counts")
    scored = score_counts(stored, "numeric", by=["year"])
    return scored.select("site_id", "address", "year", "larceny", "robbery", "vehicle", "avg_rank", "score")


def sf_rack_exposure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SF rack key (3+ spaces), the share of keys with fewer larcenies,
    robberies and vehicle thefts nearby, in percent, and the mean of the three."""
    out = replace_table(sf_counts_keep_empty(spark, data_dir), "sf_exposure_counts")
    keys = out.count()
    shares = [f"{metric}_pct" for metric in METRICS]
    for metric, share in zip(METRICS, shares):
        out = rank_desc(out.withColumn("_fewer", -F.col(metric)), "_fewer", share).drop("_fewer")
        out = out.withColumn(share, (F.col(share) - 1) * F.lit(100.0) / F.lit(keys))
    return out.select("address", "name", *shares, (sum(F.col(c) for c in shares) / 3).alias("exposure"))


def sf_car_parking_safety_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety scores for parking a car: every point of the SF crime table,
    scored by the cars stolen, broken into and vandalized within 0.1 mile."""
    crimes = typed_sf_crimes(Exports(spark, data_dir).sf_crimes)
    # latitude 90 stands for an unknown place
    places = crimes.where("lat IS NOT NULL AND lon IS NOT NULL AND lat <> 90")
    places = replace_table(places.groupBy("lat", "lon").agg(F.min("address").alias("address")), "sf_parking_places")
    kind = (
        F.when(F.col("description").isin("STOLEN AUTOMOBILE", "STOLEN TRUCK"), CAR_OFFENSES.larceny)
        .when(F.col("description") == "MALICIOUS MISCHIEF, VANDALISM OF VEHICLES", CAR_OFFENSES.vehicle)
        .when(F.col("description").isin(*AUTO_OFFENSE_DESCRIPTIONS), CAR_OFFENSES.robbery)
    )
    offenses = recent_incidents(crimes.withColumn("category", kind), CAR_OFFENSES)
    counts = replace_table(count_near_sites(places, offenses, CAR_OFFENSES, keep_empty=True), "sf_parking_counts")
    scored = score_counts(counts).join(places, ["lat", "lon"]).select(
        "lat", "lon", "address",
        *[F.col(metric).alias(label) for metric, label in zip(METRICS, CAR_OFFENSES.categories)],
        "avg_rank", "score",
    )
    return replace_table(scored, "sf_car_parking_scores")


def score_uploaded_counts(spark: SparkSession, folder: str, city: str, order: str = "text") -> DataFrame:
    """Score an uploaded counts folder: every headerless CSV file in it, one
    count row per line (SF: address, location, larceny, robbery, vehicle;
    CHI: address, rack_id, ...), each row scored on its own."""
    schema = SF_RACK_COUNTS_SCHEMA if city == "sf" else CHI_RACK_COUNTS_SCHEMA
    counts = read_counts_csv(spark, folder, schema)
    if city != "sf":
        counts = counts.withColumnRenamed("rack_id", "site_id")
    key = ["address", "location"] if city == "sf" else ["address", "site_id"]
    stored = replace_table(counts, f"{city}_uploaded_counts")
    scored = score_counts(stored, order)
    return scored.select(*key, "larc_rank", "robb_rank", "veh_rank", "avg_rank", "score")
