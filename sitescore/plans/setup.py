"""The setup jobs.

The full one ingests, counts and scores every raw export, with every
intermediate table written. The quick one keeps racks and uploaded counts as
CSV tables and scores them without any crime data.

Order of the full job: type the four exports into Parquet tables (SF incidents partitioned
by year, CHI lines split into incidents and a quarantine); count crimes
near racks for the documented coverage of each city from those stored
tables; store the counts; score them; store the scores. Later stages read
the stored tables, so each stage's work is done once, and the SF count
reads only the incident partitions from 2013 on.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.operators.counting import count_near_sites, recent_incidents
from sitescore.operators.scoring import score_counts
from sitescore.profiles import CHI, SF
from sitescore.session import run_path
from sitescore.sources import (
    Exports,
    rejected_chi_lines,
    split_chi_lines,
    typed_chi_incidents,
    typed_chi_racks,
    typed_sf_crimes,
    typed_sf_racks,
)
from sitescore.sources.csv_exports import external_csv_table, write_escaped_csv
from sitescore.sources.raw import SCHEMAS
from sitescore.sources.sinks import replace_parquet, replace_table

SF_MIN_SPACES = 3
CHI_MIN_INSTALLS = 5


def full_data_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, count and score both cities; one summary row per written table."""
    exports = Exports(spark, data_dir)
    written: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        written.append((name, df))
        return df

    sf_racks = keep("sf_racks_typed", replace_parquet(typed_sf_racks(exports.sf_racks), run_path(spark, "setup/sf_racks_typed")))
    sf_incidents = keep(
        "sf_incidents",
        replace_parquet(typed_sf_crimes(exports.sf_crimes), run_path(spark, "setup/sf_incidents"), partition_by=["year"]),
    )
    chi_racks = keep("chi_racks_typed", replace_parquet(typed_chi_racks(exports.chi_racks), run_path(spark, "setup/chi_racks_typed")))
    split = split_chi_lines(exports.chi_crime_lines).persist(StorageLevel.MEMORY_AND_DISK)
    keep("chi_rejected_lines", replace_parquet(rejected_chi_lines(split), run_path(spark, "setup/chi_rejected_lines")))
    chi_incidents = keep("chi_incidents", replace_parquet(typed_chi_incidents(split), run_path(spark, "setup/chi_incidents")))
    split.unpersist()

    # A date after 2013-01-01 lies in 2013 or later: the year bound prunes
    # partitions, the date test stays exact.
    sf_recent = recent_incidents(sf_incidents.where(F.col("year") >= 2013), SF)
    sf_sites = sf_racks.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("capacity") >= SF_MIN_SPACES))
    sf_counts = keep("sf_counts", replace_table(count_near_sites(sf_sites, sf_recent, SF), "setup_sf_counts"))

    chi_sites = chi_racks.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("capacity") >= CHI_MIN_INSTALLS))
    chi_counts = keep(
        "chi_counts", replace_table(count_near_sites(chi_sites, recent_incidents(chi_incidents, CHI), CHI), "setup_chi_counts")
    )

    for city, counts, key in (("sf", sf_counts, ["address", "name"]), ("chi", chi_counts, ["site_id", "address"])):
        scored = score_counts(counts, "numeric")
        keep(f"{city}_scores", replace_table(scored.select(*key, "larceny", "robbery", "vehicle", "avg_rank", "score"), f"setup_{city}_scores"))

    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in written]
    return reduce(DataFrame.unionByName, counts)


def quick_data_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rack of both cities with the score of its uploaded counts, as a later session reads them.

    Racks and counts are kept as folders of CSV text, named as tables of the
    catalog; the scores, one table per city, are made from the stored counts.
    A rack with several score rows gets the lowest, one without any gets null.
    """
    exports = Exports(spark, data_dir)
    for table in ("sf_racks", "chi_racks", "sf_rack_counts", "chi_rack_counts"):
        path = run_path(spark, f"quick/{table}")
        write_escaped_csv(exports.read(table), path)
        external_csv_table(spark, f"quick_{table}", path, SCHEMAS[table])
    for city, key in (("sf", ["address", "location"]), ("chi", ["address", "rack_id"])):
        scored = score_counts(spark.table(f"quick_{city}_rack_counts"), "text")
        replace_table(scored.select(*key, "score"), f"quick_{city}_scores")

    later = spark.newSession()
    lowest = F.min("score").alias("score")
    sf_scores = later.table("quick_sf_scores").groupBy("address", F.col("location").alias("name")).agg(lowest)
    chi_scores = later.table("quick_chi_scores").groupBy(F.col("rack_id").alias("site_id")).agg(lowest)
    sf = typed_sf_racks(later.table("quick_sf_racks")).join(sf_scores, ["address", "name"], "left")
    chi = typed_chi_racks(later.table("quick_chi_racks")).join(chi_scores, "site_id", "left")
    return sf.select(
        F.lit("sf").alias("city"), F.lit(None).cast("bigint").alias("site_id"), "address", "name", "lat", "lon", "score"
    ).unionByName(
        chi.select(F.lit("chi").alias("city"), "site_id", "address", F.lit(None).cast("string").alias("name"), "lat", "lon", "score")
    )
