"""Ingest jobs: type each raw export into its canonical table and store it.

The stored tables are Parquet, so later jobs get column pruning and
predicate pushdown; SF incidents are partitioned by year so date-bounded
jobs read only the years they need.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from sitescore.sources.sinks import replace_parquet


def sf_ingest_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF racks typed: ASCII-only key text, capacity, point from the location field."""
    racks = typed_sf_racks(Exports(spark, data_dir).sf_racks)
    return replace_parquet(racks, run_path(spark, "sf_racks_typed"))


def sf_ingest_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF incidents typed (dates parsed, coordinates named by meaning,
    ASCII-only text), stored partitioned by year."""
    incidents = typed_sf_crimes(Exports(spark, data_dir).sf_crimes)
    return replace_parquet(incidents, run_path(spark, "sf_incidents"), partition_by=["year"])


def chi_ingest_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHI racks typed and keyed by rack id."""
    racks = typed_chi_racks(Exports(spark, data_dir).chi_racks)
    return replace_parquet(racks, run_path(spark, "chi_racks_typed"))


def chi_ingest_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CHI export lines: well-formed records become typed incidents,
    the rest (header, wrong width, missing coordinates) go to a quarantine."""
    # Both outputs come from one parse of the lines, kept for the second write. The quarantine
    # needs the text of rejected lines, the incidents the fields of valid ones: no line keeps both.
    split = split_chi_lines(Exports(spark, data_dir).chi_crime_lines)
    valid = F.col("reason").isNull()
    split = split.withColumns({"line": F.when(~valid, F.col("line")), "fields": F.when(valid, F.col("fields"))})
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    replace_parquet(rejected_chi_lines(split), run_path(spark, "chi_rejected_lines"))
    typed = replace_parquet(typed_chi_incidents(split), run_path(spark, "chi_incidents"))
    split.unpersist()
    return typed


def chi_rejected_crime_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of CHI lines with the first reason each one fails."""
    split = split_chi_lines(Exports(spark, data_dir).chi_crime_lines)
    return replace_parquet(rejected_chi_lines(split), run_path(spark, "chi_quarantine"))
