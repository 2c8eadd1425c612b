"""Data quality checks, de-duplication and skew diagnostics on the exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.functions import has_non_ascii, parse_mdy, point_from_text, strip_non_ascii
from sitescore.operators.sketches import distinct_count, heavy_hitters
from sitescore.sources import Exports, chi_incidents
from sitescore.sources.sinks import replace_table

SF_CRIME_TEXT_COLUMNS = (
    "incident_num", "category", "descript", "day_of_week", "date", "time",
    "pd_district", "resolution", "address", "location",
)

# Hot-spot grid: cells of 0.001 degree on both axes.
HOTSPOT_CELL_DEG = 0.001


def _issue_table(totals: DataFrame, issues: list[str]) -> DataFrame:
    """Turn a one-row frame of per-issue totals into (issue, rows) rows."""
    pairs = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in issues)
    return totals.selectExpr(f"stack({len(issues)}, {pairs}) AS (issue, rows)")


def sf_crime_record_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the SF crime export (0 when absent).

    One pass: rows sharing a pd_id are copies, so they are grouped by pd_id
    (copies combine inside each task first) and each defect is counted with
    the group's multiplicity.
    """
    crimes = Exports(spark, data_dir).sf_crimes
    flags = {
        "bad_date": parse_mdy("date").isNull(),
        "null_point": F.col("x").isNull() | F.col("y").isNull(),
        "placeholder_point": (F.col("y") == 90.0) & (F.col("x") == -120.5),
        "null_district": F.col("pd_district").isNull(),
        "blank_district": F.col("pd_district") == "",
        "non_ascii": reduce(lambda a, b: a | b, [F.coalesce(has_non_ascii(c), F.lit(False)) for c in SF_CRIME_TEXT_COLUMNS]),
    }
    # The defects of a row travel as one bitmask, so the shuffle carries an
    # id, a count and one int per offense record.
    names = list(flags)
    mask = sum(
        (F.coalesce(flags[name], F.lit(False)).cast("int") * F.lit(1 << bit) for bit, name in enumerate(names)),
        F.lit(0),
    )
    per_record = crimes.groupBy("pd_id").agg(F.count(F.lit(1)).alias("_copies"), F.bit_or(mask).alias("_mask"))
    totals = per_record.agg(
        *[
            F.sum(F.shiftright(F.col("_mask"), bit).bitwiseAND(F.lit(1)) * F.col("_copies")).alias(name)
            for bit, name in enumerate(names)
        ],
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
    )
    totals = totals.fillna(0)
    order = ["bad_date", "null_point", "placeholder_point", "null_district", "blank_district", "repeated_row", "non_ascii"]
    return _issue_table(totals, order)


def sf_rack_record_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the SF rack export (0 when absent)."""
    racks = Exports(spark, data_dir).sf_racks
    lat, _ = point_from_text("location")
    flagged = racks.select(
        strip_non_ascii("address").alias("_a"),
        strip_non_ascii("location_name").alias("_n"),
        lat.isNull().cast("int").alias("no_point"),
        F.col("spaces").isNull().cast("int").alias("null_spaces"),
        (F.coalesce(has_non_ascii("address"), F.lit(False)) | F.coalesce(has_non_ascii("location_name"), F.lit(False)))
        .cast("int")
        .alias("non_ascii"),
        F.coalesce(F.col("location_name").endswith(" "), F.lit(False)).cast("int").alias("trailing_space"),
    )
    per_key = flagged.groupBy("_a", "_n").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(c) for c in ("no_point", "null_spaces", "non_ascii", "trailing_space")],
    )
    totals = per_key.agg(
        *[F.sum(c).alias(c) for c in ("no_point", "null_spaces", "non_ascii", "trailing_space")],
        F.sum(F.when(F.col("_rows") >= 2, F.col("_rows")).otherwise(0)).alias("repeated_key"),
    ).fillna(0)
    return _issue_table(totals, ["no_point", "null_spaces", "non_ascii", "repeated_key", "trailing_space"])


def sf_duplicate_crime_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF offense records present more than once, with their number of copies."""
    crimes = Exports(spark, data_dir).sf_crimes
    copies = crimes.groupBy("pd_id").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2)


def chi_duplicate_crime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHI incident ids on more than one well-formed line, with the first line."""
    valid = chi_incidents(Exports(spark, data_dir).chi_crime_lines).where(F.col("incident_id").isNotNull())
    per_id = valid.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )
    return per_id.where(F.col("lines") >= 2)


def sf_deduplicated_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SF export with exact copies removed: one row per pd_id; stored."""
    crimes = Exports(spark, data_dir).sf_crimes
    cols = ["pd_id", "incident_num", "category", "descript", "day_of_week", "date", "time",
            "pd_district", "resolution", "address", "x", "y", "location"]
    return replace_table(crimes.dropDuplicates(["pd_id"]).select(*cols), "sf_crimes_deduplicated")


def chi_deduplicated_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed CHI incidents, one per incident id, from its earliest line; stored."""
    valid = chi_incidents(Exports(spark, data_dir).chi_crime_lines)
    rest = ["block", "category", "description", "location_description", "year", "lat", "lon"]
    first = valid.groupBy("incident_id").agg(F.min(F.struct("line_no", *rest)).alias("_first"))
    out = first.select("incident_id", *[F.col(f"_first.{c}").alias(c) for c in ["line_no", *rest]])
    return replace_table(out, "chi_incidents_deduplicated")


def score_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: rows, distinct requests, repeats, requests without a usable
    point, and the first and last request time.

    Requests are first reduced to one row per (city, request_id), so the
    distinct counts need no second distinct pass.
    """
    requests = Exports(spark, data_dir).score_requests
    per_request = requests.groupBy("city", "request_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("lat").isNull() | F.col("lon").isNull()).cast("int")).alias("_no_point"),
        F.min("requested_at").alias("_first"),
        F.max("requested_at").alias("_last"),
    )
    out = per_request.groupBy("city").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("_no_point").alias("null_points"),
        F.min("_first").alias("first_at"),
        F.max("_last").alias("last_at"),
    )
    return out.select(
        "city",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("requests").cast("bigint").alias("requests"),
        (F.col("rows") - F.col("requests")).cast("bigint").alias("repeated"),
        F.col("null_points").cast("bigint").alias("null_points"),
        "first_at",
        "last_at",
    )


def sf_crime_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF incident density on a 0.001-degree grid, all rows with a point."""
    crimes = Exports(spark, data_dir).sf_crimes.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    cells = crimes.select(
        F.floor(F.col("y") / F.lit(HOTSPOT_CELL_DEG)).cast("bigint").alias("cell_lat"),
        F.floor(F.col("x") / F.lit(HOTSPOT_CELL_DEG)).cast("bigint").alias("cell_lon"),
        (F.col("category") == "LARCENY/THEFT").cast("int").alias("_theft"),
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("_theft").cast("bigint").alias("thefts")
    )


def sf_repeated_rack_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF rack keys (ASCII-stripped) held by several rack rows, with the
    number of rows and of distinct points among them."""
    lat, lon = point_from_text("location")
    racks = Exports(spark, data_dir).sf_racks.select(
        strip_non_ascii("address").alias("address"),
        strip_non_ascii("location_name").alias("name"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
    per_key = racks.groupBy("address", "name").agg(
        F.count(F.lit(1)).alias("racks"), F.count_distinct("lat", "lon").alias("points")
    )
    return per_key.where(F.col("racks") >= 2)


def sf_repeated_count_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated in the SF uploaded counts, with their distinct count triples."""
    counts = Exports(spark, data_dir).sf_rack_counts
    per_key = counts.groupBy("address", "location").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("larceny", "robbery", "vehicle").alias("triples")
    )
    return per_key.where(F.col("rows") >= 2)


def sf_distinct_incidents_by_district_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct SF incident numbers per district (within 5%,
    exact for small groups), including the '' and null districts."""
    crimes = Exports(spark, data_dir).sf_crimes.withColumnRenamed("pd_district", "district")
    return distinct_count(crimes, ["district"], "incident_num", "incidents")


def sf_block_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """SF addresses holding at least 1% of all crime rows, with their counts."""
    return heavy_hitters(Exports(spark, data_dir).sf_crimes, "address", 0.01)


def chi_distinct_blocks_by_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct CHI blocks with an incident, per year."""
    valid = chi_incidents(Exports(spark, data_dir).chi_crime_lines)
    return distinct_count(valid, ["year"], "block", "blocks", exact_below=0)
