"""Raw CSV exports as the cities publish them, read without shell tools.

The exports carry one header line. The SF rack export writes each record
over two lines (the point sits on a second line inside the quoted last
field), so it is read with ``multiLine``; such a file cannot be split, so
convert it to Parquet once (``Exports`` then reads the Parquet copy). The
CHI crime export is kept as raw text lines, because its validation counts
the CSV fields of every line itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitescore.sources.raw import CHI_RACKS_SCHEMA, SF_CRIMES_SCHEMA, SF_RACKS_SCHEMA
from sitescore.sources.sinks import CSV_READ_OPTIONS, NULL_MARKER

# Lines whose quotes one task counts in order.
LINES_PER_BLOCK = 10_000

# An unquoted empty field reads as null, a quoted "" as the empty string.
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def read_export_csv(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    """A headed CSV export with a fixed positional schema (no inference)."""
    reader = spark.read.schema(schema).options(**EXPORT_CSV_OPTIONS)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_sf_racks_csv(spark: SparkSession, path: str) -> DataFrame:
    """The SF rack export, two lines per record; the line break inside the
    location field becomes a space."""
    racks = read_export_csv(spark, path, SF_RACKS_SCHEMA, multiline=True)
    return racks.withColumn("location", F.regexp_replace("location", r"\r?\n", " "))


def read_sf_crimes_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, SF_CRIMES_SCHEMA)


def read_chi_racks_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, CHI_RACKS_SCHEMA)


def read_chi_crime_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """The CHI crime export as (line_no, line); line_no follows file order
    (it increases down the file but is not consecutive across splits)."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def write_escaped_csv(df: DataFrame, path: str) -> None:
    """Write a headerless CSV folder with a backslash before every quote and backslash.

    Every value is quoted and null is an empty field, so text of any kind,
    line breaks included, reads back as it was.
    """

    def quoted(column: str) -> Column:
        text = F.replace(F.col(column).cast("string"), F.lit("\\"), F.lit("\\\\"))
        text = F.replace(text, F.lit('"'), F.lit('\\"'))
        return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))

    df.select(F.concat_ws(",", *[quoted(c) for c in df.columns])).write.text(path)


def external_csv_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Name a folder of headerless CSV files as a table of the catalog, read in place.

    A backslash escapes quotes and backslashes inside quoted fields. The table
    outlives the session; with a lasting catalog, such as a Hive metastore, it
    outlives the application too. A table of the same columns is pointed at the
    new folder in one step.
    """
    columns = StructType.fromDDL(schema)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == columns:
            folder = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    options = {**CSV_READ_OPTIONS, "escape": "\\", "lineSep": "\n"}
    return spark.catalog.createTable(name, path=path, source="csv", schema=columns, **options)


def whole_records(lines: DataFrame) -> DataFrame:
    """CSV records from the numbered lines of one file, without its header line.

    lines has ``line_no`` and ``line``, in any order. A line that starts
    inside a quoted field, after an odd number of quotes, continues the record
    before it. Quotes are counted within blocks of lines first, so that only
    one row per block has to meet in one task. Returns ``record``: its lines
    joined by line breaks.
    """
    header = lines.agg(F.min("line_no")).first()[0]
    if header is None:
        return lines.select(F.col("line").alias("record"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    numbered = lines.where(F.col("line_no") > header).select(
        "line_no", "line", quotes.alias("quotes"), F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block")
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)

    blocks = numbered.groupBy("block").agg(F.sum("quotes").alias("quotes"))
    blocks = blocks.select("block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before"))
    inside = (F.col("quotes_before") + F.coalesce(F.sum("quotes").over(above), F.lit(0))) % 2 == 1
    marked = numbered.join(blocks, "block").withColumn("start", F.when(~inside, F.col("line_no")))

    starts = marked.groupBy("block").agg(F.max("start").alias("last_start"))
    starts = starts.select("block", F.max("last_start").over(earlier).alias("open_start"))
    record = F.coalesce(F.max("start").over(so_far), F.col("open_start"))
    parts = marked.join(starts, "block").select(record.alias("start"), "line_no", "line")
    joined = parts.groupBy("start").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    return joined.select(F.array_join(F.col("lines")["line"], "\n").alias("record"))


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames under names and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
