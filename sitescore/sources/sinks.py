"""Writers and readers for the job outputs.

Tables are replaced whole on every run, as the scoring and report jobs
promise. Counts travel as headerless CSV so that the scoring job can load
every file of a counts folder; the options below keep text exact through
a round trip (commas, quotes, leading and trailing spaces, empty strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitescore.session import run_path

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Reading: an unquoted empty field is null and a quoted "" is the empty
# string. A null marker that text never holds (NUL) keeps Spark from also
# turning "" into null.
NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the table ``name``, replacing the earlier one, and read it back.

    Every run writes a version of its own, a folder under the output folder.
    The name is a view of the latest version, switched in one step once all
    rows are written: it resolves at any time, a failed run leaves the earlier
    version in place, and results that an earlier run returned stay readable.
    """
    spark = df.sparkSession
    path = run_path(spark, f"tables/{name}")
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # a plain table can't become a view
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.read.schema(df.schema).parquet(path)


def replace_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing it, and read it back.

    Rows of a partition are brought together first, in pieces of even size,
    so that a partition gets a few files rather than one from every task.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_counts_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headerless CSV folder; one file only when asked (it funnels one task)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_counts_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every file of a headerless CSV folder, with a fixed schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row, as JSON lines in a folder."""
    df.write.mode("overwrite").json(path)
