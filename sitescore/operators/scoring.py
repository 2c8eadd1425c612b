"""Rank-based safety scores.

For each of larceny, robbery and vehicle, a row's rank is 1 plus the number
of rows with a greater count, so ties share a rank and leave gaps. The
score is the mean of the three ranks scaled so the best row gets 10: more
crime means a better (smaller) rank number, so a high score means safe.

``order="numeric"`` compares counts as numbers. ``order="text"`` compares
their decimal text in character order ('9' > '20' > '100'), which is how
the published scores were made.

Ranks come from one histogram of the distinct values of all columns, not from
a window over all rows: only distinct values meet in a task. The rank table is
stored and looked up once for each column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescore.profiles import METRICS, RANK_COLUMNS
from sitescore.session import cut_lineage

ORDERS = ("numeric", "text")
#: Distinct values whose ranks are sent to all tasks; a row takes about 50 bytes.
BROADCAST_LIMIT = 500_000


def _in_order(value: str, order: str) -> Column:
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, got {order!r}")
    c = F.col(value)
    return c.cast("string") if order == "text" else c


def with_ranks(
    df: DataFrame, ranks: dict[str, str], order: str = "numeric", by: list[str] | None = None,
    broadcast_limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Add rank columns; ``ranks`` maps each new column to the column it ranks.

    A rank is 1 plus the number of rows of ``df`` (in the same ``by`` group)
    with a greater value. Ranked columns must share one type.
    """
    by = list(by or [])
    keys = {
        rank: F.struct(*by, F.lit(i).alias("_column"), _in_order(value, order).alias("_value"))
        for i, (rank, value) in enumerate(ranks.items())
    }
    values = df.select(F.explode(F.array(*keys.values())).alias("_key")).groupBy("_key").agg(F.count("*").alias("_n"))
    above = (
        Window.partitionBy(*[F.col("_key")[b] for b in by], F.col("_key._column"))
        .orderBy(F.col("_key._value").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    table = cut_lineage(values.select("_key", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("bigint").alias("_rank")))
    if table.count() <= broadcast_limit:
        table = F.broadcast(table)
    out = df.withColumns({f"_{rank}_key": key for rank, key in keys.items()})
    for rank in ranks:
        out = out.join(table.select(F.col("_key").alias(f"_{rank}_key"), F.col("_rank").alias(rank)), f"_{rank}_key")
    return out.select(*df.columns, *ranks)


def rank_desc(df: DataFrame, value: str, rank_col: str, order: str = "numeric", by: list[str] | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows of ``df`` (in the same ``by``
    group) with a greater ``value``."""
    return with_ranks(df, {rank_col: value}, order, by)


def rank_counts(counts: DataFrame, order: str = "numeric", by: list[str] | None = None) -> DataFrame:
    """Add larc_rank, robb_rank and veh_rank, each over the whole table (or
    within each ``by`` group)."""
    return with_ranks(counts, {RANK_COLUMNS[metric]: metric for metric in METRICS}, order, by)


def average_rank(ranked: DataFrame) -> DataFrame:
    total = F.col("larc_rank") + F.col("robb_rank") + F.col("veh_rank")
    return ranked.withColumn("avg_rank", total / F.lit(3.0))


def normalize_score(averaged: DataFrame, top: float = 10.0, by: list[str] | None = None) -> DataFrame:
    """score = avg_rank * top / max(avg_rank); the best row scores ``top``.

    Over the whole table the maximum is one scalar aggregate, fetched once
    and used as a literal, so no row ever has to meet every other row.
    Within ``by`` groups the maxima are one row per group, joined back.
    """
    if by:
        best = averaged.groupBy(*by).agg(F.max("avg_rank").alias("_best"))
        out = averaged.join(best, list(by), "inner")
        return out.withColumn("score", F.col("avg_rank") * F.lit(float(top)) / F.col("_best")).drop("_best")
    best = averaged.agg(F.max("avg_rank").alias("m")).first()["m"]
    if best is None:
        return averaged.withColumn("score", F.lit(None).cast("double"))
    return averaged.withColumn("score", F.col("avg_rank") * F.lit(float(top)) / F.lit(float(best)))


def score_counts(counts: DataFrame, order: str = "numeric", by: list[str] | None = None) -> DataFrame:
    """Counts plus larc_rank, robb_rank, veh_rank, avg_rank and score.

    Every input row is scored on its own: repeated rows and keys are not
    merged. With ``by``, rows are ranked and scaled within each group only.
    ``counts`` is read several times, so pass a stored table.
    """
    return normalize_score(average_rank(rank_counts(counts, order, by)), by=by)
