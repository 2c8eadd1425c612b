"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few random dimensions, shifted, and ordered along a
Hilbert curve through them; each of several curves has a projection and a
shift of its own. Spark sorts each ordering by range, and a query meets the
vectors in a window of places around its own on every curve. What the windows
find is merged and ranked by the exact inner product.

How near on a curve the neighbours lie depends on the data: a narrow window
does for vectors in clusters, while vectors without any structure need much of
the table. So the window is fitted: a sample of queries is answered exactly,
and the window is as wide as brings back ``RECALL`` of those neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.tables import read_table, stored

CURVES = 3
DIMENSIONS = 6
BITS = 8
RECALL = 0.95
SAMPLE_QUERIES = 64
_BLOCK = (2048, 65536)
#: Queries that meet a block of vectors at once, about.
QUERIES_PER_GROUP = 32768
_FOUND = "array<struct<distance:double,vec_id:long>>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell coordinates, after J. Skilling (2004)."""
    x = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of each level, coarsest first
        low = level - 1
        for axis in range(len(x)):
            upper = (x[axis] & level) != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip, level = np.zeros_like(x[0]), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> bit & 1)
    return key


def _order(width: int, scale: float, curves: int) -> Callable:
    def order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(width)
        axes = [np.linalg.qr(random.normal(size=(width, min(width, DIMENSIONS))))[0] for _ in range(curves)]
        shifts = [random.uniform(0, 0.25, size=a.shape[1]) for a in axes]
        for frame in frames:
            vectors = np.stack(frame["vector"].to_numpy()).astype(np.float64)
            for curve in range(curves):
                spread = 0.5 + 0.5 * np.tanh(0.8 * vectors @ axes[curve] / scale)  # about even over 0 to 1
                cells = ((0.75 * spread + shifts[curve]) * ((1 << BITS) - 1)).astype(np.int64)
                yield frame.assign(curve=curve, key=hilbert_keys(cells, BITS))[["curve", "key", "vec_id", "vector"]]

    return order


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """The k best (negative inner product, vec_id) of each query among these vectors."""
    answers = []
    for start in range(0, len(queries), 256):
        scores = queries[start : start + 256] @ vectors.T
        scores[query_ids[start : start + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(scores), -np.inf)
        for query, row, bound in zip(queries[start : start + 256], scores, least):
            # sums of one row are the same wherever it lies, so equal vectors tie exactly
            near = np.flatnonzero((row >= bound - 1e-9 * max(1.0, abs(bound)) if np.isfinite(bound) else row > -np.inf))
            exact = -(vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], exact))[:k]
            answers.append(list(zip(exact[best].tolist(), ids[near][best].tolist())))
    return answers


def _search_all(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Callable:
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = np.stack(frame["vector"].to_numpy()).astype(np.float64)
            yield pd.DataFrame({"query_id": query_ids, "found": _nearest(frame["vec_id"].to_numpy(), vectors, query_ids, queries, k)})

    return search


def _search_block(k: int) -> Callable:
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "found": pd.Series(dtype=object)})
        wanted, vectors = (np.stack(x.to_numpy()).astype(np.float64) for x in (queries["query"], block["vector"]))
        found = _nearest(block["vec_id"].to_numpy(), vectors, queries["query_id"].to_numpy(), wanted, k)
        return pd.DataFrame({"query_id": queries["query_id"].to_numpy(), "found": found})

    return search


def _merged(found: DataFrame, k: int) -> DataFrame:
    everything = F.array_sort(F.array_distinct(F.flatten(F.collect_list("found"))))
    return found.groupBy("query_id").agg(F.slice(everything, 1, k).alias("found"))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows whose vector is finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    nonzero = F.exists("embedding", lambda x: x != 0)
    return embeddings.where(F.col("embedding").isNotNull() & finite & nonzero).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )


def nearest_vectors(embeddings: DataFrame, is_query: str, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The k vectors with the largest inner product with each query, found approximately.

    embeddings needs ``vec_id`` (long, unique) and ``embedding`` (array of
    float or double); ``is_query`` is an SQL condition on ``vec_id``. Vectors
    that are null, zero or hold a null or non-finite component take no part,
    nor do those of another length than most have. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, nearest first and ties to the
    smaller vec_id. A query itself is never among its neighbours.
    """
    spark = embeddings.sparkSession
    usable = usable_vectors(embeddings)
    power = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    widths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.avg(power).alias("power"))
    common = widths.orderBy(F.desc("n"), "width").limit(1).collect()
    if not common:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, total, power_mean = common[0]
    usable = usable.where(F.size("vector") == width)

    vector_type = dict(usable.dtypes)["vector"]
    keyed = usable.mapInPandas(_order(width, float(np.sqrt(power_mean / width)), CURVES), f"curve int, key long, vec_id long, vector {vector_type}")
    # curves follow one another in one sorted table; a place in it is the rows of earlier tasks plus those before it in its own
    order = keyed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    order = stored(order.withColumn("task", F.spark_partition_id()).withColumn("nth", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "curves")
    tasks = sorted((r["task"], r["count"]) for r in order.groupBy("task").count().collect())
    before = np.cumsum([0] + [n for _, n in tasks]).tolist()
    starts = spark.createDataFrame([(task, start) for (task, _), start in zip(tasks, before)], "task int, start long")
    place = (F.col("start") + F.col("nth") - F.col("curve") * F.lit(total)).alias("place")
    placed = order.join(F.broadcast(starts), "task").select("curve", "vec_id", "vector", place)

    reach = _fitted_reach(usable, placed, is_query, k, recall)
    block = int(min(max(reach // 4, _BLOCK[0]), _BLOCK[1]))
    blocks = placed.select(F.col("curve").alias("on_curve"), F.floor(F.col("place") / block).alias("in_block"), "vec_id", "vector")
    first = F.floor(F.greatest(F.col("place") - reach, F.lit(0)) / block)
    last = F.floor(F.least(F.col("place") + reach, F.lit(total - 1)) / block)
    queries = placed.where(is_query).select(
        F.col("curve").alias("on_curve"), F.explode(F.sequence(first, last)).alias("in_block"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
    )
    # a wide window brings a share of all queries to each block; they are dealt into groups that fit in memory, each with the block
    groups = F.broadcast(queries.groupBy("on_curve", "in_block").agg(F.ceil(F.count("*") / QUERIES_PER_GROUP).alias("groups")))
    dealt = queries.join(groups, ["on_curve", "in_block"]).withColumn("nth", F.pmod(F.xxhash64("query_id"), "groups")).drop("groups")
    repeated = blocks.join(groups, ["on_curve", "in_block"]).withColumn("nth", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).drop("groups")
    key = ["on_curve", "in_block", "nth"]
    found = (
        dealt.groupBy(*key).cogroup(repeated.groupBy(*key))
        .applyInPandas(_search_block(k), f"query_id long, found {_FOUND}")
    )
    return _merged(found, k).select("query_id", F.posexplode("found").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.distance")).alias("score")
    )


def _fitted_reach(usable: DataFrame, placed: DataFrame, is_query: str, k: int, recall: float) -> int:
    """Places to look at on either side so that a sample of queries finds ``recall`` of its true neighbours."""
    sample = usable.where(is_query).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).toPandas()
    if not len(sample):
        return 0
    ids, vectors = sample["vec_id"].to_numpy(), np.stack(sample["vector"].to_numpy()).astype(np.float64)
    exact = _merged(usable.mapInPandas(_search_all(ids, vectors, k), f"query_id long, found {_FOUND}"), k).collect()
    pairs = [(r["query_id"], near["vec_id"]) for r in exact for near in r["found"]]
    if not pairs:
        return 0
    wanted = usable.sparkSession.createDataFrame([(int(i),) for i in {i for pair in pairs for i in pair}], "vec_id long")
    places = {(r["curve"], r["vec_id"]): r["place"] for r in placed.join(F.broadcast(wanted), "vec_id").drop("vector").collect()}
    gaps = [min(abs(places[c, a] - places[c, b]) for c in range(CURVES)) for a, b in pairs]
    return int(np.quantile(gaps, recall, method="higher"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
