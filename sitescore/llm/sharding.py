"""Shards of near-equal bytes by way of fixed virtual slots.

Every record hashes into one of some thousands of slots by its text, so equal
texts stay together. Bytes are summed per slot, and a small table maps slots
to shards: the largest slot first, each to the shard with the fewest bytes. A
text with more than its share, as when it makes up a third of all records, gets
a slot of its own, which is cut into parts by record id; no other text is ever
cut. Every version of the map is kept. When the data has grown, the latest one
is edited and as few slots move as it takes, so most records stay where they are.

Only the map, whose size is fixed by the number of slots, passes through the
driver; records are handled by built-in functions alone.
"""

from __future__ import annotations

import heapq
import json
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescore.llm.tables import read_table, stored
from sitescore.session import output_path

SHARDS = 8
SLOTS = 4096
#: A slot may hold this share of a shard before it is cut.
LARGEST_SLOT = 1 / 2
_MAP = "version int, slot long, parts int, part int, bytes long, shard int"


def _as_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    text = F.lit(json.dumps(rows))
    return spark.range(1).select(F.inline(F.from_json(text, f"array<struct<{_MAP.replace(' ', ':').replace(',:', ',')}>>")))


def slot_sizes(records: DataFrame, slots: int, shards: int) -> tuple[list[dict], Column, Column]:
    """Bytes of every slot part, and the expressions that give a record's slot and part.

    records needs ``doc_id``, ``text_hash`` and ``size``. A text over the limit
    of a slot has its hash as the number of its own slot; there are at most
    ``shards`` / ``LARGEST_SLOT`` of them.
    """
    slot = F.pmod("text_hash", F.lit(slots).cast("long"))
    sizes = {r["slot"]: r["bytes"] for r in records.groupBy(slot.alias("slot")).agg(F.sum("size").alias("bytes")).collect()}
    most = max(1.0, sum(sizes.values()) / shards * LARGEST_SLOT)
    crowded = [number for number, total in sizes.items() if total > most]
    texts = records.where(slot.isin(crowded)).groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    large = {r["text_hash"]: r["bytes"] for r in texts.where(F.col("bytes") > most).collect()} if crowded else {}
    for text, total in large.items():
        sizes[text % slots] -= total
    rows = [{"slot": number, "parts": 1, "part": 0, "bytes": total} for number, total in sizes.items() if total]
    if not large:
        return rows, slot, F.lit(0)
    parts = {str(text): int(-(-total // most)) for text, total in large.items()}
    cut = F.from_json(F.lit(json.dumps(parts)), "map<string,int>")[F.col("text_hash").cast("string")]
    part = F.when(cut.isNotNull(), F.pmod(F.xxhash64("doc_id", F.lit("part")), cut)).otherwise(0).cast("int")
    split = records.where(cut.isNotNull()).groupBy(F.col("text_hash").alias("slot"), cut.alias("parts"), part.alias("part"))
    rows += [r.asDict() for r in split.agg(F.sum("size").alias("bytes")).collect()]
    return rows, F.when(cut.isNotNull(), F.col("text_hash")).otherwise(slot), part


def latest_map(spark: SparkSession, folder: str) -> list[dict]:
    """The rows of the latest map version in a folder; none if it has no map."""
    try:
        versions = spark.read.schema(_MAP).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).collect()]


def balanced(sizes: list[dict], shards: int) -> list[dict]:
    """Version 1 of a map: the largest slots first, each to the emptiest shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for row in sorted(sizes, key=lambda r: (-r["bytes"], r["slot"], r["part"])):
        total, shard = heapq.heappop(heap)
        heapq.heappush(heap, (total + row["bytes"], shard))
        placed.append(row | {"shard": shard, "version": 1})
    return placed


def rebalanced(latest: list[dict], sizes: list[dict], shards: int, tolerance: float = 0.01) -> list[dict]:
    """The next version of a map for new sizes or another number of shards.

    Slots keep their shard unless it is gone or over the fair share by more
    than ``tolerance``; then its smallest slots move to the emptiest shard.
    """
    old = {(r["slot"], r["parts"], r["part"]): r["shard"] for r in latest}
    version = max((r["version"] for r in latest), default=0) + 1
    held: dict[int, list[dict]] = {shard: [] for shard in range(shards)}
    moving = []
    for row in sorted(sizes, key=lambda r: (-r["bytes"], r["slot"], r["part"])):
        held.get(old.get((row["slot"], row["parts"], row["part"])), moving).append(row)
    totals = {shard: sum(r["bytes"] for r in rows) for shard, rows in held.items()}
    fair = sum(r["bytes"] for r in sizes) / shards
    for shard, rows in held.items():
        while len(rows) > 1 and totals[shard] > fair * (1 + tolerance):
            totals[shard] -= rows[-1]["bytes"]
            moving.append(rows.pop())
    for row in sorted(moving, key=lambda r: (-r["bytes"], r["slot"], r["part"])):
        shard = min(totals, key=lambda s: (totals[s], s))
        held[shard].append(row)
        totals[shard] += row["bytes"]
    return [row | {"shard": shard, "version": version} for shard, rows in held.items() for row in rows]


def assign_shards(docs: DataFrame, map_folder: str, shards: int = SHARDS, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Every record's shard, and the slot map that decides it.

    docs needs ``doc_id`` and ``text``. The first table has one row per input
    row: ``doc_id``, ``size`` (UTF-8 bytes of the text, none if null, plus 1),
    ``text_crc32``, ``shard``, ``virtual_slot`` and ``position`` (gapless from
    0 within the shard). Null texts count as empty for the checksum. The map
    comes from the latest version in ``map_folder``, edited for these records,
    or is made anew if there is none; it is stored there as the next version.
    An empty table gives two empty results.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        ),
        "sized",
    )
    sizes, slot, part = slot_sizes(records, slots, shards)
    latest = latest_map(spark, map_folder)
    rows = rebalanced(latest, sizes, shards) if latest else balanced(sizes, shards)
    version = rows[0]["version"] if rows else 1
    _as_table(spark, rows).write.mode("overwrite").parquet(f"{map_folder}/version={version}")
    slot_map = _as_table(spark, rows)

    # one map row per slot part; their number is bounded by the number of slots and shards
    by_part = F.broadcast(slot_map.select("slot", "part", "shard"))
    placed = records.withColumns({"slot": slot, "part": part}).join(by_part, ["slot", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").alias("virtual_slot"), F.spark_partition_id().alias("task")
    )
    placed = stored(placed, "sharded")

    # records are numbered within what each task wrote of a shard; what earlier tasks wrote goes before
    group = ["task", "shard"]
    counts = placed.groupBy(*group).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("task")) - F.col("count")
    nth = F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "text_crc32")) - 1
    rows = placed.withColumn("nth", nth).join(counts.select(*group, before.alias("before")), group)
    position = (F.col("nth") + F.col("before")).alias("position")
    return rows.select("doc_id", "size", "text_crc32", "shard", "virtual_slot", position), slot_map


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together.

    The slot map of a data folder is kept with the outputs, and the next run edits it.
    """
    folder = output_path(spark, f"slot-maps/{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")
    rows, _ = assign_shards(read_table(spark, data_dir, "documents"), folder)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
