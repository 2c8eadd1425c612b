"""Near-duplicate documents: groups of texts that share most of their word shingles.

1. Every text becomes its set of distinct five-word shingles and a SuperMinHash
   signature of that set (``shingles.py``).
2. Texts with equal sets form one class, of which one member goes on.
3. Signatures are cut into bands. Texts that agree in a whole band share a
   bucket; buckets with the same members are searched once.
4. In each bucket the full shingle sets decide: a union-find walk joins what is
   similar enough and returns one link per joined text, never all pairs. A
   bucket too large for one task is cut into blocks, and every pair of blocks
   is searched.
5. Connected components over those links are the groups.

With 40 bands of 5 slots a pair of similarity 0.75 misses every common bucket
with a chance of 2 in 100,000; more similar pairs miss less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.shingles import band_keys, mix, shingle_set, super_minhash
from sitescore.llm.tables import in_parts, read_table, stored, without_ids
from sitescore.operators.components import connected_components

SLOTS = 200
ROWS_PER_BAND = 5
MIN_PERCENT = 75
#: Shingles that one task compares at a time: 16 MB of hashes.
SHINGLES_PER_BLOCK = 1_000_000

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        sets = [shingle_set(text) for text in batch.column("text").to_pylist()]
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        keys = band_keys(super_minhash([sets[i] for i in full], SLOTS), ROWS_PER_BAND) if full else []
        for i, row in zip(full, keys):
            bands[i] = row
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def find_links(ids: np.ndarray, sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links from the least id of every group of similar sets to its other members.

    From each text not yet reached, the walk expands one text at a time: an
    inverted index of the shingles gives its overlap with all others at once.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    waiting = np.ones(len(sets), dtype=bool)
    links = []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached, group = [seed], [int(ids[seed])]
        while reached and waiting.any():
            at = reached.pop()
            first = np.searchsorted(shingles, sets[at])
            count = np.searchsorted(shingles, sets[at], side="right") - first
            before = np.concatenate(([0], np.cumsum(count)[:-1]))
            holders = owner[np.arange(count.sum()) + np.repeat(first - before, count)]
            common = np.bincount(holders, minlength=len(sets))
            found = np.flatnonzero(waiting & (100 * common >= min_percent * (sizes + sizes[at] - common)))
            waiting[found] = False
            reached.extend(found.tolist())
            group.extend(ids[found].tolist())
        least = min(group)
        links.extend((least, member) for member in group if member != least)
    return links


def _search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by bucket and block; each run of equal keys is searched as a whole."""
    key, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = find_links(np.array(ids), sets)
        return pa.RecordBatch.from_arrays([pa.array([link[end] for link in found], pa.int64()) for end in (0, 1)], names=["src", "dst"])

    for batch in in_parts(batches):
        for bucket, low, high, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            if (bucket, low, high) != key:
                if len(ids) > 1:
                    yield links()
                key, ids, sets = (bucket, low, high), [], []
            ids.append(doc_id)
            sets.append(shingle_set(text))
    if len(ids) > 1:
        yield links()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least 0.75.

    docs needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (least doc_id of the group) and ``kept`` (true for that document).
    Texts that are null, empty or blank have no shingles and stand alone. Rows
    that repeat a doc_id count as one document. A null doc_id belongs to no
    group: its component_id is null and it is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH_SCHEMA), "sketches")
    linked = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = linked.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    copies = stored(copies.where("n > 1").drop("n"), "copies")
    classed = linked.join(copies, ["set_a", "set_b"], "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))

    members = stored(
        classed.where("doc_id = class_id").select("doc_id", "n_shingles", F.explode("bands").alias("bucket")), "members"
    )
    shared = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.min("doc_id").alias("least"),
        F.sum("n_shingles").alias("shingles"),
    )
    searched = (
        shared.where("n > 1").groupBy("n", "who", "least")
        .agg(F.min("bucket").alias("bucket"), F.max("shingles").alias("shingles"))
        .select("bucket", F.ceil(F.col("shingles") / SHINGLES_PER_BLOCK).cast("int").alias("blocks"))
    )
    searched = stored(searched, "buckets")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = (
        members.join(searched, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id")
        .distinct()  # rows that repeat a doc_id would meet each other's copies
    )
    keys = ["bucket", "low", "high"]
    links = stored(
        placed.join(texts, "doc_id").select(*keys, "doc_id", "text")
        .repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(_search_buckets, "src long, dst long").distinct(),
        "links",
    )
    ends = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(ends, links).select(F.col("id").alias("class_id"), F.col("label").alias("group_id"))

    classes = sketches.drop("bands").join(copies, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("class_id", "doc_id")).otherwise(F.col("doc_id")).alias("class_id")
    )
    component = F.coalesce("group_id", "class_id")
    return classes.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return without_ids(docs, near_duplicate_groups(docs).where("NOT kept"))
