"""Merkle manifest of a document table: one root hash, and for each document the proof that it belongs to it.

Every document is a leaf. Within a language leaves are ordered by doc_id, and
every two neighbours are hashed into a parent until one node is left, the
language's subroot; subroots are hashed into the root in the same way. Whoever
holds the root can check a single document with the siblings on its path.

1. Leaves are sorted by language and doc_id over all tasks; row numbers within
   each task and the tasks' counts give every leaf its place.
2. The leaves below one node ten levels up form a block, one window partition.
   At level k a node stands on the row of its first leaf, so its sibling is the
   row 2^k further on or back: a lag and a lead of fixed offset, masked by the
   node's slot and by the number of nodes in the tree. First-child rows hash the
   parents. The way back down hands every leaf the siblings of its ancestors.
3. The tops of the blocks are the leaves of the next round, a thousandth as many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescore.llm.tables import read_table, stored

#: A block holds the 2^10 leaves below one node, so no task meets a whole language.
LEVELS_PER_BLOCK = 10
LEAF_FIELDS = {"doc_id": "long", "source": "string", "lang": "string", "n_chars": "long", "text": "string"}

_PATH = "array<struct<left: string, right: string>>"


def leaf_hash(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    parts = []
    for value in fields.values():
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(siblings, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def _climb(nodes: DataFrame) -> DataFrame:
    """Add to each row of a tree its block's number, the siblings up to the block's top, and on first rows the top.

    nodes: ``tree``, ``place`` (from 0, without gaps), ``size`` (rows of the tree), ``node`` and any others.
    """
    nodes = nodes.withColumn("block", F.shiftright("place", LEVELS_PER_BLOCK))
    block = Window.partitionBy("tree", "block").orderBy("place")

    def slot(level: int) -> Column:
        return F.col("place") % (2 << level)

    rows = nodes.withColumn("top", F.col("node"))
    for level in range(LEVELS_PER_BLOCK):
        width = 1 << level
        unfinished = F.col("size") > width
        rows = rows.withColumns({"_before": F.lag("top", width).over(block), "_after": F.lead("top", width).over(block)})
        left = F.when(slot(level) == width, F.col("_before"))
        right = F.when(slot(level) == 0, F.col("_after"))
        parent = F.sha2(F.concat("top", F.coalesce("_after", F.lit(""))), 256)
        rows = rows.withColumns({
            f"_at{level}": F.when(
                unfinished & (F.col("place") % width == 0),
                F.array(F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))),
            ),
            "top": F.when(slot(level) == 0, F.when(unfinished, parent).otherwise(F.col("top"))),
        }).drop("_before", "_after")

    rows = rows.withColumn("siblings", F.array().cast(_PATH))
    for level in reversed(range(LEVELS_PER_BLOCK)):
        width = 1 << level
        rows = rows.withColumn("_first", F.lag("siblings", width).over(block))
        above = F.when(slot(level) == width, F.col("_first")).otherwise(F.col("siblings"))
        own = F.coalesce(F.col(f"_at{level}"), F.array().cast(_PATH))
        rows = rows.withColumn("siblings", F.when(F.col("place") % width == 0, F.concat(own, above)))
        rows = rows.drop("_first", f"_at{level}")
    return rows


def _paths(nodes: DataFrame, largest: int) -> DataFrame:
    """``nodes`` with the ``siblings`` on each row's path to its tree's top, and that ``top``."""
    climbed = _climb(nodes)
    if largest <= 1 << LEVELS_PER_BLOCK:
        first = Window.partitionBy("tree", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return climbed.withColumn("top", F.first("top").over(first)).drop("block")
    blocks = 1 << LEVELS_PER_BLOCK
    tops = climbed.where(F.col("place") % blocks == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / blocks).alias("size"), F.col("top").alias("node")
    )
    upper = _paths(stored(tops, "manifest-blocks"), -(-largest // blocks)).select(
        "tree", F.col("place").alias("block"), "top", F.col("siblings").alias("_upper")
    )
    joined = climbed.drop("top").join(stored(upper, "manifest-tops"), ["tree", "block"])
    return joined.withColumn("siblings", F.concat("siblings", "_upper")).drop("_upper", "block")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the number of their language's ``tree``, their ``place`` in it and its ``size``."""
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("node")]
    rows = stored(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()),
        "manifest-leaves",
    ).withColumn("_part", F.shiftright("_row", 33))
    # one row for each task and language, so both windows see few rows
    runs = rows.groupBy("_part", "lang").agg(F.min("_row").alias("_start"), F.count("*").alias("_n"))
    one_language = Window.partitionBy("lang")
    so_far = one_language.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = stored(
        runs.select(
            F.col("_part").alias("_p"), F.col("lang").alias("_l"),
            (F.sum("_n").over(so_far) - F.col("_n") - F.col("_start")).alias("_shift"),
            F.sum("_n").over(one_language).alias("size"),
            (F.dense_rank().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1).cast("long").alias("tree"),
        ),
        "manifest-runs",
    )
    joined = rows.join(runs, (F.col("_part") == F.col("_p")) & F.col("lang").eqNullSafe(F.col("_l")))
    return joined.withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_p", "_l", "_shift")


def merkle_manifest(docs: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """The manifest: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``siblings`` and the ``carried`` columns.

    docs needs the columns of ``LEAF_FIELDS``; others are ignored, whatever
    their names. ``siblings`` lists, from the leaf up, what stands left and
    right of the path at each level, '' for nothing; ``fold`` turns it into the
    root. ``carried`` names further columns to compute from ``docs`` on the way.

    A null field differs from an empty one. Documents without a language form a
    tree of their own, before the others. Rows that repeat a doc_id are leaves
    of their own, ordered by their hash. An empty table gives no rows.
    """
    fields = {name: F.col(name).cast(kind) for name, kind in LEAF_FIELDS.items()}
    carried = carried or {}
    leaves = docs.select(
        fields["doc_id"].alias("doc_id"), fields["lang"].alias("lang"), leaf_hash(fields).alias("node"),
        *[column.alias(f"carried_{name}") for name, column in carried.items()],
    )
    placed = _placed(stored(leaves, "manifest-hashes"))
    largest = placed.agg(F.max("size")).first()[0] or 0
    paths = _paths(placed, largest)

    subroots = paths.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("top").alias("node"))
    subroots = stored(subroots, "manifest-subroots")
    languages = subroots.count()
    top = _paths(subroots.withColumn("size", F.lit(languages).cast("long")), languages).select(
        F.col("place").alias("tree"), F.col("top").alias("root"), F.col("siblings").alias("_upper")
    )
    return paths.join(stored(top, "manifest-root"), "tree").select(
        "doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("siblings", "_upper").alias("siblings"), *[F.col(f"carried_{name}").alias(name) for name in carried],
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it exposes a change of one number in every seventh document.

    Documents whose id has a CRC-32 divisible by 7 are checked with ``n_chars``
    raised by one, the others as they are; ``verified`` tells if the root still
    follows from the document and its siblings.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = {name: F.col(name).cast(kind) for name, kind in LEAF_FIELDS.items()}
    altered = F.crc32(fields["doc_id"].cast("string").cast("binary")) % 7 == 0
    claimed = F.when(altered, leaf_hash(fields | {"n_chars": fields["n_chars"] + 1}))
    rows = merkle_manifest(docs, {"claimed": claimed})
    path = F.array_join(F.transform("siblings", lambda at: F.concat(at["left"], at["right"])), "")
    rows = rows.withColumns({
        "proof_sha256": F.sha2(path, 256), "folded_root": fold(F.coalesce("claimed", "leaf"), F.col("siblings")),
    })
    return rows.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
