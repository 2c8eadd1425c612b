"""Documents that say nearly the same, found by 64-bit SimHash fingerprints.

1. Each text becomes a fingerprint: bit by bit the majority of the hashes of its
   three-word shingles. Equal fingerprints go on as one.
2. Two fingerprints that differ in at most three bits differ in at most one bit
   in the left or in the right half. A Hamming code is a set of anchors in the
   space of such a half: every point lies within one bit of an anchor, the
   covering radius, so two points one bit apart both lie within two bits, radius
   plus threshold, of the first one's anchor. Each fingerprint is therefore sent
   to the 17 anchors at most two bits away, in both halves.
3. At each anchor the full fingerprints are compared, and links are returned that
   join what is near, not all pairs. Where too many meet at an anchor, they are
   dealt anew to anchors in the bits not used so far, by the same rule, so that
   no task has to hold a crowd.
4. Connected components over the links are the groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.shingles import mix
from sitescore.llm.tables import read_table, stored
from sitescore.operators.components import connected_components

WORDS_PER_SHINGLE = 3
SHINGLE_SEED = 42
MAX_DIFFERING_BITS = 3
#: Fingerprints that are compared at one anchor before the anchor is split.
CROWD = 10_000
#: Up to this many fingerprints at an anchor are compared with each other directly.
FEW = 8
#: Bytes of text that are hashed at a time.
PIECE = 4_000_000

_SPACE = re.compile(rb"[\x09-\x0d\x20]")
#: Row b holds the eight bits of byte b, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def shingle_hashes(text: str | None) -> Iterator[np.ndarray]:
    """XXH64 hashes of all three-word shingles, repeats included, a few megabytes of text at a time.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. One or two words are one shingle; no words are none.
    """
    data = (text or "").encode("utf-8")
    tail: list[bytes] = []
    start, hashed = 0, False
    while start < len(data):
        gap = _SPACE.search(data, start + PIECE)
        end = gap.start() if gap else len(data)
        words = tail + data[start:end].lower().split()
        start = end
        if len(words) >= WORDS_PER_SHINGLE:
            hashed = True
            runs = zip(*(words[i:] for i in range(WORDS_PER_SHINGLE)))
            yield np.array([xxhash.xxh64_intdigest(b" ".join(run), SHINGLE_SEED) for run in runs], dtype=np.uint64)
        tail = words[1 - WORDS_PER_SHINGLE :]
    if tail and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(tail), SHINGLE_SEED)], dtype=np.uint64)


def fingerprint(text: str | None) -> int:
    """Unsigned 64-bit fingerprint: a bit is 1 if it is set in over half of the hashes."""
    total, ones = 0, np.zeros(64, dtype=np.int64)
    for hashes in shingle_hashes(text):
        total += len(hashes)
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
        ones += (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def near_anchors(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors at most two bits from each point, as (number of the point, anchor).

    ``bits`` is a power of two. Anchors are the words of the Hamming code over
    the bits 1 to ``bits`` - 1, with bit 0 free. The numbers of a word's set
    bits, taken together by exclusive or, give 0 for an anchor, and otherwise
    what must be flipped: the bit of that number, or two bits whose numbers
    give it.
    """
    points = points.astype(np.uint64)
    places = np.arange(bits, dtype=np.uint64)
    syndrome = np.zeros(len(points), dtype=np.uint64)
    for k in range(bits.bit_length() - 1):
        members = np.bitwise_or.reduce(np.uint64(1) << places[(places >> np.uint64(k)) & np.uint64(1) == 1])
        syndrome |= (np.bitwise_count(points & members).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
    flips = np.where(places == 0, np.uint64(0), np.uint64(1) << places)
    other = syndrome[:, None] ^ places
    owner, first = np.nonzero((places < other) | ((syndrome[:, None] == 0) & (places == 0)))
    anchors = points[owner] ^ flips[first] ^ flips[other[owner, first].astype(np.int64)]
    # the nearest anchor leaves one flip for the free bit
    nearest = points ^ flips[syndrome.astype(np.int64)] ^ np.uint64(1)
    return np.concatenate((owner, np.arange(len(points)))), np.concatenate((anchors, nearest))


def dealt(prints: np.ndarray, keys: np.ndarray, free: np.ndarray, width: int) -> pd.DataFrame:
    """Send fingerprints to the anchors of both halves of their ``width`` free bits, which start at ``free``."""
    half = width // 2
    parts = []
    for used, left in ((0, half), (half, 0)):
        start = free + used
        points = (prints >> start.astype(np.uint64)) & np.uint64((1 << half) - 1)
        owner, anchors = near_anchors(points, half)
        key = mix(mix(anchors + np.uint64(1)) ^ keys[owner] ^ mix(start[owner].astype(np.uint64)))
        parts.append((key.view(np.int64), prints[owner].view(np.int64), (free + left)[owner]))
    key, value, free = (np.concatenate(column) for column in zip(*parts))
    return pd.DataFrame({"key": key, "src": value, "dst": np.int64(0), "free": free.astype(np.int32)})


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints that are near each other, one for each that is reached."""
    waiting = prints
    links = []
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(waiting ^ at) <= MAX_DIFFERING_BITS
            if near.any():
                found = waiting[near]
                links.extend((at, one) for one in found)
                reached.extend(found)
                waiting = waiting[~near]
    return links


def _links(src: np.ndarray, dst: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"key": np.int64(0), "src": src.view(np.int64), "dst": dst.view(np.int64), "free": np.int32(-1)})


def _compare(frames: Iterator[pd.DataFrame], width: int, most: int) -> Iterator[pd.DataFrame]:
    """Links (``free`` is -1) between the fingerprints at each anchor; rows arrive sorted by anchor.

    The members of an anchor with over ``most`` come back dealt anew, unless fewer than 16 bits are left to deal by.
    """
    held = None

    def crowd(rows: pd.DataFrame) -> pd.DataFrame:
        return dealt(rows["src"].to_numpy().view(np.uint64), rows["key"].to_numpy().view(np.uint64), rows["free"].to_numpy(), width)

    def whole(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys, prints = rows["key"].to_numpy(), rows["src"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        few = np.repeat(sizes <= FEW, sizes)
        for step in range(1, FEW):
            near = few[step:] & (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= MAX_DIFFERING_BITS)
            if near.any():
                yield _links(prints[:-step][near], prints[step:][near])
        for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
            if size > most and width >= 16:
                for at in range(start, start + size, most):
                    yield crowd(rows.iloc[at : min(at + most, start + size)])
                continue
            links = spanning_links(prints[start : start + size])
            if links:
                yield _links(*np.array(links, dtype=np.uint64).T.copy())

    crowded = None
    for frame in frames:
        if crowded is not None:  # the anchor that filled the last frames goes on
            same = frame["key"].to_numpy() == crowded
            if same.any():
                yield crowd(frame[same])
            if same.all():
                continue
            frame, crowded = frame[~same], None
        rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if rows.empty:
            continue
        last = rows["key"].to_numpy() == rows["key"].iat[-1]
        yield from whole(rows[~last]) if not last.all() else ()
        held = rows[last]
        if len(held) > most and width >= 16:
            yield crowd(held)
            crowded, held = held["key"].iat[0], None
    if held is not None:
        yield from whole(held)


_ROWS = "key long, src long, dst long, free int"


def fingerprint_links(prints: DataFrame, most: int = CROWD) -> DataFrame:
    """Links ``src``, ``dst`` that join all fingerprints (column ``print``, distinct) differing in at most three bits.

    ``most`` fingerprints at an anchor are compared by one task; more are dealt anew.
    """

    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), CROWD):
                values = frame["print"].to_numpy()[start : start + CROWD].view(np.uint64)
                yield dealt(values, np.zeros(len(values), dtype=np.uint64), np.zeros(len(values), dtype=np.int32), 64)

    open_rows = prints.select("print").mapInPandas(first, _ROWS)
    found = None
    for width in (32, 16, 8):
        placed = open_rows.repartition("key").sortWithinPartitions("key")
        rows = stored(placed.mapInPandas(lambda frames, width=width: _compare(frames, width, most), _ROWS), "fingerprint-links")
        links = rows.where("free < 0").select("src", "dst")
        found = links if found is None else found.union(links)
        open_rows = rows.where("free >= 0")
        if open_rows.isEmpty():
            break
    return found.distinct()


def _fingerprints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        prints = np.fromiter(map(fingerprint, frame["text"]), dtype=np.uint64, count=len(frame))
        yield pd.DataFrame({"doc_id": frame["doc_id"], "print": prints.view(np.int64)})


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the least doc_id of its group.

    docs needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Documents are linked if their fingerprints differ in at most three bits.
    Texts that are null, empty or blank have the fingerprint zero and are linked
    like others. Repeated rows come back repeated. A row without a doc_id gets a
    fingerprint but no component_id. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.mapInPandas(_fingerprints, "doc_id long, print long"), "fingerprints")
    distinct = stored(rows.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")

    source = distinct.select(F.col("print").alias("src"), F.col("id").alias("_src"))
    target = distinct.select(F.col("print").alias("dst"), F.col("id").alias("_dst"))
    links = stored(
        fingerprint_links(distinct).join(source, "src").join(target, "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")),
        "document-links",
    )
    ends = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    groups = distinct.join(connected_components(ends, links), "id", "left").select(
        "print", F.coalesce("label", "id").alias("component_id")
    )
    return rows.join(groups, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of documents near it."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))
