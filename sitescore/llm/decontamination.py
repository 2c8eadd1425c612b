"""Passages of benchmarks that occur in documents, exactly or with a few edits.

By the q-gram lemma, a copy of an n-character passage with k edits still shares
at least n + 1 - q * (k + 1) of its q-grams, and they lie on at most k + 1
neighbouring diagonals (place in the document minus place in the passage). So
shared q-grams are counted in overlapping bands of diagonals, only bands that
reach the bound are looked at again, and a banded alignment gives the edits.
Where a passage repeats itself, as a row of dashes does, equal q-grams within a
band's width stand for one, so a place in a document meets few of them.

Letter case of A-Z and the kind of white space don't matter. Lengths and edits
are counted in UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.tables import in_chunks, keep_rows, read_table

GRAM = 10
#: Edits allowed per byte of a passage.
EDIT_RATE = 0.06
#: Benchmark bytes that are sent to all tasks at a time.
BLOCK_BYTES = 8_000_000

_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\f\r", bytes(range(97, 123)) + b" " * 5)
_CHUNK = 2_000_000
#: Pairs of equal q-grams that are counted at a time.
_PAIRS = 1_000_000
_FILTER_BITS = 22


def _folded(text: str) -> bytes:
    return text.encode("utf-8").translate(_FOLD)


def _grams(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``GRAM`` bytes from each place on."""
    key, width, power = data.astype(np.uint32) + np.uint32(1), 1, 0x01000193
    total, covered = None, 0
    for bit in range(GRAM.bit_length()):
        if GRAM >> bit & 1:
            if total is None:
                total = key
            else:  # the part hashed so far stands before this one
                n = len(key) - covered
                total = total[:n] * np.uint32(power & 0xFFFFFFFF) + key[covered : covered + n] if n > 0 else key[:0]
            covered += width
        key = key[: max(0, len(key) - width)] * np.uint32(power & 0xFFFFFFFF) + key[width:]
        width, power = 2 * width, power * power & 0xFFFFFFFF
    total = total[: max(0, len(data) - GRAM + 1)]
    total = (total ^ total >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    return total ^ total >> np.uint32(13)


def edit_distance(passage: bytes, region: bytes, most: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the part of ``region`` closest to ``passage``, or None if over ``most`` edits."""
    at = region.find(passage)
    if at >= 0:
        return 0, at, at + len(passage)
    text = np.frombuffer(region, dtype=np.uint8)
    steps = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, dtype=np.int64), steps
    for i, byte in enumerate(passage, 1):
        change = cost[:-1] + (text != byte)
        above = cost[1:] + 1
        new = np.concatenate(([i], np.minimum(change, above)))
        begin = np.concatenate(([0], np.where(change <= above, start[:-1], start[1:])))
        # a run of skipped document bytes costs one each from the best place before it
        reach = np.minimum.accumulate((new - steps) * (len(text) + 1) + steps)
        source = reach % (len(text) + 1)
        cost, start = new[source] + steps - source, begin[source]
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class PassageIndex:
    """Finds the passages of one block of a benchmark in texts."""

    def __init__(self, passages: list[tuple[int, str]]):
        self.items = [(item_id, _folded(text).strip()) for item_id, text in passages]
        self.short: dict[str, list[int]] = {}
        for item_id, text in self.items:
            if 0 < len(text) < GRAM:
                self.short.setdefault(text.decode("latin-1"), []).append(item_id)
        self.items = [(item_id, text) for item_id, text in self.items if len(text) >= GRAM]
        lengths = np.array([len(text) for _, text in self.items], dtype=np.int64)
        # as many edits as the rate allows, but never so many that no q-gram need be shared
        self.edits = np.minimum((lengths * EDIT_RATE).astype(np.int64), lengths // GRAM - 1)
        self.bound = lengths + 1 - GRAM * (self.edits + 1)
        grams = [_grams(np.frombuffer(text, dtype=np.uint8)) for _, text in self.items]
        keys = np.concatenate(grams) if grams else np.empty(0, dtype=np.uint32)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        keys, item, place = keys[order], item[order], place[order]
        # of equal q-grams less than a band's width apart, the first stands for all
        block = place // (self.edits[item] + 1) if grams else place
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (item[1:] != item[:-1]) | (block[1:] != block[:-1])
        self.keys, self.item, self.place = keys[fresh], item[fresh], place[fresh]
        self.stands_for_more = np.diff(np.append(np.flatnonzero(fresh), len(keys))) > 1
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[self.keys >> np.uint32(32 - _FILTER_BITS)] = True

    def _find_short(self, folded: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """Passages too short for a q-gram, as whole words and without edits."""
        if not self.short:
            return
        longest_first = sorted(self.short, key=len, reverse=True)
        words = re.compile(r"(?<![0-9a-z\x80-\xff])(?=(" + "|".join(map(re.escape, longest_first)) + r")(?![0-9a-z\x80-\xff]))")
        for number, text in enumerate(folded):
            for match in words.finditer(text.decode("latin-1")):
                start = len(text[: match.start()].decode("utf-8", "ignore"))
                end = start + len(match[1].encode("latin-1").decode("utf-8", "ignore"))
                for item_id in self.short[match[1]]:
                    yield number, item_id, start, end, 0

    def _count_bands(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, band of diagonals and number of shared q-grams, wherever there are any."""
        grams = _grams(np.frombuffer(data, dtype=np.uint8))
        at = np.flatnonzero(self.known[grams >> np.uint32(32 - _FILTER_BITS)])
        first = np.searchsorted(self.keys, grams[at])
        count = np.searchsorted(self.keys, grams[at], side="right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        longest, span = max(len(t) for _, t in self.items), len(data) * 2 + 1_000_000
        keys, shared = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        ends = np.cumsum(count)
        low = 0
        while low < len(at):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + _PAIRS, side="right")))
            n = count[low:high]
            hit = np.arange(n.sum()) + np.repeat(first[low:high] - (ends[low:high] - n - before), n)
            item = self.item[hit]
            # bands are two widths wide and start every width, so any width of neighbouring diagonals lies within one
            band = (np.repeat(at[low:high], n) - self.place[hit] + longest) // (self.edits[item] + 1)
            key = item * span + band + 2
            # the q-grams that this one stands for lie up to a width further down
            key, n = np.unique(np.concatenate((key, key - 1, key[self.stands_for_more[hit]] - 2)), return_counts=True)
            keys, where = np.unique(np.concatenate((keys, key)), return_inverse=True)
            shared = np.bincount(where, weights=np.concatenate((shared, n)), minlength=len(keys)).astype(np.int64)
            low = high
        return keys // span, keys % span - 2, shared

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item_id, start, end, edits) of every passage found; places are in characters."""
        folded = [_folded(text) for text in texts]
        yield from self._find_short(folded)
        if not self.items:
            return
        data = b"\0".join(folded)
        starts = np.cumsum([0] + [len(f) + 1 for f in folded])
        item, band, shared = self._count_bands(data)
        enough = shared >= self.bound[item]
        longest = max(len(t) for _, t in self.items)
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for i, b in zip(item[enough].tolist(), band[enough].tolist()):
            item_id, passage = self.items[i]
            most, step = int(self.edits[i]), int(self.edits[i]) + 1
            low, high = b * step - longest - most, (b + 2) * step - longest + len(passage) + most
            # the middle of a passage cut off at the end of the last text lies behind it
            number = min(len(texts), int(np.searchsorted(starts, max(0, (low + high) // 2), side="right"))) - 1
            low, high = max(low, int(starts[number])) - int(starts[number]), min(high, int(starts[number + 1]) - 1) - int(starts[number])
            match = edit_distance(passage, folded[number][max(0, low) : high], most)
            if match:
                edits, start, end = match
                found.setdefault((number, i), []).append((edits, start + max(0, low), end + max(0, low)))
        for (number, i), matches in found.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(set(matches)):  # neighbouring bands see the same place
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    before = len(folded[number][:start].decode("utf-8", "ignore"))
                    inside = len(folded[number][start:end].decode("utf-8", "ignore"))
                    yield number, self.items[i][0], before, before + inside, edits


def _search(passages: list[tuple[int, str]]) -> Callable:
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(passages)
        for frame in frames:
            ids, texts = frame["doc_id"].tolist(), [t or "" for t in frame["text"]]
            for chunk in in_chunks(texts, _CHUNK):
                part = [texts[i] for i in chunk]
                rows = [
                    (ids[chunk[number]], item_id, start, end, edits, part[number][start:end])
                    for number, item_id, start, end, edits in index.find(part)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits", "found_text"])

    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size; usually one."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark passage with at most 6% edits.

    docs needs ``doc_id`` and ``text``, benchmark ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the
    document's text), ``edits`` and ``found_text``. Null and empty texts match
    nothing. Passages under ten bytes are found as whole words, without edits.
    Repeated document rows give their matches once more. A benchmark of more
    than 8 MB is searched in blocks, with one scan of the documents for each.
    """
    rows = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, start long, end long, edits int, found_text string"
    found = None
    for block in _blocks(benchmark):
        part = rows.mapInPandas(_search(block), schema)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage.

    Passages under ten bytes, single words such as an answer "yes", say nothing
    about where a text comes from and don't count here.
    """
    benchmark = benchmark.where(F.octet_length(F.trim("text")) >= GRAM)
    for block in _blocks(benchmark):
        docs = keep_rows(docs, _clean_test(block))
    return docs


def _clean_test(passages: list[tuple[int, str]]) -> Callable:
    def make_test() -> Callable[[list], list[bool]]:
        index = PassageIndex(passages)

        def clean(texts: list[str | None]) -> list[bool]:
            texts = [t or "" for t in texts]
            found = {chunk[number] for chunk in in_chunks(texts, _CHUNK) for number, *_ in index.find([texts[i] for i in chunk])}
            return [i not in found for i in range(len(texts))]

        return clean

    return make_test
