"""Pack tokenized documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. Their full pieces fill a
sequence each; everything else is packed by minimum bin slack: for one
sequence, a subset-sum table held in the bits of one integer finds the fullest
combination of the lengths still to be had, and that combination is removed.
Pieces of one length are interchangeable, so the search runs on a histogram of
at most ``capacity`` lengths, whatever the number of documents. A combination
is taken as often as its scarcest length allows, and each time uses a length
up, so there are at most ``capacity`` combinations. The result is a small table
of runs; every piece finds its sequence and offset there by its number among
the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitescore.llm.tables import read_table, stored

CAPACITY = 1024
END_OF_TEXT = 2
#: Words whose token ids a worker remembers, about 200 MB.
REMEMBERED_WORDS = 700_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space with the visible characters after it. The vocabulary doesn't take \x1c to \x1f for white space.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, nth long"


class TokenIds(dict):
    """Token ids of texts, as little-endian unsigned 32-bit integers in bytes.

    No token runs from a visible character into white space, so a text is
    encoded word by word and the ids of each word are remembered.
    """

    def __init__(self, folder: str):
        super().__init__()
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> bytes:
        ids = self._encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self._ids(word)
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._special):
            found = self._tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(found)}I", *found)
        return b"".join(map(self.__getitem__, _WORD.findall(text)))


def _pieces(folder: str, capacity: int, last: int, with_ids: bool) -> Callable:
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end, seen = TokenIds(folder), last.to_bytes(4, "little"), Counter()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = (tokens.encode(text) if text else b"") + end
                n = len(ids) // 4
                start, length = 0, n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), seen[length]) + ((part,) if with_ids else ()))
                    seen[length] += 1
                    start, length = start + length, capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "nth"] + ["ids"] * with_ids)

    return cut


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, repeats included, with the largest sum up to ``capacity`` that use the longest length to be had.

    Bit s of a table's integer says that the lengths seen so far can add up to s.
    """
    longest = max(counts)
    room = capacity - longest
    whole = (1 << room + 1) - 1
    lengths = sorted((n for n in counts if n <= room), reverse=True)
    tables = [1]
    for n in lengths:
        bits, copies, step = tables[-1], min(counts[n] - (n == longest), room // n), 1
        while copies > 0:  # 1, 2, 4, ... copies at a time
            take = min(step, copies)
            bits |= bits << take * n & whole
            copies, step = copies - take, 2 * step
        tables.append(bits)
        if bits >> room & 1:
            break
    left, chosen = tables[-1].bit_length() - 1, [longest]
    for i in range(len(tables) - 1, 0, -1):
        while not tables[i - 1] >> left & 1:
            chosen.append(lengths[i - 1])
            left -= lengths[i - 1]
    return chosen


def packing_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first, last, per_sequence, sequence, offset) for every run of interchangeable pieces.

    Pieces ``first`` to ``last`` of that length go ``per_sequence`` at a time
    into the sequences from ``sequence`` on, starting at ``offset``.
    """
    counts, used, runs, sequence = dict(counts), Counter(), [], 0
    while counts:
        chosen = Counter(fullest(counts, capacity))
        times = min(counts[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n, used[n], used[n] + times * k - 1, k, sequence, offset))
            used[n] += times * k
            offset += n * k
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
        sequence += times
    return runs


def _places(runs: list[tuple[int, int, int, int, int, int]]) -> Callable:
    """Looks up pieces by length and number; the runs are at most ``capacity`` combinations of some 45 lengths."""
    by_length: dict[int, list] = {}
    for length, *run in runs:
        by_length.setdefault(length, []).append(run)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {length: np.array(rows).T for length, rows in by_length.items()}
        for frame in frames:
            sequence, offset = np.empty(len(frame), dtype=np.int64), np.empty(len(frame), dtype=np.int64)
            for length, rows in frame.groupby("length").indices.items():
                first, _, per_sequence, start, shift = tables[length]
                nth = frame["nth"].to_numpy()[rows]
                run = np.searchsorted(first, nth, side="right") - 1
                sequence[rows] = start[run] + (nth - first[run]) // per_sequence[run]
                offset[rows] = shift[run] + (nth - first[run]) % per_sequence[run] * length
            yield frame.drop(columns="nth").assign(sequence_id=sequence, offset=offset)

    return place


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_of_text: int = END_OF_TEXT, with_ids: bool = False
) -> DataFrame:
    """Pack the documents' tokens into as few sequences of ``capacity`` tokens as possible.

    docs needs ``doc_id`` (long) and ``text``; other columns are ignored. Each
    row is a document of its own, repeated rows too; a null or empty text is
    the end token alone. Returns one row per piece: ``doc_id``, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, with ``with_ids`` also ``ids`` (little-endian unsigned
    32-bit), and its place: ``sequence_id`` and ``offset``. An empty table
    gives an empty result.
    """
    schema = _PIECE_SCHEMA + (", ids binary" if with_ids else "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInPandas(_pieces(tokenizer_dir, capacity, end_of_text, with_ids), schema)
    # each task numbers its pieces of every length from 0; what earlier tasks have goes before
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    sizes = stored(pieces.groupBy("length", "part").count(), "piece-lengths")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    numbered = pieces.join(sizes.select("length", "part", before.alias("before")), ["part", "length"])
    numbered = numbered.withColumn("nth", F.col("nth") + F.col("before"))

    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    kept = pieces.drop("part", "nth")
    placed = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema) + ", sequence_id long, offset long"
    return numbered.select(*kept.columns, "nth").mapInPandas(_places(packing_runs(counts, capacity)), placed)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
