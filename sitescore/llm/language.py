"""Language identification by prediction by partial matching over bytes.

Per language, a context tree holds how often each byte followed every context
of up to three bytes. A byte costs its code length under the longest context
that knows it; each shorter context tried costs an escape. The statistics are
frozen after training, so the cost of every context and byte seen is worked
out beforehand and kept in sorted arrays. The language with the shortest code
wins. All 256 byte values count, so letters of every script stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.tables import in_chunks, is_held_out, keep_rows, read_table, stored

ORDER = 3
SYMBOLS = 256
UNKNOWN = "und"
#: Different texts that each language is learned from, about.
DOCS_PER_LANGUAGE = 400
_CHUNK = 2_000_000


def _contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code for every byte with its context, and where each text's codes start and end.

    Before a text stand spaces; codes that reach into the next text lie between an end and a start.
    """
    pad = b" " * ORDER
    encoded = [t.encode("utf-8") for t in texts]
    data = np.frombuffer(pad + pad.join(encoded), dtype=np.uint8).astype(np.uint32)
    code = data[: len(data) - ORDER].copy()
    for i in range(1, ORDER + 1):
        code *= SYMBOLS
        code += data[i : len(data) - ORDER + i]
    lengths = np.array([len(e) for e in encoded], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + ORDER)[:-1]))
    return code, starts, starts + lengths


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            code, starts, ends = _contexts(texts.tolist())
            codes, n = np.unique(np.concatenate([code[a:b] for a, b in zip(starts, ends)]), return_counts=True)
            yield pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": n})


class CodeLengths:
    """Bits that each context and byte costs in every language, from how often each was seen."""

    def __init__(self, trees: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self._languages = len(trees)
        #: For each order: contexts with their last byte and what these cost, contexts and what leaving them costs.
        self._orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order in range(ORDER + 1):
            endings = [codes.astype(np.uint32) & self._mask(order) for codes, _ in trees]
            known = np.unique(np.concatenate(endings))
            seen = np.stack([
                np.bincount(np.searchsorted(known, ending), weights=n, minlength=len(known)) for ending, (_, n) in zip(endings, trees)
            ], axis=1)
            contexts, at = np.unique(known >> 8, return_inverse=True)
            kinds, total = np.zeros((2, len(contexts), len(trees)))
            np.add.at(kinds, at, seen > 0)
            np.add.at(total, at, seen)
            total += kinds
            with np.errstate(divide="ignore", invalid="ignore"):
                leaving = np.where(kinds > 0, -np.log2(kinds / total), 0)
                bits = np.where(seen > 0, -np.log2(seen / total[at]), leaving[at] + self._shorter(known, order))
            self._orders.append((known, bits.astype(np.float32), contexts, leaving.astype(np.float32)))

    @staticmethod
    def _mask(order: int) -> np.uint32:
        return np.uint32(SYMBOLS ** (order + 1) - 1)

    def _shorter(self, codes: np.ndarray, order: int) -> np.ndarray:
        """What the last byte of each code costs in contexts shorter than ``order``."""
        bits = np.zeros((len(codes), self._languages), dtype=np.float32)
        rest = np.arange(len(codes))
        for shorter in range(order - 1, -1, -1):
            known, cost, contexts, leaving = self._orders[shorter]
            ending = codes[rest] & self._mask(shorter)
            at, is_known = _places(known, ending)
            bits[rest[is_known]] += cost[at[is_known]]
            rest, ending = rest[~is_known], ending[~is_known]
            if not len(rest):
                return bits
            at, is_known = _places(contexts, ending >> 8)
            bits[rest[is_known]] += leaving[at[is_known]]
        bits[rest] += np.float32(np.log2(SYMBOLS))
        return bits

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        """Bits of each code's last byte after the bytes before it, one column per language."""
        return self._shorter(codes, ORDER + 1)


def _places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value would be in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _scorer(trees: list[tuple[np.ndarray, np.ndarray]]) -> Callable:
    """Gives the number of each text's best language, -1 if it has none, that language's share, and its bits for a byte."""
    costs = CodeLengths(trees) if trees else None

    def score(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        readable = [i for i, t in enumerate(texts) if t and costs is not None and any(map(str.isalpha, t))]
        best, share, rate = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        for chunk in in_chunks([texts[i] for i in readable], _CHUNK):
            at = [readable[i] for i in chunk]
            code, starts, ends = _contexts([texts[i] for i in at])
            bits = np.stack([
                sum(costs(code[k : min(k + _CHUNK, b)]).sum(axis=0, dtype=np.float64) for k in range(a, b, _CHUNK))
                for a, b in zip(starts, ends)
            ])
            best[at], rate[at] = bits.argmin(axis=1), bits.min(axis=1) / np.maximum(np.array(ends) - np.array(starts), 1)
            share[at] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return best, share, rate

    return score


def _learn(training: DataFrame) -> tuple[list[str], Callable[[], Callable]]:
    """The languages, and a function that each task calls once to get the scorer."""
    known = training.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    # copies are drawn together and teach once, so the share to draw follows from the number of different texts
    counts = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    languages = sorted(counts)
    if not languages:
        return [], lambda: _scorer([])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    wanted = F.lit(False)
    for name in languages:
        wanted = wanted | (F.col("lang") == name) & (drawn < int(1e6 * min(1.0, DOCS_PER_LANGUAGE / max(1, counts[name]))) + 1)
    sample = stored(known.where(wanted).distinct(), "language-sample")
    table = (
        sample.mapInPandas(_count, "lang string, code long, n long")
        .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    )
    trees = [(part["code"].to_numpy(), part["n"].to_numpy()) for part in (table[table["lang"] == x] for x in languages)]
    return languages, lambda: _scorer(trees)


def identify_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The language of every document's whole text.

    training has ``text`` and ``lang``; about ``DOCS_PER_LANGUAGE`` different texts
    of each language are drawn from it by their text's hash, and rows without
    text or lang teach nothing. docs needs ``doc_id`` and ``text``. Returns
    one row per input row: ``doc_id``, ``lang_pred`` (``und`` for a text that
    is null or has no letter, or if there was nothing to learn from) and
    ``score``, the share of the best language in the probability that all
    languages give the text, 0 for ``und``. Equal code lengths go to the name
    that sorts first.
    """
    languages, scorer = _learn(training)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = scorer()
        for frame in frames:
            best, share, _ = score(frame["text"].tolist())
            names = [languages[i] if i >= 0 else UNKNOWN for i in best]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": names, "score": share})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, docs.where(~is_held_out(F.col("doc_id"))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no recognisable language.

    These are texts without a letter, and texts for which the best language
    needs over eight bits a byte, more than the plain bytes take: what it has
    learned is no help with them.
    """
    _, scorer = _learn(training)

    def make_test() -> Callable[[list], list[bool]]:
        score = scorer()

        def test(texts: list[str | None]) -> list[bool]:
            best, _, rate = score(texts)
            return ((best >= 0) & (rate <= 8)).tolist()

        return test

    return keep_rows(docs, make_test)
