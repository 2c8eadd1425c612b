"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text more?

One dictionary is trained on toxic documents, the other on ordinary ones. Each
begins with what marks its own class: byte sequences found far more often in
its documents than in the other's, too often for chance. Both end in the words
that the classes share, in the same order, so these cost the same with either.
Whole texts are compressed in windows of a few words. The bytes that the toxic
dictionary saves, on average over the text and in its strongest run of windows,
go into a logistic curve fitted to the labels; so a toxic passage counts even
in a long text that is otherwise clean.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.tables import is_held_out, keep_rows, read_table, stored

#: Labelled documents to learn from, about: ordinary and toxic ones.
DOCS_PER_LABEL = (10000, 3000)
WINDOW_WORDS = 6
#: Windows of a run, about a hundred words.
RUN_WINDOWS = 16
#: Bytes of a marking sequence; the compressor leaves shorter repeats alone.
PART = 5
#: Bytes of each half of a dictionary.
DICTIONARY_BYTES = 4000
#: How many times as often a class must have a sequence for it to mark the class.
MARK_RATIO = 5
#: Anything but white space, digits and ASCII punctuation; longer runs are cut.
_WORD = re.compile(r"[^\s0-9!-/:-@\[-`{-~]{1,40}")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _parts(word: bytes) -> list[bytes]:
    return [word[i : i + PART] for i in range(len(word) - PART + 1)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        7, source_size=200, dict_size=2 * DICTIONARY_BYTES, min_match=PART,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    data.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=parameters)


def _savings(text: str | None, ordinary: Callable, toxic: Callable) -> np.ndarray:
    """Bytes that the toxic dictionary saves in each window of the whole text."""
    words = _words(text)
    windows = (f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode("utf-8") for i in range(0, len(words), WINDOW_WORDS))
    return np.array([len(ordinary(w)) - len(toxic(w)) for w in windows] or [0])


def strongest_run(savings: np.ndarray) -> int:
    """The most that any ``RUN_WINDOWS`` neighbouring windows save together; losses count as zero."""
    total = np.concatenate(([0], np.cumsum(np.maximum(savings, 0))))
    width = min(RUN_WINDOWS, len(savings))
    return int((total[width:] - total[: len(total) - width]).max())


def _features(dictionaries: tuple[bytes, bytes]) -> Callable[[list], np.ndarray]:
    """Mean saving and strongest run of every text."""
    ordinary, toxic = (_compressor(d).compress for d in dictionaries)

    def measure(texts: list[str | None]) -> np.ndarray:
        saved = (_savings(text, ordinary, toxic) for text in texts)
        return np.array([(s.mean(), strongest_run(s)) for s in saved], dtype=float).reshape(-1, 2)

    return measure


def _count_words_and_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and ordinary documents each word, and each part of a word, occurs."""
    for frame in frames:
        counts = {(is_word, toxic): Counter() for is_word in (True, False) for toxic in (0, 1)}
        for text, toxic in zip(frame["text"], frame["toxic"]):
            words = {f" {word} ".encode("utf-8") for word in _words(text)}
            counts[True, toxic].update(words)
            counts[False, toxic].update({part for word in words for part in _parts(word)})
        for is_word in (True, False):
            ordinary, toxic = counts[is_word, 0], counts[is_word, 1]
            items = list(ordinary.keys() | toxic.keys())
            yield pd.DataFrame({
                "item": items, "is_word": is_word, "toxic": [toxic[i] for i in items], "ordinary": [ordinary[i] for i in items]
            })


def _marks_class(own: Column, other: Column, n_own: int, n_other: int, n_items: int) -> Column:
    """Is an item much more frequent in a class, by a likelihood ratio that chance reaches in about one of all items?"""
    share = n_own / (n_own + n_other)
    ratio = own * F.log(own / ((own + other) * share))
    ratio += F.when(other > 0, other * F.log(other / ((own + other) * (1 - share)))).otherwise(0)
    return (own > 0) & (own * n_other >= MARK_RATIO * other * n_own) & (ratio >= math.log(max(n_items, 1)))


def _marking_text(words: list[bytes], marks: set[bytes]) -> bytes:
    """The stretches of words that consist of marking parts alone, those of the first words last, where they cost least."""
    text = b"\x01"
    for word in words:
        stretch = b""
        for part in [*_parts(word), b""]:
            if part in marks:
                stretch = stretch + part[-1:] if stretch else part
            elif stretch:
                if stretch not in text and len(text) + len(stretch) < DICTIONARY_BYTES:
                    text = b"\x01" + stretch + text
                stretch = b""
    return text


def train_dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary from rows of ``text`` and ``toxic`` (0 or 1), with some of each."""
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = stored(
        sample.mapInPandas(_count_words_and_parts, "item binary, is_word boolean, toxic long, ordinary long")
        .groupBy("item", "is_word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "word-counts",
    )
    words, parts = counts.where("is_word"), counts.where("NOT is_word")
    n_parts = parts.count()

    def most_frequent(items: DataFrame, by: Column) -> list[bytes]:
        # more than these would not fit into a dictionary
        return [bytes(r["item"]) for r in items.orderBy(by.desc(), "item").limit(4 * DICTIONARY_BYTES).collect()]

    def marking_text(own: str, other: str, n_own: int, n_other: int) -> bytes:
        marks = most_frequent(parts.where(_marks_class(F.col(own), F.col(other), n_own, n_other, n_parts)), F.col(own))
        if not marks:
            return b"\x01"
        frequent = words.where((F.col(own) > 0) & (F.col(own) * n_other >= MARK_RATIO * F.col(other) * n_own))
        return _marking_text(most_frequent(frequent, F.col(own)), set(marks))

    n_ordinary, n_toxic = totals.get(0, 0), totals.get(1, 0)
    in_both = F.least(F.col("ordinary") / max(n_ordinary, 1), F.col("toxic") / max(n_toxic, 1))
    common = most_frequent(words.where(F.octet_length("item") > PART), in_both)
    shared = b"".join(word[:-1] for word in common)[:DICTIONARY_BYTES] + b" "
    return (
        marking_text("ordinary", "toxic", n_ordinary, n_toxic) + shared,
        marking_text("toxic", "ordinary", n_toxic, n_ordinary) + shared,
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (intercept first) and feature scales, by Newton's method with a slight ridge."""
    scale = features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(features)), features / scale])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.full(len(beta), 0.01)
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (weights * (labels - p)) - ridge * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta, scale


def _learn(docs: DataFrame, labels: DataFrame) -> Callable[[], Callable[[list], np.ndarray]]:
    """A function that each task calls once to get the scorer of a list of texts."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return lambda: lambda texts: np.zeros(len(texts))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = {label: min(1.0, DOCS_PER_LABEL[label] / n) for label, n in totals.items()}
    wanted = labels.where(drawn < F.when(F.col("toxic") == 1, int(1e6 * share[1])).otherwise(int(1e6 * share[0])))
    # about DOCS_PER_LABEL ids of each kind, whatever the number of labels
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
    sample = stored(sample.select("text", "toxic").distinct(), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return lambda: lambda texts: np.zeros(len(texts))

    dictionaries = train_dictionaries(sample)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = _features(dictionaries)
        for frame in frames:
            yield pd.DataFrame(features(frame["text"].tolist()), columns=["mean", "run"]).assign(toxic=frame["toxic"].to_numpy())

    measured = sample.mapInPandas(measure, "mean double, run double, toxic int").toPandas()
    toxic = measured["toxic"].to_numpy(dtype=float)
    weights = np.where(toxic == 1, 1 / share[1], 1 / share[0])
    beta, scale = fit_logistic(measured[["mean", "run"]].to_numpy(), toxic, weights)

    def scorer() -> Callable[[list], np.ndarray]:
        features = _features(dictionaries)
        return lambda texts: 1 / (1 + np.exp(-np.clip(beta[0] + features(texts) / scale @ beta[1:], -30, 30)))

    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document's whole text is toxic.

    docs needs ``doc_id`` and ``text``; labels has ``doc_id`` and ``toxic`` (0
    or 1) of some of them, and about ``DOCS_PER_LABEL`` of each kind are
    learned from. Labels that are null or of unknown documents, and null
    texts, teach nothing. Returns one row per input row: ``doc_id``, ``score``
    (0 to 1) and ``predicted`` (1 from 0.5 on). A null or empty text has no
    window that saves anything and scores accordingly; without labelled texts of
    both kinds every score is 0.
    """
    scorer = _learn(docs, labels)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = scorer()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores(frame["text"].tolist())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be toxic."""
    scorer = _learn(docs, labels)

    def make_test() -> Callable[[list], list[bool]]:
        scores = scorer()
        return lambda texts: (scores(texts) < 0.5).tolist()

    return keep_rows(docs, make_test)


def learnable_labels(labels: DataFrame) -> DataFrame:
    """Labels of the documents that are not held out."""
    return labels.where(~is_held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    labels = learnable_labels(read_table(spark, data_dir, "labels"))
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
