"""Token counts under a unigram vocabulary, without writing the tokens out.

The words of a batch that a worker has not met before are put in order, which
walks the trie of those words depth first: a word shares the path of its
longest common prefix with the word before it. The best score of every prefix
(the unigram model's forward score) is kept along the path, so a shared prefix
is scored once, and each word's count is stored where its path ends.

The vocabulary file ranks its pieces by frequency but has no probabilities.
By Zipf's law the piece of rank r has a probability in proportion to
1 / (r + 2.7); the segmentation with the highest product wins, and among equal
ones the shorter.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitescore.llm.tables import read_table

WORD_START = "▁"
#: Words whose count a worker remembers, about 150 MB.
REMEMBERED_WORDS = 1_000_000
_ZIPF_SHIFT = 2.7


def read_vocabulary(path: str) -> dict[str, float]:
    """Log probability of each piece of a sentencepiece model, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank + _ZIPF_SHIFT) for rank, i in enumerate(pieces)}


class TokenCounts(dict):
    """Number of tokens of each word met so far."""

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        self._vocabulary = vocabulary
        self._unknown = min(vocabulary.values(), default=0.0) - 10
        lengths: dict[str, set[int]] = {}
        for piece in vocabulary:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self._lengths = {last: sorted(n) for last, n in lengths.items()}

    def add(self, words: Iterable[str]) -> None:
        """Count every one of ``words``; earlier ones may be forgotten to make room."""
        words = set(words)
        new = words.difference(self)
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = words
        score, count, before = [0.0], [0], ""
        vocabulary, lengths = self._vocabulary, self._lengths
        for word in sorted(new):
            path = WORD_START + word
            shared = len(os.path.commonprefix((path, before)))
            del score[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                # a character outside the vocabulary is spelled in its UTF-8 bytes, one token each
                last = path[end - 1]
                best = score[end - 1] + self._unknown
                fewest = count[end - 1] + (1 if last == WORD_START else len(last.encode("utf-8")))
                for n in lengths.get(last, ()):
                    if n > end:
                        break
                    value = vocabulary.get(path[end - n : end])
                    if value is not None:
                        value += score[end - n]
                        if value > best or value == best and count[end - n] + 1 < fewest:
                            best, fewest = value, count[end - n] + 1
                score.append(best)
                count.append(fewest)
            self[word] = count[-1]
            before = path


def _count(path: str) -> Callable:
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenCounts(read_vocabulary(path))
        for frame in frames:
            for start in range(0, len(frame), 200):
                part = frame.iloc[start : start + 200]
                words = [(text or "").split() for text in part["text"]]
                tokens.add(word for row in words for word in row)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_words": [len(row) for row in words],
                    "n_tokens": [sum(map(tokens.__getitem__, row)) for row in words],
                })

    return count


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of unigram tokens of every document's whole text.

    vocabulary is the path of a sentencepiece model. docs needs ``doc_id`` and
    ``text``. Returns one row per input row: ``doc_id``, ``n_words`` (runs of
    characters other than white space) and ``n_tokens``; both are 0 for a text
    that is null, empty or blank.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(_count(vocabulary), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document with the 32,000-piece vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
