"""From raw documents to packed training sequences.

Toxic documents go first, then those in no recognisable language, all but one
of each group of near duplicates, and those that hold benchmark passages. What
is left is packed into sequences of tokens. Each stage's result is written as
Parquet and read back by the next, so a failed run resumes nothing but loses no
more than the stage it was in.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.decontamination import drop_contaminated
from sitescore.llm.language import keep_identified
from sitescore.llm.near_duplicates import drop_near_duplicates
from sitescore.llm.packing import pack_documents
from sitescore.llm.tables import is_held_out, read_table, stored
from sitescore.llm.toxicity import drop_toxic, learnable_labels


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, learnable_labels(read_table(spark, data_dir, "labels")))


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_identified(docs, docs.where(~is_held_out(F.col("doc_id"))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
