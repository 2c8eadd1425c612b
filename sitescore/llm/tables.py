"""Reading corpus tables, and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.session import checkpoint_dir

HELD_OUT_FOLDS = 5
#: Rows whose texts a task holds as Python objects at a time.
ROWS_AT_A_TIME = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    The written copy cuts the lineage, is computed once however often it is
    read, and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model here ever learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def in_chunks(texts: list[str], most: int) -> Iterator[list[int]]:
    """Numbers of consecutive texts that together have at most ``most`` characters, or of one longer text."""
    chunk, size = [], 0
    for i, text in enumerate(texts):
        if chunk and size + len(text) > most:
            yield chunk
            chunk, size = [], 0
        chunk.append(i)
        size += len(text)
    if chunk:
        yield chunk


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that their texts take little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(start, ROWS_AT_A_TIME)


def keep_rows(docs: DataFrame, make_test: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """Rows of ``docs`` whose text passes a test; no column is touched and nothing is shuffled.

    ``make_test`` is called once in each task and returns the test of a list of texts.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in in_parts(batches):
            yield batch.filter(pa.array(test(batch.column("text").to_pylist()), type=pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not among ``ids``, which are sent to all tasks if they take under 32 MB."""
    ids = stored(ids.select("doc_id"), "dropped-ids")
    small = ids.count() <= 2_000_000
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_anti").select(*docs.columns)
