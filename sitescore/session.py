"""Where jobs write their tables and checkpoints.

Outputs go under ``spark.sitescore.outputDir`` when the session sets it,
otherwise under ``<spark.sql.warehouse.dir>/sitescore``. Checkpoints use the
session's ``spark.checkpoint.dir``; when a session has none, one is set
under the output folder, which lives on the same shared storage as the
warehouse.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.sitescore.outputDir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "sitescore")
    return root


def output_path(spark: SparkSession, name: str) -> str:
    """Folder for one named output; writing it replaces the earlier run's."""
    return _join(output_root(spark), name)


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that keeps progress (streams)."""
    return _join(output_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    The rows are kept while the checkpoint is written, so the plan runs once
    rather than once to count and once more to write.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written
