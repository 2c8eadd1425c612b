"""Whitened embeddings: the principal components of all vectors, each scaled to variance one.

Vectors are compared on a fixed grid of whole numbers, so sums are exact and
repeated vectors are found by equality.

1. Every distinct vector enters the spectrum of its task by a centred update of
   rank one (``spectrum.py``). A task passes on only that spectrum, whose size
   depends on the number of dimensions alone.
2. Spectra are combined in groups, again by updates of rank one, until one is left.
3. A last pass refines it: the covariance of all distinct vectors, measured along
   the directions found, is a small matrix whose eigenvectors correct them
   (Rayleigh-Ritz). One more pass measures how white the result is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.spectrum import Spectrum
from sitescore.llm.tables import read_table, stored

MAX_COMPONENTS = 16
#: Steps of the grid in one unit, and the number that stands for zero.
GRID_STEPS = 64
GRID_ZERO = 1_000_000
#: Spectra that one task combines.
FAN_IN = 32

_LARGEST_ENTRY = float(2**46)
_SPECTRUM = "part long, count long, sums array<long>, spectrum array<double>, vectors array<double>"
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in whole grid steps, ``x``, of all rows without null or non-finite entries."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(
            entries, lambda c: F.floor(GRID_STEPS * F.greatest(F.least(c, F.lit(_LARGEST_ENTRY)), F.lit(-_LARGEST_ENTRY))) + GRID_ZERO
        ).alias("x"),
    )


def _row(part: int, spectrum: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({
        "part": [part], "count": [spectrum.count], "sums": [spectrum.sums],
        "spectrum": [spectrum.values], "vectors": [spectrum.vectors.ravel()],
    })


def _fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    spectrum = None
    for frame in frames:
        for x in frame["x"]:
            spectrum = spectrum or Spectrum.empty(len(x))
            spectrum.add([x])
    if spectrum:
        yield _row(TaskContext.get().partitionId(), spectrum)


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    total = None
    for row in rows.sort_values("part").itertuples():
        spectrum = Spectrum(row.count_, row.sums, row.spectrum, row.vectors.reshape(len(row.sums), -1))
        if total:
            total.combine(spectrum)
        else:
            total = spectrum
    return _row(int(rows["part"].min()) // FAN_IN, total)


def fitted_spectrum(distinct: DataFrame) -> Spectrum:
    """The spectrum of all vectors in column ``x``; the driver receives a single one."""
    parts = stored(distinct.mapInPandas(_fit, _SPECTRUM), "spectra")
    while parts.count() > 1:
        grouped = parts.groupBy(F.floor(F.col("part") / FAN_IN))
        parts = stored(grouped.applyInPandas(lambda rows: _combine(rows.rename(columns={"count": "count_"})), _SPECTRUM), "spectra")
    row = parts.first()
    sums = np.array(row["sums"], dtype=np.int64)
    return Spectrum(row["count"], sums, np.array(row["spectrum"]), np.array(row["vectors"]).reshape(len(sums), -1))


class Centred:
    """Vectors as distances from the mean, with no digits lost to the size of the sums."""

    def __init__(self, count: int, sums: np.ndarray):
        self.whole, rest = np.divmod(sums, count)
        self.part = rest / count

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part


def _covariance(distinct: DataFrame, centred: Centred, along: np.ndarray, count: int) -> np.ndarray:
    """Covariance of all vectors, measured along the columns of ``along``; tasks pass on one small matrix each."""
    size = along.shape[1]

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            if len(frame):
                y = centred(np.stack(frame["x"])) @ along
                total += y.T @ y
        yield pd.DataFrame({"i": np.repeat(np.arange(size), size), "j": np.tile(np.arange(size), size), "v": total.ravel()})

    cells = distinct.mapInPandas(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    out = np.zeros((size, size))
    for cell in cells:
        out[cell["i"], cell["j"]] = cell["v"]
    return out / count


def whitened_vectors(vectors: DataFrame, most: int = MAX_COMPONENTS) -> DataFrame:
    """One row for each vector and component, from the strongest of up to ``most`` components on.

    vectors needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Returns ``vec_id``, ``component`` (from 1), ``n``
    (distinct vectors), ``deviation`` (squared distance from the mean, times n²),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the identity).

    Vectors that are null or hold a null or non-finite entry are left out, and
    so are those with another length than most vectors have. Repeated rows come
    back repeated and count once in the fit. Along a direction without variance
    ``whitened`` is null. A deviation too large for a long is null. An empty
    table gives no rows. Entries beyond 2^46 count as 2^46.
    """
    spark = vectors.sparkSession
    rows = on_grid(vectors)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None or lengths["size"] == 0:
        return spark.createDataFrame([], _RESULT)
    size = lengths["size"]
    distinct, rows = distinct.where(F.size("x") == size), rows.where(F.size("x") == size)

    spectrum = fitted_spectrum(distinct)
    count, sums = spectrum.count, spectrum.sums
    centred = Centred(count, sums)
    values, turned = np.linalg.eigh(_covariance(distinct, centred, spectrum.vectors, count))
    trace = float(values.sum())
    strongest = np.argsort(-values, kind="stable")[:most]
    components, variances = (spectrum.vectors @ turned)[:, strongest], values[strongest]
    varied = variances > trace * size * np.finfo(float).eps
    scaled = components[:, varied] / np.sqrt(variances[varied])
    error = float(np.abs(_covariance(distinct, centred, scaled, count) - np.eye(scaled.shape[1])).max()) if varied.any() else 0.0

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            x = np.stack(frame["x"])
            white = np.full((len(x), len(varied)), None, dtype=object)
            white[:, varied] = centred(x) @ scaled
            apart = (count * x - sums).astype(object) if _is_large(x, count, sums) else count * x - sums
            deviation = (apart * apart).sum(axis=1)
            yield pd.DataFrame({
                "vec_id": frame["vec_id"].astype("Int64"), "deviation": [int(d) if d < 2**63 else None for d in deviation], "white": list(white),
            }).astype({"deviation": "Int64"})

    shares = F.array(*[F.lit(float(max(v, 0.0) / trace) if trace > 0 else 0.0) for v in variances])
    white = rows.mapInPandas(project, "vec_id long, deviation long, white array<double>")
    return white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def _is_large(x: np.ndarray, count: int, sums: np.ndarray) -> bool:
    """True if squared distances may leave the range of 64-bit numbers."""
    return bool(((count * x.astype(float) - sums) ** 2).sum(axis=1).max() > 2.0**62)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 16 strongest components."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
