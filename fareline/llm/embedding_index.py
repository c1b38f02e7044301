"""Near-duplicate search over embeddings with a pivot permutation index.

A vector is described by its nearest reference points (pivots) in order.
Vectors that point the same way share most of them.  Inverted lists from pivot
to vectors retrieve candidates that share enough pivots; their cosine is then
computed exactly.  Pivots are chosen and ranked after the mean direction is taken off, as
many models give vectors that all point roughly the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.session import table_path, work_root

# Vectors in one part of a pivot's list; longer lists are split into pairs of parts.
LIST_PART = 4000
_ROWS = 512

DESCRIBED = "vec_id long, pivots array<int>, vector binary"


def unit_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that can be compared, and their vectors scaled to length one.

    Null vectors, other lengths, zero vectors, and null or non-finite components
    cannot be compared.
    """
    lengths = np.array(pa.compute.fill_null(pa.compute.list_value_length(column), -1))
    rows = np.flatnonzero(lengths == size)
    flat = pa.compute.list_flatten(column.take(pa.array(rows))).cast(pa.float64())
    vectors = flat.to_numpy(zero_copy_only=False).reshape(len(rows), size)
    with np.errstate(all="ignore"):
        scale = np.abs(vectors).max(axis=1, initial=0)
        vectors = vectors / scale[:, None]
        vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    usable = np.isfinite(vectors).all(axis=1)
    return rows[usable], vectors[usable]


def choose_pivots(vectors: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean direction and reference points around it, from at most ``8 * count`` vectors.

    The sample is the rows with the smallest hashed ids.
    """
    sample = (vectors.where("embedding is not null and size(embedding) > 0")
              .orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(8 * count)
              .toArrow().column(0).combine_chunks())
    if not len(sample):
        return np.zeros(0), np.zeros((0, 0))
    sizes = np.array(pa.compute.list_value_length(sample))
    return spread_pivots(unit_vectors(sample, int(np.bincount(sizes).argmax()))[1], count)


def spread_pivots(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors, and up to ``count`` directions in which some lie from it.

    A direction is passed over when a chosen one is nearly the same, so a crowded region
    does not take all pivots.
    """
    mean = points.mean(axis=0) if len(points) else np.zeros(points.shape[1])
    away = points - mean
    lengths = np.linalg.norm(away, axis=1)
    away = away[lengths > 1e-9] / lengths[lengths > 1e-9, None]
    if not len(away):
        # All vectors are equal; any one direction describes them.
        return mean, np.eye(1, len(mean))
    chosen: list[int] = []
    free = np.ones(len(away), bool)
    for i in range(len(away)):
        if free[i] and len(chosen) < count:
            chosen.append(i)
            free &= away @ away[i] < 0.8
    return mean, away[chosen]


class _Describer:
    def __init__(self, mean: np.ndarray, pivots: np.ndarray, nearest: int):
        self.mean, self.pivots, self.nearest = mean, pivots, min(nearest, len(pivots))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = unit_vectors(batch.column("embedding"), self.pivots.shape[1])
            order = np.argsort(-((vectors - self.mean) @ self.pivots.T), axis=1, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)),
                 pa.array(list(order[:, :self.nearest].astype(np.int32)), pa.list_(pa.int32())),
                 pa.array([vector.tobytes() for vector in vectors], pa.binary())],
                ["vec_id", "pivots", "vector"])


class _ListLinker:
    """Links the vectors of one pivot's list, or of two parts of it."""

    def __init__(self, n_pivots: int, shared: int, cosine: float, prefix: int):
        self.n_pivots, self.shared, self.cosine, self.prefix = n_pivots, shared, cosine, prefix

    def link(self, rows: pa.Table) -> pa.Table:
        pivot, low, high = (rows.column(name)[0].as_py() for name in ("pivot", "low", "high"))
        ids = rows.column("vec_id").to_numpy()
        part = rows.column("part").to_numpy()
        order = np.lexsort((ids, part))
        ids, part = ids[order], part[order]
        pivots = np.stack(rows.column("pivots").to_numpy())[order]
        vectors = np.stack([np.frombuffer(v) for v in rows.column("vector").to_pylist()])[order]
        has = np.zeros((len(ids), self.n_pivots), np.float32)
        np.put_along_axis(has, pivots, 1, axis=1)
        # A pair that meets in several lists counts only in that of its first common key.
        earlier = np.zeros_like(has)
        np.put_along_axis(earlier, np.sort(pivots, axis=1)[:, :self.prefix], 1, axis=1)
        earlier[:, pivot:] = 0
        links = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        right = np.flatnonzero(part == high)
        left = np.flatnonzero(part == low)
        for begin in range(0, len(left), _ROWS):
            mine = left[begin:begin + _ROWS]
            close = (has[mine] @ has[right].T >= self.shared) & ~(earlier[mine] @ earlier[right].T > 0)
            if low == high:
                close &= mine[:, None] < right[None, :]
            if not close.any():
                continue
            close &= vectors[mine] @ vectors[right].T >= self.cosine
            links[mine] += close.sum(axis=1)
            links[right] += close.sum(axis=0)
            for row in np.flatnonzero(close.any(axis=1)):
                together = np.unique(labels[np.append(right[close[row]], mine[row])])
                if len(together) > 1:
                    labels[np.isin(labels, together)] = together[0]
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found],
                         "linked": ids[labels[found]]})


def link_embeddings(vectors: DataFrame, cosine: float = 0.95, pivots: int | None = None,
                    nearest: int = 12, shared: int | None = None) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Returns one row
    per input row: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable
    by links) and ``kept`` (whether that is the vector itself).  Vectors that are
    null or zero, hold null or non-finite components, or differ in length from most
    of the pivot sample link with nothing.

    Every vector is indexed by its ``nearest`` pivots; pairs that share at least
    ``shared`` of them are verified in double precision.  ``pivots`` defaults to the
    square root of the number of vectors, between 64 and 4,096, so that lists grow
    slower than the table.  The more pivots there are, the fewer two similar vectors share:
    ``shared`` defaults to 4 for up to 256 pivots, 3 for up to 512, and 2 beyond.
    """
    work_root(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    if pivots is None:
        pivots = int(min(4096, max(64, vectors.count() ** 0.5)))
    mean, points = choose_pivots(vectors, pivots)
    if shared is None:
        shared = 4 if len(points) <= 256 else 3 if len(points) <= 512 else 2
    shared = min(shared, max(1, len(points)))
    keys = max(1, min(nearest, len(points)) - shared + 1)
    described = (vectors.where("vec_id is not null")
                 .mapInArrow(_Describer(mean, points, nearest), DESCRIBED) if len(points)
                 else vectors.sparkSession.createDataFrame([], DESCRIBED))
    # Two lists that share enough pivots also share one of their first keys in pivot order.
    keyed = described.withColumn("keys", F.slice(F.array_sort("pivots"), 1, keys)).checkpoint()
    sizes = (keyed.select(F.explode("keys").alias("pivot")).groupBy("pivot")
             .agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts")))
    listed = (keyed.withColumn("pivot", F.explode("keys")).drop("keys")
              .join(F.broadcast(sizes), "pivot")
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("pivot", F.least("part", "with").alias("low"),
                      F.greatest("part", "with").alias("high"), "part", "vec_id", "pivots",
                      "vector"))
    linker = _ListLinker(len(points), shared, cosine, keys)

    def link(rows: pa.Table) -> pa.Table:
        return linker.link(rows)

    links = (listed.groupBy("pivot", "low", "high")
             .applyInArrow(link, "vec_id long, links long, linked long").checkpoint())
    groups = connected_components(links, "vec_id", "linked")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def run_embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between all embeddings with a cosine of at least 0.95."""
    return link_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))
