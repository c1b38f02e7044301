"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred table of vectors, X, is reduced to a small bidiagonal matrix by products
with X and its transpose in turn.  A left vector has one entry per row of the table,
so it is never held: it always equals X times a short vector, and that one is kept.
One pass over the table gives both products of a step.  The singular value
decomposition of the small matrix yields the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.stored import StepStore
from fareline.session import table_path

# An entry c is held as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Codes are kept below this size, so that sums over the table stay exact.
LARGEST_CODE = 1 << 40
# Up to this many dimensions all steps are made; beyond, steps end once the components stand.
ALL_STEPS = 128
TOLERANCE = 1e-14


def _encode(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Codes of the vectors that have ``size`` finite entries, as little-endian integers."""
    for batch in batches:
        column = batch.column("embedding")
        lengths = np.array(pa.compute.fill_null(pa.compute.list_value_length(column), -1))
        rows = np.flatnonzero(lengths == size)
        flat = pa.compute.list_flatten(column.take(pa.array(rows))).cast(pa.float64())
        with np.errstate(all="ignore"):
            codes = np.floor(SCALE * flat.to_numpy(zero_copy_only=False)).reshape(-1, size) + SHIFT
            usable = (np.abs(codes) < LARGEST_CODE).all(axis=1)
        codes = codes[usable].astype("<i8")
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(pa.array(rows[usable])),
             pa.array([row.tobytes() for row in codes], pa.binary())], ["vec_id", "codes"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("codes")
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


@dataclass
class CentredTable:
    """The coded vectors less their mean, and sums over all of them."""

    codes: DataFrame
    rows: int
    sums: np.ndarray

    def deviations(self, batch: pa.RecordBatch) -> np.ndarray:
        """``rows`` times each vector's distance from the mean: whole numbers, exact."""
        return self.rows * _matrix(batch) - self.sums

    def total(self, measure, size: int) -> np.ndarray:
        """Sum over all rows of what ``measure`` returns for a block of centred vectors."""
        table = self

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += measure(table.deviations(batch) / table.rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)],
                                             ["place", "value"])

        found = (self.codes.mapInArrow(work, "place long, value double")
                 .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
        total = np.zeros(size)
        total[found.column("place").to_numpy()] = found.column("value").to_numpy()
        return total

    def __getstate__(self) -> dict:
        return {"codes": None, "rows": self.rows, "sums": self.sums}


def encode_vectors(vectors: DataFrame, store: StepStore) -> CentredTable | None:
    """Code all usable vectors and store them; None if there are none."""
    sizes = (vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size"))
             .count().orderBy(F.desc("count"), "size").first())
    if sizes is None:
        return None
    size = sizes["size"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode(batches, size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size, np.int64), 0
        for batch in batches:
            total, rows = total + _matrix(batch).sum(axis=0), rows + len(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size + 1)), pa.array(np.append(total, rows))], ["place", "value"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    codes = store.keep(vectors.select("vec_id", "embedding")
                       .mapInArrow(encode, f"vec_id {kind}, codes binary"))
    found = {row["place"]: row["value"] for row in
             codes.mapInArrow(add_up, "place long, value long")
             .groupBy("place").agg(F.sum("value").alias("value")).collect()}
    if not found.get(size):
        return None
    return CentredTable(codes, found[size], np.array([found[i] for i in range(size)]))


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of ``vector`` at right angles to the basis; two rounds leave no trace."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def leading_components(table: CentredTable, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions of largest variance (as columns) and their variances, in falling order.

    Directions without variance are left out, so fewer than ``count`` may be returned.
    """
    size = len(table.sums)
    random = np.random.default_rng(11)
    right: list[np.ndarray] = []   # right vectors
    short: list[np.ndarray] = []   # what X turns into the left vectors
    pulled: list[np.ndarray] = []  # transposed X times the left vectors
    diagonal, above = [], []
    largest = 0.0
    vector = random.normal(size=size)
    link = 0.0
    while len(right) < size:
        right.append(vector / np.linalg.norm(vector))
        start = right[-1] - link * short[-1] if short else right[-1]

        def both_products(rows: np.ndarray, start: np.ndarray = start) -> np.ndarray:
            left = rows @ start
            return np.append(rows.T @ left, left @ left)

        *product, norm = table.total(both_products, size + 1)
        product = np.array(product)
        if short:
            overlap = np.array(short) @ product
            start = start - np.array(short).T @ overlap
            product = product - np.array(pulled).T @ overlap
            norm -= overlap @ overlap
        length = np.sqrt(max(norm, 0))
        largest = max(largest, length)
        if length <= 1e-12 * largest or not length:
            # X adds nothing in this direction: its left vector is zero.
            length, scale = 0.0, 0.0
        else:
            scale = 1 / length
        short.append(start * scale)
        pulled.append(product * scale)
        diagonal.append(length)
        vector = _orthogonal(pulled[-1] - length * right[-1], right)
        link = np.linalg.norm(vector)
        if link <= 1e-13 * largest or not link:
            # The directions reached so far are closed under X; go on from a new one.
            link, vector = 0.0, _orthogonal(random.normal(size=size), right)
        above.append(link)
        if size > ALL_STEPS and len(right) > count:
            left_ends = np.linalg.svd(_bidiagonal(diagonal, above))[0][-1, :count]
            if link and (np.abs(link * left_ends) <= TOLERANCE * largest).all():
                break
    _, deviations, turns = np.linalg.svd(_bidiagonal(diagonal, above))
    held = int((deviations[:count] > 1e-10 * max(deviations[0], 1e-300)).sum())
    components = np.array(right).T @ turns[:held].T
    return components, deviations[:held] ** 2 / table.rows


def _bidiagonal(diagonal: list[float], above: list[float]) -> np.ndarray:
    return np.diag(diagonal) + np.diag(above[:-1], 1)


class _Whitener:
    """One row per vector and component."""

    def __init__(self, table: CentredTable, components: np.ndarray, variances: np.ndarray):
        self.table, self.variances = table, variances
        self.turn = components / np.sqrt(variances)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(self.variances)
        for batch in batches:
            distances = self.table.deviations(batch)
            whitened = distances / self.table.rows @ self.turn
            fits = (distances.astype(float) ** 2).sum(axis=1) < 2 ** 63 * (1 - 1e-9)
            deviation = pa.array((distances ** 2).sum(axis=1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(batch)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(rows),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                 deviation.take(rows), pa.array(whitened.ravel())],
                ["vec_id", "component", "deviation", "whitened"])


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Coordinates of each vector along the ``count`` main components, scaled to unit variance.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Returns one row per
    vector and component: ``vec_id``, ``component`` (from 1, largest variance first), ``n``
    (vectors fitted), ``deviation`` (sum of the squared entries of n times the vector's
    distance from the mean; null beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity).

    Vectors that are null or empty, hold null or non-finite entries or such beyond about 1e9,
    or differ in length from most others are left out.  Repeated rows count each time.
    Components without variance do not appear, so a table of equal vectors gives no rows.
    """
    store = StepStore(vectors.sparkSession, "whitening")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation long, whitened double"
    table = encode_vectors(vectors, store)
    rows, explained, error = vectors.sparkSession.createDataFrame([], schema), [], 0.0
    if table is not None:
        spread = table.total(lambda block: (block ** 2).sum(axis=0), len(table.sums)).sum()
        components, variances = leading_components(table, count)
        if spread and len(variances):
            whitener = _Whitener(table, components, variances)
            turn, held = whitener.turn, len(variances)
            products = table.total(lambda block: ((block @ turn).T @ (block @ turn)).ravel(), held ** 2)
            error = float(np.abs(products.reshape(held, held) / table.rows - np.eye(held)).max())
            explained = (variances * table.rows / spread).tolist()
            rows = table.codes.mapInArrow(whitener, schema)
    shares = F.array(*map(F.lit, explained)) if explained else F.array(F.lit(0.0))
    return rows.select(
        "vec_id", "component", F.lit(table.rows if table else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(error).alias("identity_error"))


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight main components."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
