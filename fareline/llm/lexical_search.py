"""Ranked lexical search with two hierarchies of maxima.

Query items and documents are vectors over the items' terms.  Both sides are halved
again and again into a hierarchy whose nodes hold the largest value of each
coordinate.  The product of an item node and a document node bounds every score
between them, so the pair is left as a whole when the bound is below the weakest
score that its items still keep.  What remains is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.stored import StepStore
from fareline.llm.text_arrays import NOT_WORD, slices, words
from fareline.session import table_path

# Items are searched in blocks of about this many characters, which bounds what tasks hold.
BLOCK_CHARS = 100_000
# Cells of the table of documents by terms that a task holds at once.
TABLE_CELLS = 1 << 22
# Members of a lowest node of either hierarchy.
LEAF = 16
_NO_ID = np.iinfo(np.int64).max


class _TermCounter:
    """Counts how often each document holds each term of the vocabulary."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(self.vocabulary)
        for batch in slices(batches, "text"):
            found = words(batch.column("text"), NOT_WORD)
            at = np.minimum(np.searchsorted(self.vocabulary, found.hashes), size - 1)
            known = self.vocabulary[at] == found.hashes
            cells, times = np.unique(found.owner[known] * size + at[known], return_counts=True)
            owners, terms = np.divmod(cells, size)
            offsets = pa.array(np.searchsorted(owners, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.counts),
                 pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
                ["doc_id", "n_terms", "terms", "times"])


@dataclass
class Hierarchy:
    """An order of the members, and per level the bounds and coordinate maxima of its nodes."""

    order: np.ndarray
    bounds: list[np.ndarray]
    maxima: list[np.ndarray]


def build_hierarchy(rows: np.ndarray, axes: np.ndarray) -> Hierarchy:
    """Halve the rows level by level, each node along the axis on which it is widest."""
    depth = max(0, int(math.log2(max(1, len(rows) / LEAF))))
    bounds = [np.arange(2 ** level + 1) * len(rows) // 2 ** level for level in range(depth + 1)]
    places = rows @ axes
    order = np.arange(len(rows))
    for edges in bounds[:-1]:
        for first, last in zip(edges[:-1], edges[1:]):
            members = order[first:last]
            axis = np.ptp(places[members], axis=0).argmax()
            order[first:last] = members[np.argsort(places[members, axis], kind="stable")]
    maxima = [np.maximum.reduceat(rows[order], bounds[-1][:-1], axis=0)]
    for _ in range(depth):
        maxima.insert(0, np.maximum(maxima[0][::2], maxima[0][1::2]))
    return Hierarchy(order, bounds, maxima)


class BestDocuments:
    """The best documents met so far for each item.

    ``weights`` has a row per item and a column per term.  All values are whole numbers
    whose sums stay below 2**53, so products in doubles are exact.
    """

    def __init__(self, weights: np.ndarray, axes: np.ndarray, keep: int):
        self.axes, self.keep = axes, keep
        self.items = build_hierarchy(weights, axes)
        self.weights = weights[self.items.order]
        self.scores = np.zeros((len(weights), keep))
        self.ids = np.full((len(weights), keep), _NO_ID)

    def search(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Score documents (a row of ``impacts`` each) where they can still matter."""
        docs = build_hierarchy(impacts, self.axes)
        ids, impacts = ids[docs.order], impacts[docs.order]
        alive = self._promising(docs)
        scores = np.zeros((len(ids), len(self.weights)))
        edges, item_edges = docs.bounds[-1], self.items.bounds[-1]
        for column in np.flatnonzero(alive.any(axis=0)):
            mine = slice(item_edges[column], item_edges[column + 1])
            turns = np.flatnonzero(np.diff(np.concatenate(([0], alive[:, column], [0]))))
            for first, last in zip(edges[turns[::2]], edges[turns[1::2]]):
                scores[first:last, mine] = impacts[first:last] @ self.weights[mine].T
        self._keep_best(ids, scores)

    def _promising(self, docs: Hierarchy) -> np.ndarray:
        """Which pairs of lowest nodes may hold a score that an item would keep."""
        weakest = np.maximum(self.scores[:, -1], 1)
        alive = np.ones((1, 1), bool)
        for level in range(max(len(docs.bounds), len(self.items.bounds))):
            doc_level = min(level, len(docs.bounds) - 1)
            item_level = min(level, len(self.items.bounds) - 1)
            alive = alive.repeat(len(docs.maxima[doc_level]) // alive.shape[0], axis=0)
            alive = alive.repeat(len(self.items.maxima[item_level]) // alive.shape[1], axis=1)
            least = np.minimum.reduceat(weakest, self.items.bounds[item_level][:-1])
            at = np.ix_(alive.any(axis=1), alive.any(axis=0))
            bound = docs.maxima[doc_level][at[0][:, 0]] @ self.items.maxima[item_level][at[1][0]].T
            alive[at] &= bound >= least[at[1]]
        return alive

    def _keep_best(self, ids: np.ndarray, scores: np.ndarray) -> None:
        better = scores >= np.maximum(self.scores[:, -1], 1)
        for item in np.flatnonzero(better.any(axis=0)):
            found = np.concatenate((self.scores[item], scores[better[:, item], item]))
            found_ids = np.concatenate((self.ids[item], ids[better[:, item]]))
            best = np.lexsort((found_ids, -found))[:self.keep]
            self.scores[item], self.ids[item] = found[best], found_ids[best]


class _Searcher:
    """Finds the best documents of its partition for all items of a block."""

    def __init__(self, item_ids: pa.Array, weights: np.ndarray, keep: int, n_docs: int,
                 all_terms: int):
        self.item_ids, self.weights, self.keep = item_ids, weights, keep
        self.n_docs, self.all_terms = n_docs, all_terms
        # Both hierarchies are cut along the main directions of the items.
        self.axes = np.linalg.svd(weights, full_matrices=False)[2][:8].T

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(self.weights, self.axes, self.keep)
        step = max(1, TABLE_CELLS // self.weights.shape[1])
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                best.search(part.column("doc_id").to_numpy(), self._impacts(part))
        item, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [self.item_ids.take(pa.array(best.items.order[item])), pa.array(best.ids[item, place]),
             pa.array(best.scores[item, place].astype(np.int64))], ["item_id", "doc_id", "score"])

    def _impacts(self, docs: pa.RecordBatch) -> np.ndarray:
        """How much each term counts in each document, damped by the document's length."""
        length = np.array([50 + 50 * n * self.n_docs // self.all_terms
                           for n in docs.column("n_terms").to_pylist()])
        rows = np.repeat(np.arange(len(docs)), pa.compute.list_value_length(docs.column("terms")))
        times = docs.column("times").flatten().to_numpy().astype(np.int64)
        impacts = np.zeros((len(docs), self.weights.shape[1]))
        impacts[rows, docs.column("terms").flatten().to_numpy()] = (
            1_000_000_000 * times // (1000 * times + 20 * length[rows]))
        return impacts


def _item_terms(items: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the items that have terms, all their terms, and the pairs of item and term."""
    ids = items.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    found = words(items.column("text").combine_chunks(), NOT_WORD)
    vocabulary, term = np.unique(found.hashes, return_inverse=True)
    used, item = np.unique(ids.indices.to_numpy()[found.owner], return_inverse=True)
    return ids.dictionary.take(pa.array(used)), vocabulary, item, term


def _search_block(docs: DataFrame, items: pa.Table, keep: int, store: StepStore) -> DataFrame | None:
    item_ids, vocabulary, item, term = _item_terms(items)
    if not len(vocabulary):
        return None
    counted = store.keep(docs.mapInArrow(
        _TermCounter(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<int>")
        .where("n_terms > 0"))
    n_docs, all_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    found = (counted.select(F.explode("terms").alias("term")).groupBy("term")
             .agg(F.count("*").alias("n")).toArrow())
    holders[found.column("term").to_numpy()] = found.column("n").to_numpy()
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                       for n in holders.tolist()])
    weights = np.zeros((len(item_ids), len(vocabulary)))
    weights[item, term] = rarity[term]
    searcher = _Searcher(item_ids, weights, keep, n_docs, all_terms or 1)
    kind = docs.sparkSession.createDataFrame(items.slice(0, 1)).schema["item_id"].dataType
    return (counted.where("doc_id is not null and size(terms) > 0")
            .mapInArrow(searcher, f"item_id {kind.simpleString()}, doc_id long, score long"))


def rank_documents(docs: DataFrame, items: DataFrame, keep: int = 50) -> DataFrame:
    """The ``keep`` highest-scoring documents of each query item.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other
    columns are ignored.  Terms are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  Rare terms weigh more; repeats count less and less, and less in long
    documents.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores are ranked by id, and only scores above 0 appear.

    Items without terms get no rows.  Rows of ``items`` with the same id form one item that
    has the terms of all of them.  Repeated documents are ranked one by one.  Texts without
    terms match nothing; documents without an id count in the statistics only.

    All documents are searched for each block of items.  A task returns at most ``keep``
    documents per item.
    """
    store = StepStore(docs.sparkSession, "lexical_search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = items.select("item_id", F.lit(0).cast("long").alias("doc_id"),
                         F.lit(0).cast("long").alias("score")).limit(0)
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        best = _search_block(docs, mine, keep, store)
        if best is not None:
            found = found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .select("item_id", "rank", "doc_id", "score"))


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "benchmark")))
