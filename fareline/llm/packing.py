"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing is planned on a histogram of piece lengths, not on documents: best-fit
runs over at most ``capacity`` distinct lengths with counts, and yields slots
("the next n pieces of this length go to these places").  Pieces then take
their slots by joining on their rank within their length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.text_arrays import slices
from fareline.session import table_path, work_root

CAPACITY = 2048
SEPARATOR = 0
RANKS_FILE, FULL_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# The fast encoder fails on far longer runs of white space than this.
LONG_GAP = 100_000
# How the byte-level vocabulary splits text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task int, place long")
PLAN = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, at long"


class Tokenizer:
    """A byte-level BPE vocabulary that travels to executors as the bytes of its two files.

    ``folder`` holds the vocabulary as ranks and as a full tokenizer.  The ranks serve the fast
    encoder; both give the same ids.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as file:
            self.ranks = file.read()
        with open(os.path.join(folder, FULL_FILE), encoding="utf-8") as file:
            self.full = file.read()
        self._fast = self._steady = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "full": self.full, "_fast": None, "_steady": None}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token written out in it gets its own id."""
        if len(text) >= LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
            if self._steady is None:
                self._steady = tokenizers.Tokenizer.from_str(self.full)
            return np.array(self._steady.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if self._fast is None:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, self.ranks.splitlines())}
            special = {token["content"]: token["id"] for token in json.loads(self.full)["added_tokens"]}
            self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens=special)
        return np.array(self._fast.encode(text, allowed_special="all"), dtype="<u4")


def cut_points(length: int, capacity: int) -> range | list[int]:
    """Where the pieces of a document begin; only the first may be shorter than ``capacity``."""
    head = length % capacity or capacity
    return [0, *range(head, length, capacity)] if length > capacity else [0]


class _PieceMaker:
    """Tokenises documents and numbers pieces of equal length within the task."""

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self.tokenizer, self.capacity = tokenizer, capacity

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(self.tokenizer.encode(text.as_py() or ""), np.uint32(SEPARATOR))
                cuts = cut_points(len(ids), self.capacity)
                for piece, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(ids)])):
                    size = end - start
                    crc = zlib.crc32(ids[start:end].astype("<u4").tobytes())
                    rows.append((doc_id, piece, start, size, crc, task, seen[size]))
                    seen[size] += 1
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple]:
    """Best-fit decreasing over a length histogram.

    Returns slots ``(length, first_rank, end_rank, per_sequence, first_sequence,
    at)``: pieces of that length with ranks in the range fill ``per_sequence``
    places in each sequence from ``first_sequence`` on, beginning at position
    ``at``.  Sequences with equal free space are handled as one group, so the
    work depends on the number of distinct lengths and not on the counts.
    """
    slots, sequences = [], 0
    spaces: list[int] = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if not groups[space]:
                insort(spaces, space)
            groups[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = groups[space].pop()
                if not groups[space]:
                    spaces.pop(at)
            else:
                space, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            each = space // length
            filled = min(count, left // each)
            rest = left - filled * each if filled < count else 0
            if filled:
                slots.append((length, rank, rank + filled * each, each, first, capacity - space))
                leave(space - each * length, first, filled)
            if rest:
                begin = rank + filled * each
                slots.append((length, begin, begin + rest, rest, first + filled, capacity - space))
                leave(space - rest * length, first + filled, 1)
            leave(space, first + filled + bool(rest), count - filled - bool(rest))
            rank += filled * each + rest
            left -= filled * each + rest
    return slots


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored and a null text counts
    as empty.  Each document's ids end with one separator id.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Repeated rows are packed as often as they
    occur; an empty table gives no rows.  Texts are tokenised once; the pieces are
    checkpointed without their ids.  The histogram (at most ``capacity`` rows) and
    the slot plan are the only data on the driver.
    """
    spark = docs.sparkSession
    work_root(spark)
    pieces = (docs.select("doc_id", "text")
              .mapInArrow(_PieceMaker(tokenizer, capacity), PIECES).checkpoint())
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"]
                 for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, capacity), PLAN)
    # A piece's rank within its length: pieces in earlier tasks, then its place in its own task.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = by_task.select("length", "task",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(before, ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("place")))
    turn = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(slots), "length")
            .where("rank >= first_rank and rank < end_rank")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(turn / F.col("per_sequence")))
                    .cast("long").alias("sequence_id"),
                    (F.col("at") + turn % F.col("per_sequence") * F.col("length"))
                    .alias("offset")))


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 2,048-token sequences.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")),
                          Tokenizer(os.environ["TOKENIZER_DIR"]))
