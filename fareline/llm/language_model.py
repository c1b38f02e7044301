"""Log-probabilities of documents under a log-bilinear language model.

The model predicts a word's class from the classes of the two words before it,
and the word from its class.  Frequent words are classes of their own; the rest
share classes by how they end.  Class vectors and position vectors are trained in
numpy with noise-contrastive estimation against class trigram counts of the whole
training text.  Matrix products over batches of contexts then give normalised
log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.text_arrays import Words, mix, slices, words
from fareline.session import table_path, work_root

# Classes: the start of a text, single words, common endings, and all other endings.
OWN_WORDS, OWN_ENDINGS = 47, 47
CLASSES = 1 + OWN_WORDS + OWN_ENDINGS + 1
START, OTHER = 0, CLASSES - 1
# Words whose counts every task holds; the counts of the others are joined.
DICTIONARY_WORDS = 300_000
# The token that ends every document.
END = int(mix(np.array([1], np.uint64), 99)[0])
SMOOTHING = 0.1

PARTS = ("row long, doc_id long, n_tokens long, n_known long, word_part double, "
         "class_part double, rare array<long>")


def tokens(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and end tokens of all texts: hashes, endings (last two bytes), first places."""
    texts = len(found.bounds) - 1
    bounds = found.bounds + np.arange(texts + 1)
    places = np.arange(len(found.hashes)) + found.owner
    hashes = np.full(bounds[-1], END, np.uint64)
    hashes[places] = found.hashes
    endings = np.zeros(bounds[-1], np.int64)
    last = found.data[found.ends - 1].astype(np.int64)
    before = found.data[np.maximum(found.ends - 2, found.starts)]
    endings[places] = last << 8 | before
    return hashes, endings, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, endings, _ = tokens(words(batch.column("text")))
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(endings[first].astype(np.int32)),
             pa.array(counts.astype(np.int64))], ["word", "ending", "n"])


@dataclass
class Vocabulary:
    """Counts of frequent words, and the class of every word."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    ending_classes: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The training count (-1 outside the dictionary) and class of each token."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return (np.where(known, self.counts[at], -1),
                np.where(known, self.classes[at], self.ending_classes[endings]))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the frequent words and the totals per ending from all word counts.

    At most ``DICTIONARY_WORDS`` words and 65,536 endings reach the driver.
    """
    level = F.floor(8 * F.log2("n")).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()
    least, held = None, 0
    for row in sorted(levels, key=lambda row: -row["level"]):
        held += row["words"]
        if held > DICTIONARY_WORDS:
            break
        least = row["level"]
    top = counts.where(level >= F.lit(least if least is not None else 1 << 20)).toArrow()
    hashes = top.column("word").to_numpy().view(np.uint64)
    numbers, endings = top.column("n").to_numpy(), top.column("ending").to_numpy()
    totals = (counts.groupBy("ending")
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow())
    by_ending = np.zeros((2, 1 << 16), np.int64)
    by_ending[:, totals.column("ending").to_numpy()] = (totals.column("n").to_numpy(),
                                                        totals.column("words").to_numpy())
    # The end token and the most frequent words form classes of their own.
    order = np.lexsort((hashes, -numbers, hashes != END))[:OWN_WORDS]
    own = np.full(len(hashes), -1)
    own[order] = 1 + np.arange(len(order))
    np.subtract.at(by_ending, (slice(None), endings[order]),
                   np.stack([numbers[order], np.ones_like(order)]))
    ending_classes = np.full(1 << 16, OTHER)
    common = np.argsort(-by_ending[0], kind="stable")[:OWN_ENDINGS]
    ending_classes[common] = 1 + OWN_WORDS + np.arange(len(common))
    class_tokens, class_words = (np.bincount(ending_classes, row, CLASSES) for row in by_ending)
    class_tokens[own[order]] += numbers[order]
    class_words[own[order]] += 1
    classes = np.where(own >= 0, own, ending_classes[endings])
    rank = np.argsort(hashes)
    return Vocabulary(hashes[rank], numbers[rank], classes[rank], ending_classes, class_tokens,
                      class_words)


def contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token the classes of the two tokens before it, as one number."""
    padded = np.concatenate(([START, START], classes))
    last, before = padded[1:-1].copy(), padded[:-2].copy()
    firsts = bounds[:-1]
    last[firsts] = before[firsts] = START
    seconds = firsts[np.diff(bounds) > 1] + 1
    before[seconds] = START
    return before * CLASSES + last


class _ClassCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES ** 3, np.int64)
        for batch in slices(batches, "text"):
            hashes, endings, bounds = tokens(words(batch.column("text")))
            _, classes = self.vocabulary.look_up(hashes, endings)
            counts += np.bincount(contexts(classes, bounds) * CLASSES + classes,
                                  minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used])], ["cell", "n"])


def train_classes(counts: np.ndarray, size: int = 24, noise: float = 10.0, steps: int = 250,
                  rate: float = 0.05, seed: int = 7) -> np.ndarray:
    """Train the log-bilinear class model; returns normalised log-probabilities.

    ``counts`` has one row per context (two classes) and one column per class.  A
    context's vector is the sum of its classes' position vectors; its product with
    the class vectors scores all classes.  Noise-contrastive estimation teaches the
    scores to tell real continuations from ``noise`` times as many drawn from the class
    frequencies; expectations replace drawn samples.
    """
    rng = np.random.default_rng(seed)
    seen = np.flatnonzero(counts.sum(axis=1))
    real = counts[seen] / counts.sum()
    frequency = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * CLASSES)
    fake = noise * real.sum(axis=1, keepdims=True) * frequency
    far, near = np.divmod(seen, CLASSES)
    picks = np.zeros((2, CLASSES, len(seen)), np.float32)
    picks[0, far, np.arange(len(seen))] = picks[1, near, np.arange(len(seen))] = 1
    values = {"far": rng.normal(0, 0.1, (CLASSES, size)), "near": rng.normal(0, 0.1, (CLASSES, size)),
              "word": rng.normal(0, 0.1, (CLASSES, size)), "bias": np.log(frequency)}
    first = {name: np.zeros_like(value) for name, value in values.items()}
    second = {name: np.zeros_like(value) for name, value in values.items()}
    for step in range(1, steps + 1):
        context = values["far"][far] + values["near"][near]
        scores = context @ values["word"].T + values["bias"]
        is_real = 1 / (1 + np.exp(np.clip(np.log(noise * frequency) - scores, -30, 30)))
        error = real * (1 - is_real) - fake * is_real
        back = error @ values["word"]
        slopes = {"far": picks[0] @ back, "near": picks[1] @ back, "word": error.T @ context,
                  "bias": error.sum(axis=0)}
        for name, slope in slopes.items():
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope ** 2
            values[name] += (rate * first[name] / (1 - 0.9 ** step)
                             / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-9))
    context = (values["far"][:, None] + values["near"][None]).reshape(-1, size)
    scores = context @ values["word"].T + values["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


class _Scorer:
    """Sums what is known about each document's tokens; lists the words still to look up."""

    def __init__(self, vocabulary: Vocabulary, log_classes: np.ndarray):
        self.vocabulary = vocabulary
        self.log_classes = (log_classes / np.log(10)).astype(np.float32).ravel()
        self.log_sizes = np.log10(vocabulary.class_tokens
                                  + SMOOTHING * (vocabulary.class_words + 1))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in slices(batches, "text"):
            hashes, endings, bounds = tokens(words(batch.column("text")))
            counts, classes = self.vocabulary.look_up(hashes, endings)
            held = counts >= 0
            word_part = np.where(held, np.log10(np.maximum(counts, 0) + SMOOTHING), 0)
            class_part = (self.log_classes[contexts(classes, bounds) * CLASSES + classes]
                          - self.log_sizes[classes])
            firsts = bounds[:-1]
            offsets = np.concatenate(([0], np.cumsum(~held)))[bounds].astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[~held].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(batch))), batch.column("doc_id").cast(pa.int64()),
                 pa.array(np.diff(bounds)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), firsts)),
                 pa.array(np.add.reduceat(word_part, firsts)),
                 pa.array(np.add.reduceat(class_part.astype(float), firsts)), rare],
                ["row", "doc_id", "n_tokens", "n_known", "word_part", "class_part", "rare"])
            row += len(batch)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all documents with a model learned from the ``training`` documents.

    Reads ``doc_id`` and ``text``; other columns are ignored and a null text counts as
    empty, which leaves its end token.  Returns per input row ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the model), both as
    log10 probabilities of the text.  Without training text every token is unknown.

    Word counts cover all training text and are shuffled by word.  Tasks hold those of
    the most frequent words; the others, each of which is rare, are joined.
    """
    work_root(docs.sparkSession)
    counts = (training.select("text").mapInArrow(_count_words, "word long, ending int, n long")
              .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))
              .checkpoint())
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not total:
        counts = docs.sparkSession.createDataFrame(
            [(END - (1 << 64) if END >> 63 else END, 0, 0)], "word long, ending int, n long")
    vocabulary = learn_vocabulary(counts.where("n > 0") if total else
                                  counts.withColumn("n", F.lit(1).cast("long")))
    cells = (training.select("text").mapInArrow(_ClassCounter(vocabulary), "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    trigrams = np.zeros(CLASSES ** 3)
    trigrams[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    if not total:
        trigrams += 1
        vocabulary.counts[:] = 0
    scorer = _Scorer(vocabulary, train_classes(trigrams.reshape(-1, CLASSES)))
    parts = docs.select("doc_id", "text").mapInArrow(scorer, PARTS).checkpoint()
    times = F.coalesce("n", F.lit(0))
    rare = (parts.select("row", F.explode("rare").alias("word"))
            .join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum((times > 0).cast("long")).alias("rare_known"),
                                F.sum(F.log10(times + SMOOTHING)).alias("rare_part")))
    base = float(np.log10(total + SMOOTHING * (types + 1)))
    word_part = F.col("word_part") + F.coalesce("rare_part", F.lit(0.0))
    return (parts.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (word_part - F.col("n_tokens") * base).alias("base_score"),
                    (word_part + F.col("class_part")).alias("score")))


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from nine tenths of them.

    ``held_out`` marks the tenth (by checksum of the id) that was not learned from.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0,
                          F.lit(False))
    return (score_documents(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))
