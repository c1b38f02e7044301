"""Language identification by mixture inference.

Each language is a distribution over byte trigrams, learned from labelled
documents.  A document is a mixture of languages: expectation-maximisation
estimates its proportions, and a language joins the mixture only when it
raises the log-likelihood by more than a penalty that grows with the
logarithm of the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.text_arrays import slices, text_bytes
from fareline.session import table_path

BUCKETS = 1 << 16
UNDETERMINED = "und"
# Texts above this many bytes are reduced to trigram counts piece by piece.
_PIECE = 8 << 20

# Letters a-z (either case) and the bytes of non-ASCII characters; all else separates words.
_FOLD = np.zeros(256, np.uint8)
_FOLD[65:91] = _FOLD[97:123] = np.arange(1, 27)
_FOLD[128:] = np.arange(128, 256)

RESULT = ("doc_id long, lang_pred string, score double, "
          "languages array<string>, proportions array<double>")


@dataclass
class LanguageProfiles:
    """Trigram probabilities per language; the last row stands for no trigram."""

    names: list[str]
    probabilities: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all texts and where each text begins.

    Every text is read between two separators, so a word's first and last
    letters are visible and no trigram spans two texts.
    """
    framed = pc.binary_join_element_wise("\n", pc.fill_null(texts, ""), "\n", "")
    data, offsets = text_bytes(framed)
    codes = _FOLD[data]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    keep[offsets[:-1]] = True
    begins = np.concatenate(([0], np.cumsum(keep)))[offsets]
    codes = codes[keep].astype(np.uint32)
    grams = np.full(len(codes), BUCKETS, np.uint32)
    if len(codes) > 2:
        packed = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
        grams[:-2] = (packed * np.uint32(2654435761)) >> np.uint32(16)
    grams[begins[1:] - 1] = BUCKETS
    short = begins[1:] - 2
    grams[short[short >= begins[:-1]]] = BUCKETS
    return grams, begins[:-1]


def _long_text_counts(text: str) -> np.ndarray:
    """Trigram counts of one very long text, read in pieces that overlap by two characters."""
    counts = np.zeros(BUCKETS + 1)
    for first in range(0, len(text), _PIECE):
        grams, _ = _trigrams(pa.array([text[max(0, first - 2):first + _PIECE]]))
        counts += np.bincount(grams, minlength=BUCKETS + 1)
    return counts


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        grams, begins = _trigrams(batch.column("text"))
        owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(grams))))
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            mine = grams[(langs == lang)[owner]]
            counts = np.bincount(mine, minlength=BUCKETS + 1)[:BUCKETS]
            totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)),
             pa.array(counts[used].astype(np.int64))], ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame) -> LanguageProfiles:
    """Learn trigram profiles from all rows of ``text`` and ``lang`` where both are set.

    What reaches the driver is one count per language and trigram bucket, at
    most 65,536 per language, however many documents there are.
    """
    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(_count_trigrams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    for column, name in enumerate(names):
        mine = counts[counts["lang"] == name]
        table[mine["bucket"].to_numpy(), column] += mine["n"].to_numpy()
    table /= table.sum(axis=0)
    return LanguageProfiles(names, np.vstack([table, np.zeros((1, len(names)))]))


def fit_mixture(likelihoods: np.ndarray, weights: np.ndarray, start: int, penalty: float,
                steps: int = 30) -> tuple[list[int], np.ndarray]:
    """Choose languages for one document and estimate their proportions.

    ``likelihoods`` holds one row per trigram and one column per language,
    ``weights`` how often each trigram occurs.  Starting from one language, the
    language that helps most is added while the gain exceeds ``penalty``.
    """
    chosen, shares = [start], np.ones(1)
    best = weights @ np.log(likelihoods[:, start])
    while len(chosen) < likelihoods.shape[1]:
        trials = []
        for extra in set(range(likelihoods.shape[1])) - set(chosen):
            columns = likelihoods[:, [*chosen, extra]]
            mixed = np.append(shares * 0.8, 0.2)
            for _ in range(steps):
                parts = columns * mixed
                mixed = weights @ (parts / parts.sum(axis=1, keepdims=True)) / weights.sum()
            trials.append((weights @ np.log(columns @ mixed), -extra, mixed))
        gain, extra, mixed = max(trials, key=lambda trial: trial[:2])
        if gain - best <= penalty:
            break
        chosen, shares, best = [*chosen, -extra], mixed, gain
    return chosen, shares


class _Predictor:
    def __init__(self, profiles: LanguageProfiles, penalty: float):
        self.profiles, self.penalty = profiles, penalty
        self.plain = profiles.probabilities.astype(np.float32)
        logs = np.log(np.maximum(profiles.probabilities, 1e-300))
        logs[-1] = 0
        self.logs = logs.astype(np.float32)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = self._predict(batch.column("text"))
            names, scores, languages, shares = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(languages, pa.list_(pa.string())),
                 pa.array(shares, pa.list_(pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages", "proportions"])

    def _predict(self, texts: pa.Array) -> list[tuple]:
        data, _ = text_bytes(texts)
        if len(texts) == 1 and len(data) > _PIECE:
            counts = _long_text_counts(texts[0].as_py())[:BUCKETS]
            grams = np.flatnonzero(counts).astype(np.uint32)
            weights, begins = counts[grams], np.zeros(1, np.int64)
            fits = (weights @ self.logs[grams])[None, :]
        else:
            grams, begins = _trigrams(texts)
            weights = None
            fits = np.add.reduceat(self.logs[grams], begins, axis=0, dtype=np.float64)
        ends = np.append(begins[1:], len(grams))
        if not self.profiles.names:
            return [(UNDETERMINED, 0.0, [], [])] * len(texts)
        best = fits.argmax(axis=1)
        # The likelihood is concave in the proportions, so what a mixture can gain over the best
        # single language is at most the largest slope there.  Only documents where that bound
        # exceeds the penalty go through expectation-maximisation.
        table = self.plain[grams]
        own = np.repeat(best, ends - begins)
        ratio = table / np.maximum(table[np.arange(len(grams)), own], 1e-30)[:, None]
        if weights is not None:
            ratio *= weights[:, None]
        slopes = np.add.reduceat(ratio, begins, axis=0, dtype=np.float64)
        sizes = slopes[np.arange(len(best)), best]
        penalties = self.penalty * np.log(sizes + 2)
        open_ended = slopes.max(axis=1) - sizes > penalties
        rows = []
        for i, start in enumerate(best):
            if not self._has_letters(texts[i], sizes[i]):
                rows.append((UNDETERMINED, 0.0, [], []))
                continue
            chosen, shares = [int(start)], np.ones(1)
            if open_ended[i]:
                mine, times = grams[begins[i]:ends[i]], weights
                if times is None:
                    mine, times = np.unique(mine[mine < BUCKETS], return_counts=True)
                chosen, shares = fit_mixture(self.profiles.probabilities[mine], times, int(start),
                                             penalties[i])
            order = sorted(range(len(chosen)), key=lambda k: (-shares[k], chosen[k]))
            share = shares[order[0]]
            if len(chosen) == 1:
                share = 1 / np.exp(np.maximum(fits[i] - fits[i, start], -700)).sum()
            names = [self.profiles.names[chosen[k]] for k in order]
            rows.append((names[0], float(min(1.0, share)), names, [float(shares[k]) for k in order]))
        return rows

    @staticmethod
    def _has_letters(text: pa.Scalar, grams: float) -> bool:
        if grams <= 0:
            return False
        value = text.as_py() or ""
        head = value[:64]
        return any(map(str.isalpha, head)) or any(map(str.isalpha, value))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles,
                       penalty: float = 8.0) -> DataFrame:
    """Predict each document's language from its whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``lang_pred`` (largest share of the mixture, ties to the first
    name), ``score`` (its share, or for a single language its posterior
    probability), and the chosen ``languages`` with their ``proportions``.  A null
    text, or one without letters, gives ``und`` with score 0; so does every text
    when nothing was learned.  ``penalty`` times the logarithm of the number of
    trigrams is what one more language must gain.
    """
    return docs.select("doc_id", "text").mapInArrow(_Predictor(profiles, penalty), RESULT)


def run_language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them.

    ``held_out`` marks the fifth (by checksum of the id) that was not learned from.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = learn_languages(docs.where(~held_out))
    return (identify_languages(docs, profiles)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred",
                    "score", "languages", "proportions"))
