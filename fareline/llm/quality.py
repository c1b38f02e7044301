"""A quality classifier learned from heuristics instead of labels.

Several heuristics vote on each document: fit, unfit, or no opinion.
Expectation-maximisation over the vote patterns of the whole corpus estimates how
far each heuristic can be trusted and how likely a document is fit.  These
posteriors label a sample on which a hashed linear scorer is trained; the scorer
judges every document from its words and votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.text_arrays import NOT_WORD, mix, slices, text_bytes, word_hash, words
from fareline.session import table_path, work_root

# Insults that make a text unfit, in English, German, French and Spanish.
INSULTS = (
    "idiot moron loser scum clown trash stupid pathetic worthless disgusting "
    "dummkopf abschaum widerlich trottel imbécile ordure crétin débile "
    "idiota imbécil estúpido basura asqueroso"
).split()
# Heuristics: what they measure, from which value on they say unfit, below which fit.
HEURISTICS = {
    "doubled_signs": (0.3, 0.05),     # share of words that end in the same sign twice
    "bare_signs": (0.2, 0.05),        # share of words without letter or digit
    "capitals": (0.6, 0.4),           # share of capitals among A-Z letters
    "echoes": (0.3, 0.1),             # share of words equal to the word before
    "repeated_pairs": (0.6, 0.45),    # share of word pairs seen before in the text
    "signs": (0.1, 0.07),             # share of signs among all bytes but white space
    "insults": (1.0, 1.0),            # insults
    "insult_density": (0.002, 0.001),  # insults per word
}
FIT, UNFIT, SILENT = 1, 0, 2
BUCKETS = 1 << 16
# Documents with fewer words than this get no opinion on repetition and shares.
FEW_WORDS = 8
SAMPLE = 4000

_SIGN = NOT_WORD.copy()
_SIGN[[9, 10, 11, 12, 13, 32]] = False


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def measure(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Values of all heuristics per text (one row each), and each text's distinct word hashes."""
    found, plain = words(texts), words(texts, NOT_WORD)
    data, offsets = text_bytes(texts)
    n_words = np.maximum(found.counts, 1)
    last, before = data[found.ends - 1], data[np.maximum(found.ends - 2, 0)]
    long = found.ends - found.starts > 1
    signs = np.concatenate(([0], np.cumsum(_SIGN[data])))
    word_signs = signs[found.ends] - signs[found.starts]
    same_text = np.zeros(len(found.hashes), bool)
    same_text[1:] = found.owner[1:] == found.owner[:-1]
    previous = np.roll(found.hashes, 1)
    pairs = mix(previous ^ mix(found.hashes, 5), 6)
    distinct = [len(np.unique(pairs[a:b])) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    capital = (data >= 65) & (data < 91)
    letter = capital | ((data >= 97) & (data < 123))
    insults = _per_text(np.isin(plain.hashes, [np.uint64(word_hash(w)) for w in INSULTS]),
                        plain.bounds)
    filled = np.maximum(_per_text(found.ends - found.starts, found.bounds), 1)
    values = np.stack([
        _per_text(long & (last == before) & _SIGN[last], found.bounds) / n_words,
        _per_text(word_signs == found.ends - found.starts, found.bounds) / n_words,
        _per_text(capital, offsets) / np.maximum(_per_text(letter, offsets), 1),
        _per_text(same_text & (previous == found.hashes), found.bounds) / n_words,
        1 - np.array(distinct) / n_words,
        _per_text(_SIGN[data], offsets) / filled,
        insults,
        insults / n_words], axis=1)
    return values, [np.unique(plain.hashes[a:b])
                    for a, b in zip(plain.bounds[:-1], plain.bounds[1:])]


def cast_votes(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Votes of all heuristics: one row per text, one column per heuristic."""
    unfit, fit = np.array(list(HEURISTICS.values())).T
    votes = np.where(values >= unfit, UNFIT, np.where(values < fit, FIT, SILENT))
    short = n_words < FEW_WORDS
    votes[short, :len(HEURISTICS) - 2] = SILENT
    return votes


def _pattern(votes: np.ndarray) -> np.ndarray:
    return votes @ 3 ** np.arange(votes.shape[1])


def _votes_of(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = batch.column("text")
        votes = cast_votes(measure(texts)[0], words(texts).counts)
        yield pa.RecordBatch.from_arrays([pa.array(_pattern(votes)), texts.is_valid()],
                                         ["pattern", "filled"])


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """How likely a document with each vote pattern is fit.

    Expectation-maximisation for one hidden class and votes that are independent
    within it.  It starts from the view that one unfit vote raises doubt and two
    settle it.  A silent heuristic says nothing.
    """
    votes = _votes_of(patterns)
    against = (votes == UNFIT).sum(axis=1)
    fit = np.choose(np.minimum(against, 2), [0.99, 0.4, 0.02])
    for _ in range(steps):
        logs = []
        # Before any count, a heuristic hardly ever accuses a fit document.
        for belief, prior in ((fit, (0.01, 1.0)), (1 - fit, (1.0, 1.0))):
            weight = counts * belief
            log = np.full(len(patterns), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for column in votes.T:
                said = [weight[column == vote].sum() + prior[vote] for vote in (UNFIT, FIT)]
                chance = np.log(np.array(said) / sum(said))
                log += np.where(column == SILENT, 0, chance[np.minimum(column, 1)])
            logs.append(log)
        fit = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return fit


def _features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Vote pattern of each text, and its features: hashed words, then votes against it."""
    values, found = measure(texts)
    votes = cast_votes(values, words(texts).counts)
    return _pattern(votes), [
        np.concatenate([(hashes >> np.uint64(48)).astype(np.int32),
                        (BUCKETS + np.flatnonzero(vote == UNFIT)).astype(np.int32)])
        for vote, hashes in zip(votes, found)]


def _weigh(places: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Weights of features: the words of a text share a length of one, each vote counts one."""
    word = places < BUCKETS
    lengths = np.sqrt(np.maximum(np.bincount(owner, word, texts), 1))
    return np.where(word, 1 / lengths[owner], 1.0)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        patterns, places = _features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("draw"), pa.array(patterns), pa.array(places, pa.list_(pa.int32()))],
            ["draw", "pattern", "places"])


@dataclass
class Scorer:
    """Linear weights over hashed words and votes."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: list[np.ndarray]) -> np.ndarray:
        places = np.concatenate(features)
        owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
        values = self.weights[places] * _weigh(places, owner, len(features))
        sums = np.bincount(owner, values, len(features))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def train_scorer(places: np.ndarray, counts: np.ndarray, fit: np.ndarray, steps: int = 150,
                 decay: float = 1e-4) -> Scorer:
    """Logistic regression on posterior labels, by adaptive gradient steps over all samples.

    ``places`` holds the features of all texts one after another, ``counts`` how many each has.
    """
    weights, bias = np.zeros(BUCKETS + len(HEURISTICS)), 0.0
    if not len(counts):
        return Scorer(weights, 1.0)
    owner = np.repeat(np.arange(len(counts)), counts)
    values = _weigh(places, owner, len(counts))
    squares, bias_square = np.full(len(weights), 1e-8), 1e-8
    for _ in range(steps):
        scores = np.bincount(owner, weights[places] * values, len(counts)) + bias
        error = (fit - 1 / (1 + np.exp(-np.clip(scores, -30, 30)))) / len(counts)
        slope = np.bincount(places, values * error[owner], len(weights)) - decay * weights
        squares += slope ** 2
        bias_square += error.sum() ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        bias += 0.3 * error.sum() / np.sqrt(bias_square)
    return Scorer(weights, bias)


class _Judge:
    def __init__(self, scorer: Scorer, posteriors: np.ndarray, columns: list[str]):
        self.scorer, self.posteriors, self.columns = scorer, posteriors, columns

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            patterns, features = _features(batch.column("text"))
            score = self.scorer.probabilities(features)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in self.columns), pa.array(score),
                 pa.array(self.posteriors[patterns]), pa.array(score >= 0.5)],
                [*self.columns, "score", "posterior", "accepted"])


def judge_quality(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every document and accept those that are probably fit for training.

    Reads ``doc_id`` and ``text`` and returns the named ``columns`` with ``score`` (the scorer's
    probability that the document is fit), ``posterior`` (that of its vote pattern
    alone) and ``accepted``, one row per input row.  Null, empty and very short texts
    get few votes, and without a vote against them they are accepted.

    Vote patterns are counted over all documents (at most 6,561 patterns).  The
    scorer is trained on about ``SAMPLE`` documents that have a text, chosen by hashed id and
    text; a repeated row counts once.  Tasks turn them into hashed features, so the driver
    holds no texts.
    """
    work_root(docs.sparkSession)
    counts = (docs.select("text").mapInArrow(_describe, "pattern long, filled boolean")
              .groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("filled").alias("filled"))
              .toArrow())
    patterns, numbers = (counts.column(name).to_numpy() for name in ("pattern", "n"))
    posteriors = np.ones(3 ** len(HEURISTICS))
    scorer = Scorer(np.zeros(BUCKETS + len(HEURISTICS)), 1.0)
    if len(patterns):
        posteriors[patterns] = estimate_posteriors(patterns, numbers)
        share = min(1.0, SAMPLE / max(pc.sum(counts.column("filled")).as_py(), 1))
        chosen = F.pmod("draw", F.lit(1 << 52)) < int(share * (1 << 52))
        sample = (docs.where(F.col("text").isNotNull())
                  .select("text", F.xxhash64("doc_id", "text").alias("draw")).where(chosen)
                  .mapInArrow(_sample_features, "draw long, pattern long, places array<int>")
                  .dropDuplicates(["draw"]).toArrow().sort_by("draw"))
        places = sample.column("places")
        scorer = train_scorer(pc.list_flatten(places).to_numpy(),
                              pc.list_value_length(places).to_numpy(),
                              posteriors[sample.column("pattern").to_numpy()])
    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in columns)
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(
        _Judge(scorer, posteriors, list(columns)),
        f"{fields}, score double, posterior double, accepted boolean")


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents")))
