"""Mixing a corpus to target weights by iterative proportional fitting.

The corpus is a table of cells, one per source, language and topic, with their
token totals.  Raking scales the cells until the totals per source, per language
and per topic meet their targets; a cell never gets more tokens than it has.
Documents are then drawn with their cell's calibrated probability.  All steps
are DataFrame operations.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.stored import StepStore
from fareline.operators.joins import broadcast_bounded
from fareline.session import table_path

LOG = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")
# Sweeps that one stored step of raking makes.
SWEEPS_PER_STEP = 4

# Topics told by what a text speaks of; the first that fits holds.
TOPICS = {
    "licensing": ("licensed under", "license, version", "rights reserved", "copyright"),
    "credentials": ("token = ", "password", "api_key"),
    "tabular": (" | ",),
}


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first topic one of whose phrases occurs in the text, else ``general``."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    topic = F.lit("general")
    for name, phrases in reversed(topics.items()):
        found = F.lit(False)
        for phrase in phrases:
            found |= F.contains(lowered, F.lit(phrase))
        topic = F.when(found, name).otherwise(topic)
    return topic


def with_targets(cells: DataFrame, powers: dict[str, float], share: float) -> DataFrame:
    """Add the target tokens of each cell's source, language and topic: ``<margin>_target``.

    A value's target is its total to a power, scaled so that all targets of a margin add up to
    ``share`` of the corpus.  A power of 1 keeps today's shares, 0 makes all values equal.
    """
    for margin, power in powers.items():
        totals = cells.groupBy(margin).agg(F.sum("tokens").alias("total"))
        flat = F.pow("total", F.lit(power))
        everything = Window.partitionBy()
        target = share * F.sum("total").over(everything) * flat / F.sum(flat).over(everything)
        cells = cells.join(totals.select(margin, target.alias(f"{margin}_target")), margin)
    return cells


def rake(cells: DataFrame, store: StepStore, margins: tuple[str, ...] = MARGINS, sweeps: int = 200,
         tolerance: float = 0.005) -> DataFrame:
    """Scale ``weight`` of each cell so that every margin meets its target.

    Per margin, ``cells`` holds the value and ``<margin>_target``, its target tokens.  A weight
    never exceeds the cell's ``tokens``, so targets above what the corpus has are met as far as
    it goes.  Sweeps end when no cell changes by more than ``tolerance`` of its tokens; if
    ``sweeps`` of them don't get there, a warning is logged.  Cells are stored after every few
    sweeps; one number reaches the driver each time.
    """
    moved = None
    for _ in range(0, sweeps, SWEEPS_PER_STEP):
        for _ in range(SWEEPS_PER_STEP):
            cells = cells.withColumn("before", F.col("weight"))
            for margin in margins:
                now = F.sum("weight").over(Window.partitionBy(margin))
                scaled = F.col("weight") * F.col(f"{margin}_target") / F.greatest(now, F.lit(1e-9))
                cells = cells.withColumn("weight", F.least("tokens", scaled))
        cells = store.keep(cells)
        moved = cells.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0]
        if (moved or 0) <= tolerance:
            return cells
    LOG.warning("cells still move by %.4f of their tokens after %d sweeps", moved, sweeps)
    return cells


def _marked(docs: DataFrame, seed: int) -> dict[str, Column]:
    """What decides about a document: its cell, its words, and a number that only id and text set."""
    margins = {name: F.coalesce(docs[name].cast("string"), F.lit("unknown")) for name in MARGINS[:2]}
    return margins | {
        "topic": topic_of(docs["text"]),
        "n_tokens": F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(r"\S+")),
        "draw": F.pmod(F.xxhash64(docs["doc_id"], docs["text"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)}


def _chances(marked: DataFrame, share: float, powers: dict[str, float], store: StepStore) -> DataFrame:
    """The probability of being drawn per source, language and topic."""
    cells = store.keep(marked.where("n_tokens > 0").groupBy(*MARGINS)
                       .agg(F.sum("n_tokens").cast("double").alias("tokens")))
    aimed = store.keep(with_targets(cells, powers, share).withColumn("weight", F.col("tokens") * share))
    return rake(aimed, store).select(*MARGINS, (F.col("weight") / F.col("tokens")).alias("probability"))


def mix_sources(docs: DataFrame, share: float = 0.7, powers: dict[str, float] | None = None,
                seed: int = 17) -> DataFrame:
    """Give each document its chance to be drawn, and draw.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``.  Returns ``doc_id``,
    ``source``, ``lang``, ``topic``, ``n_tokens`` (words), ``probability`` and
    ``drawn``, one row per input row.  ``share`` is the part of all tokens to keep;
    ``powers`` flattens each margin (see :func:`with_targets`; 0.7 by default).

    A null source or language counts as ``unknown``.  Texts without words have
    no tokens to weigh and are drawn with probability ``share``.  Draws depend on
    the id, the text and ``seed`` alone, so a repeated task or run draws the same
    documents, and repeated rows stay together.
    """
    store = StepStore(docs.sparkSession, "mixing")
    marks = _marked(docs, seed)
    marked = store.keep(docs.select("doc_id", *(mark.alias(name) for name, mark in marks.items())))
    chances = _chances(marked, share, powers or dict.fromkeys(MARGINS, 0.7), store)
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(F.lit(share))
    return (marked.join(broadcast_bounded(chances), list(MARGINS), "left")
            .withColumn("probability", probability)
            .select("doc_id", *MARGINS, "n_tokens", "probability",
                    (F.col("draw") < F.col("probability")).alias("drawn")))


def sample_mixture(docs: DataFrame, share: float = 0.7, seed: int = 17) -> DataFrame:
    """The documents that :func:`mix_sources` draws, with all their columns, whatever their names.

    Only the small table of chances is joined, so texts stay where they are.
    """
    store = StepStore(docs.sparkSession, "mixing")
    marks = _marked(docs, seed)
    marked = docs.select(*(marks[name].alias(name) for name in (*MARGINS, "n_tokens")))
    chances = _chances(marked, share, dict.fromkeys(MARGINS, 0.7), store)
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"),
                       *(mark.alias(name) for name, mark in marks.items()))
    chance = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(F.lit(share))
    return (rows.join(broadcast_bounded(chances), list(MARGINS), "left")
            .where(F.col("draw") < chance).select("row.*"))


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance under flattened source, language and topic shares, and its draw."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
