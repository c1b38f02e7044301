"""Quality rules applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes the work
but not the outcome.  A sample tells what each rule costs and which documents it
rejects.  The rule that rejects most per second among the documents still standing
comes next, and no document is shown to a rule after the one that rejects it.  Rules
are column expressions; everything runs inside Spark.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.quality import INSULTS
from fareline.session import table_path

SPACE = r"[\x20\x09-\x0D]+"
# Words of a run whose repetition counts; found by doubling, so a power of two.
RUN = 8
# Documents that the order of the rules is chosen on.
SAMPLE = 2000


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts that quality rules look at, over the whole text.

    Adds ``words`` (the words themselves), ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier one) and ``n_repeat_words`` (words in runs of eight that occur twice or
    more).  A null text has no words.  Columns of these names are replaced.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.withColumns({"words": F.array_remove(F.split(filled, SPACE), ""), "_lines": lines})
               .withColumns({
                   "n_words": F.size("words").cast("long"),
                   "word_chars": F.length(F.array_join("words", "")).cast("long"),
                   "n_symbols": F.regexp_count(filled, F.lit(r"[#*$%&|<>]")).cast("long"),
                   "n_lines": F.size("_lines").cast("long"),
                   "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                   "_half_runs": _half_runs("words")}))
    return (counted.withColumn("n_repeat_words", _repeated_words("_half_runs").cast("long"))
            .drop("_lines", "_half_runs"))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _joined(runs: Column, step: int) -> Column:
    """Hashes of runs twice as long: each run joined with the one ``step`` places on."""
    return _bound(runs, lambda found: F.transform(
        found, lambda run, at: F.xxhash64(run, F.get(found, at + step))))


def _first(runs: Column, count: Column) -> Column:
    return F.slice(runs, 1, F.greatest(count, F.lit(0)))


def _half_runs(words: str) -> Column:
    """A hash of every four words in a row."""
    return _first(_joined(_joined(F.transform(words, lambda word: F.xxhash64(word)), 1), 2),
                  F.size(words) - (RUN // 2 - 1))


def _repeated_words(half_runs: str) -> Column:
    """Words covered by runs of eight that occur more than once.

    Where no four words repeat, no eight do.  Else runs are sorted with their places, so that
    equal ones stand side by side.
    """
    runs = _first(_joined(F.col(half_runs), RUN // 2), F.size(half_runs) - RUN // 2)
    ordered = F.sort_array(F.transform(runs, lambda run, place: F.struct(
        run.alias("run"), place.alias("place"))))

    def places(found: Column) -> Column:
        def repeated(entry: Column, at: Column) -> Column:
            before = F.when(at > 0, F.get(found, at - 1)["run"])
            return F.coalesce(entry["run"] == before, F.lit(False)) | F.coalesce(
                entry["run"] == F.get(found, at + 1)["run"], F.lit(False))
        return F.sort_array(F.transform(F.filter(found, repeated), lambda entry: entry["place"]))

    def covered(starts: Column) -> Column:
        fresh = F.transform(starts, lambda start, at: F.least(
            F.lit(RUN), F.coalesce(F.get(starts, at + 1) - start, F.lit(RUN))))
        return F.aggregate(fresh, F.lit(0), lambda total, more: total + more)

    return F.when(F.size(F.array_distinct(half_runs)) == F.size(half_runs), F.lit(0)).otherwise(
        _bound(_bound(ordered, places), covered))


def choose_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of the rules in the order of rejections per cost, judged on a sample.

    The cost of a rule is the time it takes over the sample.  Rejections are counted among the
    rows that the rules before it left.  Timings vary from run to run, and the order with them.
    """
    held = sample.persist()
    try:
        flags = F.array(*[F.coalesce(rule, F.lit(False)) for rule in rules.values()])
        patterns = [(row["flags"], row["count"]) for row in held.groupBy(flags.alias("flags")).count().collect()]
        idle = _seconds(held, F.lit(False))
        costs = {name: max(_seconds(held, rule) - idle, 1e-3) for name, rule in rules.items()}
    finally:
        held.unpersist()
    places = {name: place for place, name in enumerate(rules)}
    order: list[str] = []
    while len(order) < len(rules):
        def rate(name: str) -> float:
            return sum(n for flags, n in patterns if flags[places[name]]) / costs[name]
        best = max((name for name in rules if name not in order),
                   key=lambda name: (rate(name), -costs[name]))
        order.append(best)
        patterns = [(flags, n) for flags, n in patterns if not flags[places[best]]]
    return order


def _seconds(rows: DataFrame, rule: Column) -> float:
    """The shorter of two timings of a rule."""
    timings = []
    for _ in range(2):
        begin = time.perf_counter()
        rows.agg(F.count_if(rule)).collect()
        timings.append(time.perf_counter() - begin)
    return min(timings)


def rejecting_rule(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """The first rule of the order that rejects a row, null if none does; later ones don't run."""
    return F.coalesce(*[F.when(rules[name], F.lit(name)) for name in order], F.lit(None).cast("string"))


def apply_rules(docs: DataFrame, rules: Mapping[str, Column],
                measure: Callable[[DataFrame], DataFrame] = text_measures,
                sample: int = SAMPLE) -> DataFrame:
    """Measure the documents and add ``rejected_by``: the rule that rejects a row, else null.

    Each rule is a boolean expression over the columns that ``measure`` returns and rejects
    where it is true; null is not true.  Their order is chosen on about ``sample`` rows.  Where
    several rules reject a row, the order decides which one is named, never whether one is.
    Without rules all rows are kept.  Repeated rows fare alike; an existing ``rejected_by`` is
    replaced.
    """
    order = []
    if len(rules) > 1:
        share = min(1.0, sample / max(docs.count(), 1))
        order = choose_order(measure(docs.sample(share, seed=29)), rules)
    return measure(docs).withColumn("rejected_by", rejecting_rule(rules, order or list(rules)))


def text_rules() -> dict[str, Column]:
    """Rules for running text in any language with spaces, over the columns of :func:`text_measures`.

    Thresholds: more than one sign in ten words, most lines repeated, words longer or
    shorter on average than in any prose, every fourth word equal to the one before, most words
    beginning with a digit or sign, insults.
    """
    words = F.col("words")
    echoes = F.size(F.filter(words, lambda word, at: F.coalesce(
        word == F.when(at > 0, F.get(words, at - 1)), F.lit(False))))
    signs_first = F.size(F.filter(words, lambda word: word < "A"))
    insults = [form + sign for word in INSULTS for form in (word, word.capitalize())
               for sign in ("", ".", ",", "!", "?", ":", ";")]
    return {
        "signs": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "echoes": 4 * echoes > F.col("n_words"),
        "no_letters": 2 * signs_first > F.col("n_words"),
        "insults": F.arrays_overlap("words", F.array(*map(F.lit, insults))),
    }


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes all quality rules.

    Very short texts and texts that mostly repeat themselves fail before the other rules.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = apply_rules(docs, text_rules())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"),
                         (~failed & F.col("rejected_by").isNull()).alias("kept"))
