"""Text measures against plain Python, and the cascade against applying all rules."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fareline.llm.rule_cascade import (
    apply_rules, choose_order, rejecting_rule, text_measures, text_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + step for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for step in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(covered))


def _texts():
    """Made-up texts: random words from small vocabularies, so that runs of all lengths repeat."""
    chance = random.Random(6)
    for size in [*range(1, 40), 500, 5000]:
        for vocabulary in (1, 2, 3, 50):
            words = [chance.choice("abcdefghijklmnopqrstuvwxyzäß漢#|")
                     + str(chance.randrange(vocabulary)) for _ in range(size)]
            passage = words[:chance.randrange(1, 15)]
            yield "".join(word + chance.choice([" ", "\n", "\t ", "\x0b", " "]) for word in words + passage * 2)
    yield from [None, "", " \n\t", "  x", "x" * 100_000, " " * 1_000_000 + "x", "a b\n" * 30_000]


def test_measures_equal_plain_counts(spark):
    texts = list(_texts())
    table = spark.createDataFrame([(i, text, -1) for i, text in enumerate(texts)],
                                  "doc_id long, text string, n_words int")
    found = text_measures(table).select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines",
                                        "n_dup_lines", "n_repeat_words").collect()
    assert {row[0]: tuple(row[1:]) for row in found} == {i: _measures(t) for i, t in enumerate(texts)}


def test_cascade_keeps_what_no_rule_rejects(spark):
    rows = [(i, f"{i}", None if i % 7 == 0 else i) for i in range(500)] * 2
    table = spark.createDataFrame(rows, "doc_id long, rejected_by string, value long")
    rules = {"thirds": F.col("value") % 3 == 0, "large": F.col("value") > 400, "never": F.lit(False)}
    found = apply_rules(table, rules, measure=lambda docs: docs).collect()
    assert len(found) == 1000
    for row in found:
        hit = {name for name, rejects in (("thirds", row.value is not None and row.value % 3 == 0),
                                          ("large", (row.value or 0) > 400)) if rejects}
        assert row.rejected_by in hit if hit else row.rejected_by is None
    assert apply_rules(table, {}, measure=lambda docs: docs).where("rejected_by is null").count() == 1000
    assert apply_rules(table.limit(0), rules, measure=lambda docs: docs).count() == 0


def test_rules_that_reject_more_for_less_come_first(spark):
    table = spark.range(3000).withColumn("text", F.repeat(F.lit("ab "), 300))
    slow = F.length(F.regexp_replace("text", "(a|b)+", "")) > 0
    rules = {"slow": slow & (F.col("id") < 900), "idle": slow & (F.col("id") < 0), "quick": F.col("id") < 1500}
    assert choose_order(table, rules)[0] == "quick"


def test_later_rules_do_not_see_rejected_rows(spark):
    rules = {"first": F.col("id") % 2 == 0, "second": F.when(F.col("id") % 2 == 0, F.raise_error(F.lit("seen")))
             .cast("boolean")}
    found = spark.range(10).select(rejecting_rule(rules, ["first", "second"]).alias("by")).collect()
    assert Counter(row.by for row in found) == {"first": 5, None: 5}


def test_text_rules_tell_junk_from_prose(spark):
    """The texts are made up for this test."""
    prose = "The night train left the harbour late, and nobody on the platform seemed to mind the rain. " * 2
    rows = [("prose", prose), ("menu", "Home | News | Sport | Shop | " * 9), ("echo", "very very very much " * 9),
            ("digits", "12 400 7,5 -3 18:00 " * 9), ("insult", prose + "What an idiot!"),
            ("lines", "read this again\n" * 9), ("glued", "x" * 900)]
    found = apply_rules(spark.createDataFrame(rows, "doc_id string, text string"), text_rules()).collect()
    assert [row.doc_id for row in found if row.rejected_by is None] == ["prose"]
