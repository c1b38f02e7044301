"""Ranked search against a plain scoring of every document."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareline.llm import lexical_search
from fareline.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, keep):
    counted = [(i, Counter(_terms(text))) for i, text, *_ in docs]
    counted = [(i, terms) for i, terms in counted if terms]
    n_docs, total = len(counted), sum(sum(terms.values()) for _, terms in counted)
    holders = Counter(term for _, terms in counted for term in terms)
    wanted = defaultdict(set)
    for item, text, *_ in items:
        wanted[item].update(_terms(text))
    for item, terms in wanted.items():
        found = []
        for i, times in counted:
            damping = 50 + 50 * sum(times.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * times[term] // (1000 * times[term] + 20 * damping))
                        for term in terms if times[term])
            if score > 0 and i is not None:
                found.append((-score, i))
        for place, (score, i) in enumerate(sorted(found)[:keep], 1):
            yield item, place, i, -score


def _made_up(rng, count, longest):
    vocabulary = [f"w{i}" for i in range(300)]
    chances = 1 / np.arange(1, 301)
    return [" ".join(rng.choice(vocabulary, rng.integers(1, longest), p=chances / chances.sum()))
            for _ in range(count)]


@pytest.mark.parametrize("block_chars", [lexical_search.BLOCK_CHARS, 500])
def test_ranks_equal_plain_scoring(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", 20_000)
    rng = np.random.default_rng(4)
    texts = [*_made_up(rng, 600, 60), None, "", " .,;", "W1 w1 É é x" * 3, "w5 " * 5000]
    docs = [(i, text, "clash", None) for i, text in enumerate(texts + texts[:40])]
    items = [(i, text, None) for i, text in enumerate([*_made_up(rng, 40, 30), None, "", "?!", "é unseen"])]
    items += [(3, "w9 w11", None), items[5]]
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3),
                           spark.createDataFrame(items, ITEMS), keep=7)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(docs, items, 7))


def test_bounds_leave_out_what_cannot_matter(spark):
    """Documents about other things are passed over once an item has its best ones."""
    rng = np.random.default_rng(1)
    weights = np.kron(np.eye(4), np.ones((16, 20)))
    axes = np.linalg.svd(weights, full_matrices=False)[2][:8].T
    best = lexical_search.BestDocuments(weights, axes, keep=3)
    impacts = np.kron(np.eye(4), np.ones((64, 20))) * rng.integers(1, 9, (256, 80))
    best.search(np.arange(256), impacts)
    docs = lexical_search.build_hierarchy(impacts, axes)
    assert best._promising(docs).mean() < 0.3
    assert (best.scores == np.sort(impacts @ best.weights.T, axis=0)[:-4:-1].T).all()


def test_empty_tables_give_no_ranks(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a b", None)], ITEMS)
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(docs, some).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a", "", "")], DOCS), items).count() == 0
