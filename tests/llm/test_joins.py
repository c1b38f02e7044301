"""Joins and near-duplicate search against brute force over small made-up rows."""

import numpy as np
import pytest

from fareline.llm import shingle_join
from fareline.llm.components import connected_components
from fareline.llm.embedding_index import link_embeddings, spread_pivots
from fareline.llm.shingle_join import link_documents, parity_sketch, with_possible_partner

DOCS = "doc_id long, text string, source string, component_id string"


def _components(ids, linked):
    group = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    return group


def _shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _near_copies(rng, families=6, copies=12):
    vocabulary = [f"w{i}" for i in range(400)]
    for _ in range(families):
        base = list(rng.choice(vocabulary, rng.integers(4, 150)))
        for _ in range(copies):
            text = base.copy()
            for _ in range(rng.integers(0, 4)):
                text[rng.integers(len(text))] = rng.choice(vocabulary)
            yield " ".join(text)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_shingle_join_equals_brute_force(spark, size, percent):
    texts = [*_near_copies(np.random.default_rng(5)), None, "", " \n", "One two", "one TWO", "one two three",
             "one two", "x " * 50, "x " * 70]
    rows = [(i, text, "s", "clash") for i, text in enumerate(texts)]
    sets = {i: _shingles(text, size) for i, text, *_ in rows}
    linked = [(i, j) for i in sets for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = _components(sets, linked)
    found = link_documents(spark.createDataFrame(rows, DOCS), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_word_order_and_repeated_words_tell_sets_apart(spark):
    texts = ["a b c d", "b a c d", "a a c d", "b b c d", "a b", "b a", "a a", "b b",
             "a b c d e f b a c d", "a b x y a a x y b b x y b a x y"]
    rows = [(i, text, "s", "clash") for i, text in enumerate(texts)]
    found = link_documents(spark.createDataFrame(rows, DOCS), 4, 85).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(_shingles(text, 4)) for i, text in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(len(texts))}


def test_sketches_never_rule_out_a_similar_set():
    rng = np.random.default_rng(9)
    for percent in (60, 80, 85):
        sets = []
        for size in [*rng.integers(1, 300, 40), 16, 17, 5000]:
            base = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
            fresh = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
            keep = int(size * rng.uniform(percent / 100, 1))
            sets += [np.unique(base), np.unique(np.append(base[:keep], fresh[:rng.integers(0, 3)]))]
        sizes = np.array([len(tokens) for tokens in sets])
        shared = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(linked, False)
        possible = with_possible_partner([parity_sketch(tokens) for tokens in sets], sizes, percent)
        assert linked.any() and (possible | ~linked.any(axis=1)).all()
        alone = [np.unique(rng.integers(0, 2 ** 63, 200, dtype=np.uint64)) for _ in range(50)]
        assert not with_possible_partner([parity_sketch(a) for a in alone], np.array([len(a) for a in alone]), 80).any()


@pytest.mark.parametrize("tokens", [2000, 100])
def test_split_blocks_lose_no_link(spark, monkeypatch, tokens):
    monkeypatch.setattr(shingle_join, "BLOCK_TOKENS", tokens)
    test_shingle_join_equals_brute_force(spark, 5, 80)


def test_shingle_join_of_odd_tables(spark):
    assert link_documents(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c d e f", "s", ""), (3, "a b c d e f", None, ""), (3, "a b c d e f", None, "")]
    found = link_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(3, 3), (3, 3)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    vectors = [centres[i % 40] + rng.normal(0, 0.15, 16) for i in range(300)]
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [0.0] * 16, ""), (902, [float("nan")] * 16, ""), (903, [1.0, None] * 8, ""),
           (904, [], ""), (905, [1.0] * 3, ""), (906, [float(5 * x) for x in vectors[0]], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n_links string")
    found = {r.vec_id: r for r in link_embeddings(table).collect()}
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids = [*range(300), 906]
    close = unit @ unit.T >= 0.95
    exact = {i: int(row.sum()) - 1 for i, row in zip(ids, close)}
    assert sum(found[i].n_links for i in ids) >= 0.9 * sum(exact.values())
    assert all(found[i].n_links <= exact[i] for i in ids)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 906))
    assert found[906].component_id == found[0].component_id


def test_index_finds_links_among_vectors_that_point_the_same_way():
    """At a mean cosine of 0.8, similar vectors share pivots and random ones hardly do."""
    rng = np.random.default_rng(10)
    around = rng.normal(size=(6000, 48)) * 0.5 + np.ones(48)
    pairs = around[:1000] + rng.normal(size=(1000, 48)) * 0.25
    unit = np.concatenate((around, pairs))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    assert 0.75 < (unit[:500] @ unit[500:1000].T).mean() < 0.85
    mean, pivots = spread_pivots(unit[::5], 80)
    nearest = np.argsort(-((unit - mean) @ pivots.T), axis=1)[:, :12]
    has = np.zeros((len(unit), len(pivots)), bool)
    np.put_along_axis(has, nearest, True, axis=1)
    close = (unit[:1000] * unit[6000:]).sum(axis=1) >= 0.95
    met = (has[:1000] & has[6000:]).sum(axis=1) >= 4
    assert len(pivots) > 40 and close.sum() > 300 and met[close].mean() > 0.9
    assert ((has[1000:2000] & has[2000:3000]).sum(axis=1) >= 4).mean() < 0.2


def test_embedding_links_of_an_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_connected_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 41)}, 61: 60}
