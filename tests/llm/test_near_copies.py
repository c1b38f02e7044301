"""Near copies found by fingerprint, against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from fareline.llm.spot_signatures import length_partitions, likeness, near_copies, signature_sets

SCHEMA = "doc_id long, text string, node string, size int"


def table(spark, rows):
    # Two extra columns have names that the search uses itself.
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def made_up_texts():
    """Families of edited copies with all degrees of likeness, and a passage that many share."""
    rng = np.random.default_rng(11)
    words = [f"word{i}" for i in range(3000)] + ["the", "of", "and", "is"] * 300
    passage = " ".join(rng.choice(words, 60))
    texts = []
    for family in range(25):
        base = rng.choice(words, int(rng.integers(5, 300)))
        for edits in range(8):
            text = base.copy()
            changed = rng.integers(0, len(text), int(len(text) * edits * 0.006))
            text[changed] = rng.choice(words, len(changed))
            texts.append(" ".join(text[:len(text) - edits * len(text) // 200]) + (f" {passage}" if family % 3 == 0 else ""))
    return texts


def components_of_all_pairs(rows, percent):
    sets = signature_sets(pa.array([text for _, text in rows], pa.string()))
    component = {doc: doc for doc, _ in rows}
    links = [(a[0], b[0]) for i, a in enumerate(rows) for j, b in enumerate(rows[:i])
             if len(sets[i]) and len(sets[j]) and 100 * likeness(sets[i], sets[j]) >= percent - 1e-9]
    while True:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if component == before:
            return component


@pytest.mark.parametrize("group_signatures", [600_000, 700])
def test_groups_are_those_of_all_pairs(spark, group_signatures):
    texts = made_up_texts()
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    rows += [(2000 + i, texts[3]) for i in range(20)] + [(3000, None), (3001, ""), (3002, " .. "), (3003, "one")]
    found = {r.doc_id: r.component_id for r in near_copies(table(spark, rows), 80, group_signatures).collect()}
    expected = components_of_all_pairs(rows, 80)
    assert found == expected
    assert 30 < len(set(expected.values())) < len(rows) - 60


def test_odd_rows_have_a_defined_group(spark):
    long = " ".join(f"the w{i}" for i in range(200_000))
    rows = [(5, "the cat sat on a mat"), (5, "the cat sat on a mat"), (5, "an entirely different line of text"),
            (4, "an entirely different line of text"), (None, "the cat sat on a mat"), (7, long), (8, long + " end"), (9, None)]
    found = sorted((r.doc_id or 0, r.component_id) for r in near_copies(table(spark, rows)).collect())
    assert found == [(0, None), (4, 4), (5, 4), (5, 4), (5, 4), (7, 7), (8, 7), (9, 9)]
    assert near_copies(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_copies(table(spark, rows), 100)


def test_alike_sets_lie_in_neighbouring_length_partitions():
    firsts = length_partitions(80)
    for size in [*range(1, 2000), 10**6, 10**6 + 1]:
        own, last = np.searchsorted(firsts, [size, size * 100 // 80], "right")
        assert last - own <= 1
