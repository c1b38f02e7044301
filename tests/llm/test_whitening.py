"""Whitening against an eigenvalue decomposition of the whole table."""

import numpy as np
import pytest

from fareline.llm import whitening
from fareline.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, component string"


def _expected(vectors):
    codes = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    far = len(codes) * codes - codes.sum(axis=0)
    centred = far / len(codes)
    variances, turn = np.linalg.eigh(centred.T @ centred / len(codes))
    return (far ** 2).sum(axis=1), variances[::-1], centred @ turn[:, ::-1]


def _check(rows, ids, vectors, count=8):
    deviation, variances, along = _expected(vectors)
    assert len(rows) == len(ids) * count
    by_component = {}
    for row in rows:
        by_component.setdefault(row.component, {})[row.vec_id] = row
    assert sorted(by_component) == list(range(1, count + 1))
    for component, found in by_component.items():
        whitened = np.array([found[i].whitened for i in ids])
        wanted = along[:, component - 1] / np.sqrt(variances[component - 1])
        assert min(np.abs(whitened - wanted).max(), np.abs(whitened + wanted).max()) < 1e-8
        assert [found[i].deviation for i in ids] == deviation.tolist()
        share = variances[component - 1] / variances.sum()
        assert all(abs(row.explained / share - 1) < 1e-9 and row.n == len(ids) and row.identity_error < 1e-9
                   for row in found.values())


@pytest.mark.parametrize("all_steps", [whitening.ALL_STEPS, 8])
def test_components_equal_full_decomposition(spark, monkeypatch, all_steps):
    monkeypatch.setattr(whitening, "ALL_STEPS", all_steps)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(150, 12)) * 2.0 ** -np.arange(12) + rng.normal(size=12)).tolist()
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [1.0, None] * 6), (904, [1.0] * 3),
           (905, [float("inf")] * 12)]
    rows = [(i, vector, "clash") for i, vector in [*enumerate(vectors), *odd]]
    _check(whiten(spark.createDataFrame(rows, VECTORS)).collect(), range(150), vectors)


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(40, 3)).round(2) @ np.eye(3, 6)).tolist()
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], VECTORS)
    _check(whiten(table).collect(), range(40), vectors, count=3)


def test_tables_without_spread_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "")], VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")], VECTORS)).count() == 0
