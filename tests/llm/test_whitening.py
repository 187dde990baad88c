"""Whitened embeddings against the same computation in one piece."""

import math
import random

import numpy as np
import pytest

from cohortkit.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, row int, copies int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 2, 3) for i, v in vectors], SCHEMA)


def expected(vectors, max_components):
    """Whole-number vectors by id, and deviation, components and shares of each."""
    grid = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v in vectors]
    fit = sorted({tuple(x) for _, x in grid})
    n, total = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = np.array([[(n * a - s) / n for a, s in zip(x, total, strict=True)] for x in fit])
    covariance = centred.T @ centred / n
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:max_components]
    found = []
    for i, x in grid:
        off = [n * a - s for a, s in zip(x, total, strict=True)]
        whitened = np.array(off) / n @ directions[:, order] / np.sqrt(variances[order])
        found.append((i, n, sum(d * d for d in off), np.abs(whitened), variances[order] / variances.sum()))
    return found


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(5)
    some = [[draw.gauss(0, 0.1 * (j + 1)) for j in range(6)] for _ in range(150)]
    some = [np.float32(v).tolist() for v in some]
    # A third of the rows are copies of one vector.
    return [(i, some[i] if i < 150 else some[0]) for i in range(220)]


def test_components_equal_those_of_one_matrix(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 6 * 20)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    odd = [(900, None), (901, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (902, [0.1, float("nan"), 0.1, 0.1, 0.1, 0.1])]
    odd += [(903, [float("-inf")] * 6), (904, []), (905, [0.5, 0.5]), (7, vectors[8][1]), (None, vectors[9][1])]
    rows = whitening.whiten(table(spark, vectors + odd), max_components=4).collect()
    by_row = {}
    for row in rows:
        by_row.setdefault((row.vec_id, row.deviation), []).append(row)
        assert row.identity_error < 1e-9
    wanted = expected(vectors + odd[-2:], 4)
    assert len(rows) == 4 * len(wanted)
    for vec_id, n, deviation, whitened, shares in wanted:
        found = sorted(by_row[vec_id, deviation], key=lambda row: row.component)
        assert [row.component for row in found] == [1, 2, 3, 4]
        assert {row.n for row in found} == {n}
        np.testing.assert_allclose([abs(row.whitened) for row in found], whitened, atol=1e-9)
        np.testing.assert_allclose([row.explained for row in found], shares, rtol=1e-9)


def test_one_sign_for_all_rows(spark, vectors):
    rows = whitening.whiten(table(spark, vectors), max_components=2).where("component = 1 and vec_id < 150").collect()
    assert abs(sum(row.whitened for row in rows)) < 1e-6 * len(rows)


def test_no_component_without_variance(spark):
    flat = [(i, [0.5 * i, 0.25, 1.0 * i]) for i in range(5)]
    assert {row.component for row in whitening.whiten(table(spark, flat)).collect()} == {1}
    assert whitening.whiten(table(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).count() == 0
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0
