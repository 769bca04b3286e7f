"""Whitened embeddings against sums in exact arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from parcelrisk.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "other")
                                  for i, v in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("rows, spread", [(1, 5), (64, 1), (1000, 2_000), (130, 2**40)])
def test_cross_products_are_exact(rows, spread):
    x = np.random.default_rng(1).integers(-spread, spread, (rows, 5))
    exact = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(5)] for i in range(5)]
    assert whitening.cross_products(x).tolist() == exact


def test_whitened_rows_match_brute_force_and_odd_rows_are_left_out(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 0.1).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [1, 2], [0.1, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6]
    got = whitening.whiten(vectors(spark, [*good.tolist(), *odd]).repartition(5), components=4).collect()
    assert len(got) == 300 * 4 and {r.n for r in got} == {300}

    x = [[int(np.floor(float(c) * 1024)) + 100_000 for c in row] for row in good]
    sums = [sum(column) for column in zip(*x)]
    assert {r.vec_id: r.deviation for r in got} == {
        i: sum((300 * a - s) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x)}

    centred = np.array([[float(a - Fraction(s, 300)) for a, s in zip(row, sums)] for row in x])
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    table = np.zeros((300, 4))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9
    assert np.abs(table.T @ table / 300 - np.eye(4)).max() < 1e-9
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(np.abs(table) - np.abs(want)).max() < 1e-7


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(vectors(spark, [None, []])).count() == 0
    assert whitening.whiten(vectors(spark, [[1, 2]] * 3)).count() == 0
    flat = whitening.whiten(vectors(spark, [[1, 0], [2, 0], [4, 0]])).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 3


def test_a_deviation_beyond_a_long_is_null():
    rows = np.array([[0, 0], [2**31, 0], [5, 5]])
    sums = rows.sum(axis=0).astype(object)
    exact = [sum((3 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in rows]
    assert exact[0] < 2**63 < exact[1]
    assert whitening.deviations(rows, 3, sums).tolist() == [v if v < 2**63 else None for v in exact]
