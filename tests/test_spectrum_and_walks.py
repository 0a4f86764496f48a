"""Leading eigenvalues, chain products and random surfers against plain solutions."""

import random

import numpy as np
import pytest

from sparkgrid.operators import matrix, spectrum


@pytest.mark.parametrize("kind", ["random", "two rings", "halves"])
def test_leading_eigenvalues_equal_those_of_the_dense_matrix(spark, kind):
    random_numbers = np.random.default_rng(3)
    n = 60
    table = np.zeros((n, n))
    if kind == "random":  # not symmetric, with dead ends
        table[random_numbers.integers(0, n, 200), random_numbers.integers(0, n, 200)] = random_numbers.random(200)
    elif kind == "two rings":  # many eigenvalues of the same size
        for start, size in ((0, 5), (20, 4)):
            for k in range(size):
                table[start + (k + 1) % size, start + k] = 1.0
        table[10, 2] = 0.5
    else:  # two closed parts, so the leading eigenvalue occurs twice
        for start in (0, 30):
            part = random_numbers.random((30, 30))
            table[start : start + 30, start : start + 30] = part / part.sum(0)
    cells = [(7 * i, 7 * j, float(table[i, j]) / 2) for i, j in np.argwhere(table).tolist()] * 2
    want = np.sort(np.abs(np.linalg.eigvals(table)))[::-1][:2]
    frame = spark.createDataFrame(cells, "i long, j long, w double")
    assert spectrum.leading_sizes(frame) == pytest.approx(want, abs=1e-6)
    assert spectrum.leading_sizes(frame, whole=0) == pytest.approx(want, rel=0.02, abs=0.01)


def test_links_without_a_cycle_have_no_leading_eigenvalue(spark):
    frame = spark.createDataFrame([(k + 1, k, 1.0) for k in range(9)], "i long, j long, w double")
    assert spectrum.leading_sizes(frame) == [0.0, 0.0]


def test_terms_may_pass_64_bits_when_their_total_fits(spark):
    low = -(2**63)
    a = spark.createDataFrame([(0, 0, low), (0, 1, low), (0, 2, 1)], "i long, k long, av long")
    b = spark.createDataFrame([(0, 0, 1 << 40), (1, 0, -(1 << 40)), (2, 0, 5)], "k long, j long, bv long")
    assert [tuple(r) for r in matrix.multiply(a, b).collect()] == [(0, 0, 5)]


def test_a_cycle_of_products_is_written_once(spark, monkeypatch):
    labels, write = [], spectrum.written
    monkeypatch.setattr(spectrum, "written", lambda df, label: labels.append(label) or write(df, label))
    cycles, products = [], spectrum._products
    monkeypatch.setattr(spectrum, "_products", lambda *args: cycles.append(1) or products(*args))
    table = np.full((12, 12), 0.01) + np.diag([8.0, 4.0, *[0.5] * 10])
    cells = spark.createDataFrame([(i, j, float(table[i, j])) for i in range(12) for j in range(12)], "i long, j long, w double")
    expected = np.sort(np.abs(np.linalg.eigvals(table)))[::-1][:2]
    assert np.allclose(spectrum.leading_sizes(cells, whole=0), expected, rtol=0.02)
    assert labels.count("vectors") == len(cycles)
