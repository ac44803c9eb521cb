import numpy as np
import pytest
from pyspark.sql import functions as F

from retailkit.llm.queries import whitened_embeddings
from retailkit.llm.whitening import Whitening, whiten


def brute_force(rows, components, count_copies=True):
    """{(id, deviation)}, whitened components by id, and shares, from all rows at once."""
    matrix = np.array([v for _, v in rows])
    fitted = matrix if count_copies else np.unique(matrix, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:components]
    white = (matrix - sums / n) @ axes[:, order] / np.sqrt(variances[order])
    deviations = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for v in matrix]
    return deviations, white, variances[order] / variances.sum()


@pytest.mark.parametrize("count_copies", [True, False])
def test_equals_whitening_of_all_rows(spark, count_copies):
    draw = np.random.default_rng(3)
    matrix = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 1000).astype(int) + 100_000
    matrix[50:150] = matrix[0]  # copies
    rows = list(enumerate(matrix.tolist()))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>").withColumn("group", F.lit("x"))
    found = whiten(table.repartition(5), 4, count_copies).collect()
    deviations, white, shares = brute_force(rows, 4, count_copies)
    assert len(found) == 1200 and {r.n for r in found} == {300 if count_copies else 200}
    got = np.zeros((300, 4))
    for r in found:
        got[r.id, r.component - 1] = r.whitened
        assert r.deviation == deviations[r.id]
        assert r.explained == pytest.approx(shares[r.component - 1])
        assert r.identity_error < 1e-8
    signs = np.sign((got * white).sum(axis=0))
    assert np.allclose(got * signs, white, atol=1e-8)


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, [3, 1]), (2, [3, 1]), (None, [0, 7]), (4, None), (5, []), (6, [1, None]), (7, [1, 2, 3]),
            (8, [2**41, 0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>")).collect()
    assert sorted((r.id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 2), *[(2, 1)] * 2, *[(2, 2)] * 2]
    assert {r.n for r in found} == {4}


@pytest.mark.parametrize("rows", [[], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>")).count() == 0


def test_deviations_are_exact_or_null():
    sums = np.array([10**15 + 1, -7])
    model = Whitening(10**6, sums, np.eye(2), np.ones(2), np.ones(2))
    matrix = np.array([[10**9, 0], [10**9 + 2500, 1], [2**40, 5]])
    exact = [sum((10**6 * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for v in matrix]
    assert model.deviations(matrix) == [exact[0], exact[1], None]
    assert exact[2] >= 2**63


def test_query_whitens_every_valid_embedding(spark, data_root):
    folder = f"{data_root}/odd"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    valid = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int) + 100_000 for r in rows
             if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    ids, matrix = list(valid), np.array(list(valid.values()))
    deviations, white, shares = brute_force(list(zip(ids, matrix.tolist())), 8)
    found = whitened_embeddings(spark, folder).collect()
    assert len(found) == 8 * len(ids)
    place = {i: k for k, i in enumerate(ids)}
    for r in found:
        k = place[r.vec_id]
        assert (r.n, r.deviation) == (len(ids), deviations[k])
        assert abs(r.whitened) == pytest.approx(abs(white[k, r.component - 1]), abs=1e-6)
        assert r.explained == pytest.approx(shares[r.component - 1]) and r.identity_error < 1e-4
