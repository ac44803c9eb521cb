import numpy as np
import pytest
from pyspark.sql import functions as F

from retailkit.llm.vector_search import best_matches, quantised, summarise, top_matches


def brute_force(queries, vectors, k):
    found = []
    for query_id, q in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors.items()
                        if i != query_id and len(v) == len(q))
        found += [(query_id, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("width", [1, 3, 64, 100])
def test_summaries_bound_the_product(width):
    draw = np.random.default_rng(6)
    a, b = draw.normal(size=(2, 50, width)).cumsum(axis=2)
    for segments in (1, 4, 16):
        if segments <= width:
            assert (summarise(a, segments) @ summarise(b, segments).T >= a @ b.T - 1e-9).all()


@pytest.mark.parametrize("smooth", [False, True])
def test_matches_with_ties(smooth):
    draw = np.random.default_rng(7)
    vectors = draw.integers(-3, 4, size=(900, 64))
    vectors = vectors.cumsum(axis=1) if smooth else vectors
    vectors[100:200] = vectors[0]
    ids = draw.permutation(900)
    rows, found, scores = best_matches(ids[:40], vectors[:40], ids, vectors, 5, rows_at_once=128)
    held = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force({i: held[i] for i in ids[:40].tolist()}, held, 5)
    ranks = np.arange(len(rows)) % 5 + 1
    assert sorted(zip(ids[rows].tolist(), ranks.tolist(), found.tolist(), scores.tolist())) == expected


def test_blocks_and_odd_rows(spark):
    draw = np.random.default_rng(8)
    held = {i: draw.normal(size=8).tolist() for i in range(120)}
    held |= {200: [0.5, 0.25], 250: [1.0, -1.0], 300: [1e9] * 8}
    rows = [(i, v, "x", 1) for i, v in held.items()]
    rows += [(0, held[0], "x", 1), (1, None, "x", 1), (401, None, "x", 1), (402, [None] * 8, "x", 1),
             (450, [float("nan")] * 8, "x", 1), (404, [float("inf")] * 8, "x", 1), (None, held[3], "x", 1),
             (405, [], "x", 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, v string, id int")
    vectors = df.select("vec_id", "v", "id", quantised("embedding").alias("embedding"))
    found = top_matches(vectors, vectors.where("vec_id % 50 = 0"), 4, block_rows=50, query_block=2)
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in held.items()}
    expected = brute_force({i: v for i, v in whole.items() if i % 50 == 0}, whole, 4)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert found.schema.simpleString() == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"


def test_empty_table(spark):
    df = spark.createDataFrame([(1, [1])], "vec_id long, embedding array<long>")
    assert top_matches(df.limit(0), df.limit(0)).count() == 0
    assert top_matches(df, df).count() == 0
    assert top_matches(df.limit(0), df.where(F.lit(True))).count() == 0
