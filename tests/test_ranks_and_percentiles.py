"""Global ranks and exact percentiles against brute force on rows made here."""

import numpy as np
import pytest

from retailkit.operators.ranking import global_dense_rank
from retailkit.operators.stats import grouped_percentiles
from retailkit.plans.rfm import rfm_best_customers, rfm_customer_ranking


@pytest.mark.parametrize("descending", [True, False])
def test_dense_rank_with_a_frequent_value_and_nulls(spark, descending):
    # Most values are rare enough to be joined in a shuffle, one holds a third of the rows.
    values = [7] * 3000 + [None] * 5 + [k // 2 for k in range(6000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(6)
    ranks = {v: k for k, v in enumerate(
        sorted(set(values), key=lambda v: (v is not None, v or 0), reverse=descending), 1)}
    got = global_dense_rank(df, "v", "rank", descending).collect()
    assert sorted((r.id, r.v, r.rank) for r in got) == [(k, v, ranks[v]) for k, v in enumerate(values)]
    assert global_dense_rank(df.limit(0), "v").count() == 0


def test_best_customers_have_rank_one(spark):
    scores = spark.createDataFrame(
        [(1, "555"), (2, "555"), (3, "554"), (4, "512"), (5, "455")], "customer_id long, rfm_score string"
    )
    ranked = rfm_customer_ranking(scores).collect()
    assert [(r.numeric_score, r.rank) for r in ranked] == [(555, 1), (555, 1), (554, 2), (512, 3), (455, 4)]
    best = {r.customer_id for r in rfm_best_customers(scores).collect()}
    assert best == {r.customer_id for r in ranked if r["rank"] == 1}


def test_percentiles_of_groups_of_any_size(spark):
    draw = np.random.default_rng(4)
    groups = {
        "distinct": draw.normal(size=20_000), "repeated": draw.integers(0, 3, 9_000).astype(float),
        "spike": np.where(draw.random(5_000) < 0.4, 1.5, draw.random(5_000) * 3), None: np.array([10.0, 20, 40]),
        "one": np.array([3.0]), "few": np.arange(10.0),
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("none", None), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    ps = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.99, 1.0]
    for accuracy in (10, 1000):  # 10 brackets the larger groups, 1000 none of them
        got = {(r.g, r.p): (r.n, r.value) for r in grouped_percentiles(df, ["g"], "v", ps, accuracy).collect()}
        assert len(got) == len(groups) * len(ps)
        for g, vs in groups.items():
            for p in ps:
                assert got[g, p] == (len(vs), pytest.approx(np.quantile(vs, p), abs=1e-12)), (g, p)
