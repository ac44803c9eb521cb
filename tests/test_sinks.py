"""Publishing never replaces earlier output; readers see the newest complete set."""

import pytest

from retailkit.jobs import rfm, shop
from retailkit.sources.sinks import publish_table, publish_tables, read_published


def test_publish_table_refuses_to_replace(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    target = f"{scratch}/table"
    publish_table(df, target)
    with pytest.raises(Exception):
        publish_table(df, target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(1, "a")]


def test_publish_table_adds_partitions(spark, scratch):
    target = f"{scratch}/snapshots"
    publish_table(spark.createDataFrame([(1,)], "k int"), target, partition={"as_of": "2024-01-01"})
    publish_table(spark.createDataFrame([(2,)], "k int"), target, partition={"as_of": "2024-02-01"})
    with pytest.raises(Exception):
        publish_table(spark.createDataFrame([(3,)], "k int"), target,
                      partition={"as_of": "2024-01-01"})
    got = sorted((r.k, str(r.as_of)) for r in spark.read.parquet(target).collect())
    assert got == [(1, "2024-01-01"), (2, "2024-02-01")]


def test_read_published_takes_newest_complete_version(spark, scratch):
    root = f"{scratch}/report"
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "t")
    publish_tables(spark, {"t": spark.createDataFrame([(1,)], "k int")}, root)
    publish_tables(spark, {"t": spark.createDataFrame([(2,)], "k int")}, root)
    assert [r.k for r in read_published(spark, root, "t").collect()] == [2]


def test_reports_can_be_published_again(spark, sf01, scratch):
    first, second = (shop.publish_kpi_dashboard(spark, sf01, f"{scratch}/kpi") for _ in range(2))
    assert first.collect() == second.collect() != []
    for as_of in ("2023-07-01", "2024-01-01", "2024-01-01"):
        found = rfm.publish_rfm_customer_segments(spark, sf01, f"{scratch}/rfm", as_of=as_of)
        assert found.count() > 0
    assert read_published(spark, f"{scratch}/rfm/as_of=2023-07-01", "segments").count() > 0
