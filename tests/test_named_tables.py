"""Tables published under a name: read by it, replaced by a rerun, never by deleting files."""

import pytest
from pyspark.sql import functions as F

from retailkit.jobs import sales
from retailkit.sources.sinks import publish_named_table


@pytest.fixture()
def schema(spark, scratch):
    name = "published_" + scratch.rsplit("-", 1)[-1].lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}'")
    return name


def test_a_rerun_replaces_the_content(spark, schema):
    name = f"{schema}.numbers"
    first = publish_named_table(spark.range(3), name)
    assert publish_named_table(spark.range(5), name).count() == 5
    assert spark.table(name).count() == 5
    assert first.count() == 3  # a query that began before still finds its files
    other = publish_named_table(spark.range(2).select(F.col("id").cast("string").alias("word")), name)
    assert other.columns == spark.table(name).columns == ["word"]


def test_managed_tables_are_refused(spark, schema):
    spark.sql(f"CREATE TABLE {schema}.kept (id long) USING parquet")
    with pytest.raises(ValueError, match="keeps its own files"):
        publish_named_table(spark.range(1), f"{schema}.kept")


def test_review_reads_the_clean_table_by_name_and_reruns_replace_both(spark, schema, data_root):
    names = f"{schema}.clean", f"{schema}.review"
    whole = sales.publish_yearly_sales_review(spark, f"{data_root}/sf0.01", *names).collect()
    lines = spark.table(names[0]).count()
    assert sum(r.order_lines for r in whole) == lines
    other = sales.publish_yearly_sales_review(spark, f"{data_root}/sf0.001", *names).collect()
    assert sum(r.order_lines for r in other) == spark.table(names[0]).count() < lines
    assert spark.table(names[1]).collect() == other
