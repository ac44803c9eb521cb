"""Jobs read a schema of the catalog as they read a folder of tables."""

import os

from retailkit.jobs import shop
from retailkit.sources.tables import table_path


def test_jobs_take_a_catalog_schema(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    spark.sql(f"CREATE DATABASE named_tables LOCATION '{scratch}'")
    try:
        spark.sql(
            "CREATE TABLE named_tables.shop_order_items USING parquet "
            f"LOCATION '{table_path(folder, 'shop_order_items')}'"
        )
        named = shop.monthly_activity(spark, "named_tables")
        assert sorted(named.collect()) == sorted(shop.monthly_activity(spark, folder).collect())
    finally:
        # Dropping a table that has its own location leaves the files.
        spark.sql("DROP TABLE IF EXISTS named_tables.shop_order_items")
