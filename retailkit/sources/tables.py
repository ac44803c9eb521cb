"""Declared schemas and readers for the retail tables.

Tables are read with an explicit schema: nothing is inferred at load, raw
order lines land as text and are typed by the cleaning plans.  Reading with a
declared schema also lets Spark skip footer-based schema inference when a
table is spread over many files, and keeps column pruning and filter pushdown
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 text columns of a raw order line, in delivery order.
RAW_ORDER_LINE_COLUMNS = [
    "ordernumber", "quantityordered", "priceeach", "orderlinenumber", "sales",
    "orderdate", "status", "productline", "msrp", "productcode", "customername",
    "phone", "addressline1", "addressline2", "city", "state", "postalcode",
    "country", "territory", "contactfullname", "dealsize",
]

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _D, _MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_lines_raw": _struct(*[(c, _S) for c in RAW_ORDER_LINE_COLUMNS]),
    "shop_users": _struct(
        ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _I),
        ("gender", _S), ("city", _S), ("country", _S), ("postal_code", _S),
        ("traffic_source", _S), ("created_at", _TS),
    ),
    "shop_orders": _struct(
        ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S),
        ("created_at", _TS), ("returned_at", _TS), ("shipped_at", _TS),
        ("delivered_at", _TS), ("num_of_item", _I),
    ),
    "shop_order_items": _struct(
        ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L),
        ("inventory_item_id", _L), ("status", _S), ("created_at", _TS),
        ("shipped_at", _TS), ("delivered_at", _TS), ("returned_at", _TS),
        ("sale_price", _MONEY),
    ),
    "stock_units": _struct(
        ("id", _L), ("product_id", _L), ("created_at", _TS), ("sold_at", _TS),
        ("cost", _MONEY), ("product_category", _S), ("product_name", _S),
        ("product_brand", _S), ("product_retail_price", _MONEY),
        ("product_department", _S), ("product_sku", _S),
        ("product_distribution_center_id", _L),
    ),
    "shop_products": _struct(
        ("id", _L), ("cost", _MONEY), ("category", _S), ("name", _S), ("brand", _S),
        ("retail_price", _MONEY), ("department", _S), ("sku", _S),
        ("distribution_center_id", _L),
    ),
    "rfm_customers": _struct(
        ("customer_id", _L), ("customer_name", _S), ("country", _S), ("signup_date", _D),
    ),
    "rfm_purchases": _struct(
        ("order_id", _L), ("line_number", _I), ("customer_id", _L), ("order_date", _D),
        ("sales", _MONEY),
    ),
    "segment_codes": _struct(("scores", _S), ("segment", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table inside a folder of tables: ``<base>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of tables, or of a catalog schema.

    ``base_dir`` names a schema (``retail``, ``lake.retail``) if it has no slash
    and the catalog knows it; otherwise it is a folder, whose files are read
    with the table's declared schema.
    """
    if "/" not in base_dir and spark.catalog.databaseExists(base_dir):
        return spark.table(f"{base_dir}.{name}")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of a folder at once, in the order named."""
    return [read_table(spark, base_dir, n) for n in names]


def staging_table(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    fmt: str = "csv",
    **options: str,
) -> DataFrame:
    """All-text landing table for delimited or Parquet files of order lines.

    Every column is declared ``string`` so that nothing is inferred and bad
    text survives to be audited.  For CSV, ``nullValue`` defaults to ``\\N``
    so that a quoted empty field stays a blank '' rather than becoming NULL.
    """
    cols = columns or RAW_ORDER_LINE_COLUMNS
    schema = _struct(*[(c, _S) for c in cols])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        opts = {"header": "true", "nullValue": "\\N", "emptyValue": ""}
        opts.update(options)
        return reader.options(**opts).csv(path)
    return reader.options(**options).format(fmt).load(path)
