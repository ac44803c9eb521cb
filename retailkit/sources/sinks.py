"""Publishing results as Parquet tables, without replacing anything written before.

``publish_table`` writes one new table, or one new partition of a table.
``publish_tables`` writes a set of tables that must change together: each run
goes to its own version folder, and a small commit marker is added last, so
readers of ``read_published`` see the newest fully written set, never a mix.
Old versions are kept; retention is left to the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def publish_table(
    df: DataFrame,
    path: str,
    partition: dict[str, str] | None = None,
    single_file: bool = False,
    sort_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new table at ``path``, or as a new partition of it.

    Nothing that exists is replaced or removed: the write fails if its folder
    is already there.  With ``partition`` (column to value, e.g.
    ``{"as_of": "2024-01-01"}``) the rows go to ``path/as_of=2024-01-01``,
    which Spark reads back as a partition column of ``path``; each new value
    adds a partition beside the earlier ones.  ``single_file`` is for small,
    bounded results such as a monthly dashboard, where one sorted file is
    friendlier to readers.  Returns the folder written.
    """
    target = path.rstrip("/")
    for key, value in (partition or {}).items():
        target = f"{target}/{key}={value}"
    out = df
    if single_file:
        out = out.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(target)
    return target


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    sort_by: dict[str, list[str]] | None = None,
) -> str:
    """Write several tables as one version and make them visible together.

    Returns the version id.  Each table is written to
    ``<root>/v=<version>/<name>``; only after every table is written does a
    one-row marker ``<root>/_commits/<version>`` appear, and readers take the
    newest marked version.  Version ids start with the time in nanoseconds,
    so they sort in publishing order.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    base = root.rstrip("/")
    sort_by = sort_by or {}
    for name, df in tables.items():
        out = df.sortWithinPartitions(*sort_by[name]) if name in sort_by else df
        out.write.mode("errorifexists").parquet(f"{base}/v={version}/{name}")
    (
        spark.createDataFrame([(version,)], "version string")
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{base}/{COMMITS}/{version}")
    )
    return version


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the newest version that ``publish_tables`` completed."""
    base = root.rstrip("/")
    try:
        markers = spark.read.schema("version string").json(f"{base}/{COMMITS}/*")
    except AnalysisException:
        raise FileNotFoundError(f"nothing published under {root}") from None
    newest = markers.agg(F.max("version").alias("v")).first()["v"]
    if newest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{base}/v={newest}/{name}")


def publish_named_table(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the content of the catalog table ``name`` and read it by that name.

    ``name`` may lead with a schema.  Each run writes a folder of its own beside
    the schema's tables and then points the name at it, so queries see either
    the old or the new content, never a part, and those that still read the old
    files can end.  No file is deleted.  A table of that name that keeps its own
    files (a managed table) is refused, since replacing it would delete them.
    """
    spark = df.sparkSession
    schema, _, table = name.rpartition(".")
    home = spark.catalog.getDatabase(schema or spark.catalog.currentDatabase()).locationUri
    target = f"{home.rstrip('/')}/_versions/{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} keeps its own files and can't be replaced")
        df.write.mode("errorifexists").parquet(target)
        if spark.table(name).schema == spark.read.parquet(target).schema:
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{target}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {quoted}")  # the name only: its files stay
    else:
        df.write.mode("errorifexists").parquet(target)
    spark.catalog.createTable(name, path=target, source="parquet")
    return spark.table(name)
