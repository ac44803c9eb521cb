"""Batch slices: output of a stream that survives restarts and replays.

Spark's own operators keep a stream's state.  What a micro-batch adds or changes
is written with ``foreachBatch`` as a slice of a Parquet table, partitioned by run
and micro-batch id, with dynamic partition overwrite: when Spark replays a batch
after a failure (``foreachBatch`` is at-least-once), the replay replaces the slice
instead of adding to it.  No micro-batch reads what earlier ones wrote; readers
put the slices together.

The run id is derived from the checkpoint location, so a stopped query that
restarts from its checkpoint continues the same run.  Every slice also carries
the time it was written, which orders the slices of different runs.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN, BATCH, WRITTEN = "_run", "_batch", "_written"


def run_id_for(checkpoint: str) -> str:
    """A stable id for the stream that owns ``checkpoint``."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def write_slice(df: DataFrame, path: str, checkpoint: str, batch_id: int) -> None:
    """Replace the slice of this stream's ``batch_id`` with ``df``."""
    (
        df.withColumn(WRITTEN, F.lit(time.time_ns()))
        .withColumn(RUN, F.lit(run_id_for(checkpoint)))
        .withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN, BATCH)
        .parquet(path)
    )


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """All slices of all runs, with the columns ``_run, _batch, _written``."""
    return spark.read.parquet(path)


def read_newest_run(spark: SparkSession, path: str) -> DataFrame:
    """The slices of the run that wrote last.

    Amounts that slices add up to belong to one run: a new checkpoint reads its
    source from the beginning and counts everything again.
    """
    slices = read_slices(spark, path)
    newest = slices.agg(F.max_by(RUN, WRITTEN)).first()[0]
    return slices.filter(F.col(RUN) == F.lit(newest))


def latest_per_key(slices: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The most recent slice's values for each key (a log-structured table read).

    The slice written last counts, whichever run wrote it; the groups are one
    row per key and slice, so they stay small.
    """
    latest = F.max_by(F.struct(*values), F.col(WRITTEN))
    return slices.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
