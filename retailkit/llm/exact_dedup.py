"""Exact deduplication: a tree merge of sorted digest runs.

Each input partition yields one run of (digest, document) entries.  Runs are
merged in rounds, ``fan_in`` runs at a time: a round groups the entries of the
runs it joins by digest and retains one document for each, so equal texts meet
early and a text copied millions of times arrives at the next round as one
entry per merged run.  The retained value is a struct, for which Spark sorts
each run by digest and merges the sorted runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.llm.rows import apply_to_documents, first_of_repeats, text_digest
from retailkit.operators.joins import with_group
from retailkit.session import checkpoint_root


def _merge_runs(entries: DataFrame, keep: str, fan_in: int) -> DataFrame:
    """(digest, best, rows) of every distinct text, merged over all runs."""
    pick, known = (F.max, "isNotNull") if keep == "largest" else (F.min, "isNull")
    check = F.struct("bytes", "hash")
    runs = entries.select(
        "run",
        "digest",
        F.struct(getattr(F.col("id"), known)().alias("known"), "id", "row").alias("best"),
        F.lit(1).cast("long").alias("rows"),
        check.alias("low"),
        check.alias("high"),
    )
    last = entries.agg(F.max("run")).first()[0] or 0
    merged = False
    while last > 0 or not merged:
        runs = runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest").agg(
            pick("best").alias("best"),
            F.sum("rows").alias("rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        last, merged = last // fan_in, True
    # Equal digests must also agree in length and in a second, independent hash.
    verified = F.when(F.col("low") == F.col("high"), F.col("best")).otherwise(
        F.raise_error(F.lit("different texts with one SHA-256 digest"))
    )
    return runs.select("digest", verified.alias("best"), "rows")


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    fan_in: int = 8,
) -> DataFrame:
    """For every row of ``docs``, the document that stays for its text.

    Returns ``id, digest, keep_id, group_size, kept``, one row per input row.
    Texts are equal when identical; null counts as empty.  ``keep`` says whether
    the smallest or the largest id of equal texts stays; a null id stays only
    where the group has no other.  Of rows repeated with the same id and text
    one is ``kept``.  An empty table gives an empty result, and other columns
    of ``docs`` are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    entries = docs.select(
        F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.octet_length(text).alias("bytes"),
        F.xxhash64(text).alias("hash"),
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run"),
    ).checkpoint()
    # Texts that occur once need no partner: only groups of copies are joined back.
    groups = _merge_runs(entries, keep, fan_in).where("rows > 1").checkpoint()
    joined = with_group(entries, groups, "digest", "rows", entries.count(), F.col("row"))
    alone = F.col("group").isNull()
    return joined.select(
        "id",
        "digest",
        F.when(alone, F.col("id")).otherwise(F.col("group.best.id")).alias("keep_id"),
        F.coalesce("group.rows", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("group.best.row"))).alias("kept"),
    )


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` without copies: one row of each distinct text, all columns kept."""
    groups = copy_groups(docs, id_col, text_col, keep)
    surplus = groups.where(~F.col("kept")).withColumn(
        "repeat", F.col("id").eqNullSafe(F.col("keep_id"))
    ).checkpoint()
    dropped = surplus.where(~F.col("repeat")).select("id", "digest").distinct()
    kept = apply_to_documents(docs, dropped, id_col, text_col, "left_anti")
    if surplus.where("repeat").isEmpty():
        return kept
    return first_of_repeats(kept, id_col, text_col)
