"""Helpers for taking decisions on narrow rows back to whole documents.

Operators decide on narrow rows (ids, digests, sizes) and shuffle whole texts
at most once, when a decision is applied.  A decision names its document by id
and text digest, so null and repeated ids are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab and the line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    taken, name = {c.lower() for c in df.columns}, base
    while name.lower() in taken:
        name += "_"
    return name


def text_digest(text: Column) -> Column:
    """32-byte SHA-256 of a text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def apply_to_documents(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str, how: str
) -> DataFrame:
    """Join whole documents with ``decisions(id, digest, ...)``, null ids included.

    ``how`` is ``left_anti`` to drop the named documents, ``left_semi`` to keep
    only them, or ``inner`` to add the other columns of ``decisions``.  At most
    one decision per (id, digest) is expected.
    """
    digest = free_name(docs, "_digest")
    left = docs.withColumn(digest, text_digest(F.col(text_col))).alias("d")
    right = decisions.alias("r")
    on = F.col(f"d.`{id_col}`").eqNullSafe(F.col("r.id")) & (
        F.col(f"d.`{digest}`") == F.col("r.digest")
    )
    extra = [] if how != "inner" else [c for c in decisions.columns if c not in ("id", "digest")]
    return left.join(right, on, how).select(
        *[F.col(f"d.`{c}`") for c in docs.columns], *[F.col(f"r.`{c}`") for c in extra]
    )


def first_of_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of each (id, text); null and empty text are the same text."""
    digest = free_name(docs, "_digest")
    return (
        docs.withColumn(digest, text_digest(F.col(text_col)))
        .dropDuplicates([id_col, digest])
        .drop(digest)
    )
