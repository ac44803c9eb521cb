"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words; dividing it by the words the
source has gives the expected copies of each of its documents.  Documents are
laid out by size within their source, expected copies are added up along that
line from one random offset, and a document is emitted once for each whole
number its stretch of the line crosses.  Neighbours on the line have about the
same size, so the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.llm.rows import WORD, apply_to_documents, first_of_repeats, free_name, text_digest
from retailkit.operators.ranking import global_positions
from retailkit.session import checkpoint_root

# Random offsets are multiples of 2**-20: sums with whole numbers stay exact.
_OFFSETS = 1 << 20


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code point order with null last, ``weights`` in turn.

    ``sources`` has one row per source; returns ``source, weight``.
    """
    placed, _ = global_positions(sources, [F.col("source").asc_nulls_last()])
    values = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.col("_pos") % len(weights)).cast("int") + 1
    return placed.select("source", F.element_at(values, turn).alias("weight"))


def source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` words to ``sources(source, words, weight)``.

    ``share`` times all words are dealt by weight.  No source gets more than
    ``max_repeats`` times its words; what it can't take is dealt again to the
    others.  The split is found as the level at which every source holds the
    smaller of its limit and ``level * weight``: each round fixes the sources
    that reach their limit and raises the level for the rest.
    """
    limit = F.col("words") * F.lit(float(max_repeats))
    total = sources.agg(F.sum("words")).first()[0] or 0
    amount = min(float(share), float(max_repeats)) * total
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        held, weight, rest = sources.agg(
            F.sum(F.when(full, limit)),
            F.sum(F.when(~full, F.col("weight"))),
            F.max(F.when(~full, limit / F.col("weight"))),
        ).first()
        if not weight:
            break
        raised = (amount - (held or 0.0)) / weight
        if raised <= level:
            break
        level = raised
        if rest <= level:
            level = rest
            break
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def plan_mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document enters the mix.

    Returns ``id, digest, source, size, source_size, target, copies``, one row
    per row of ``docs``.  ``size`` is the document's number of words (null text:
    0), ``source_size`` and ``target`` are those of its source; null is a source
    of its own.  Documents without words cost nothing and are sampled at their
    source's rate; a source without any word has target 0 and gives no copies.
    Reruns over the same rows agree.  An empty table gives an empty plan.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size"),
    ).checkpoint()  # sorting reads them twice
    # The digest only orders rows that share id and size, so reruns agree on them too.
    placed, _ = global_positions(
        sized, [F.col("source").asc_nulls_last(), F.col("size"), F.col("id"), F.col("digest")]
    )
    sources = (
        placed.groupBy("source")
        .agg(F.sum("size").alias("words"), F.min("_pos").alias("first"))
        .checkpoint()
    )
    weighted = sources.join(
        cyclic_weights(sources.select("source"), weights).withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    ).drop("name").checkpoint()
    targets = source_targets(weighted, share, max_repeats).select(
        F.col("source").alias("name"),
        F.col("words").alias("source_size"),
        "target",
        "first",
        F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSETS)) / _OFFSETS).alias("offset"),
    )
    crossed = F.floor((F.col("_pos") - F.col("first") + 1) * F.col("rate") + F.col("offset"))
    before = F.floor((F.col("_pos") - F.col("first")) * F.col("rate") + F.col("offset"))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "digest", "source", "size", "source_size", "target",
        # Rounding of long sums must not add a copy beyond the limit.
        F.least(crossed - before, F.lit(int(-(-max_repeats // 1)))).cast("long").alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``plan_mix`` says.

    Rows repeated with the same id and text are pooled: the first stands for
    all of them and is emitted as often as they would be together.
    """
    plan = plan_mix(docs, weights, share, max_repeats, seed, id_col, text_col, source_col)
    pooled = (
        plan.groupBy("id", "digest")
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    if not pooled.where("rows > 1").isEmpty():
        docs = first_of_repeats(docs, id_col, text_col)
    times = free_name(docs, "_copies")
    taken = pooled.where("copies > 0").select("id", "digest", F.col("copies").alias(times))
    mixed = apply_to_documents(docs, taken, id_col, text_col, "inner")
    repeat = free_name(mixed, "_repeat")
    return (
        mixed.withColumn(repeat, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))))
        .drop(repeat, times)
    )
