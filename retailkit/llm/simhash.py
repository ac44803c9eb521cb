"""SimHash near-duplicates: fingerprints that differ in a few bits.

A document's 64-bit fingerprint has a bit set where most of its word shingles'
hashes have it set.  To find all pairs within ``max_distance`` bits, the
fingerprint is split into blocks: a pair that differs in at most d bits agrees
on at least ``blocks - d`` whole blocks, so joining on every choice of that
many blocks finds it.  Candidates are then verified by their distance.  Only
different fingerprints are joined; documents that share one meet in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailkit.llm.components import connected_components
from retailkit.llm.rows import apply_to_documents, first_of_repeats, text_digest
from retailkit.session import checkpoint_root

BITS = 64
_AT_ONCE = 1 << 16  # hashes turned into bits at a time, which bounds memory


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text over its word shingles, repeats included.

    A to Z are lower-cased and words are parted by ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends[:-shingle_words] + 1).tolist()]
    spans = zip(begins, ends[shingle_words - 1 :].tolist())
    count = len(words) - shingle_words + 1
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in spans), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, count, _AT_ONCE):
        part = hashes[k : k + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle_words: int, seed: int) -> Column:
    """``fingerprint`` of a column, as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = [fingerprint(t, shingle_words, seed) for t in texts]
            yield pd.Series(np.array(values, np.uint64).view(np.int64))

    return of(text)


def close_pairs(fingerprints: DataFrame, max_distance: int, blocks: int = 6) -> DataFrame:
    """All pairs (a, b), a < b, of different ``fingerprints(fp)`` within ``max_distance`` bits.

    More blocks mean longer join keys, so fewer candidates, but more copies of
    each fingerprint.  With 6 blocks and distance 3 keys have 32 bits or so.
    """
    if not 0 <= max_distance < blocks:
        raise ValueError("blocks must exceed max_distance")
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]

    def signed(value: int) -> int:
        return value - (1 << BITS) if value >> (BITS - 1) else value

    choices = list(combinations(range(blocks), blocks - max_distance))
    keys = F.explode(F.array(*[
        F.struct(
            F.lit(n).alias("choice"),
            F.col("fp").bitwiseAND(F.lit(signed(sum(masks[b] for b in chosen)))).alias("key"),
        )
        for n, chosen in enumerate(choices)
    ])).alias("k")
    keyed = fingerprints.select("fp", keys).select("fp", "k.choice", "k.key")
    left = keyed.select(F.col("fp").alias("a"), "choice", "key")
    right = keyed.select(F.col("fp").alias("b"), "choice", "key")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # A pair that agrees on more blocks meets several times; only the first
    # choice of agreeing blocks reports it.
    agree = F.array_compact(F.array(*[
        F.when(differ.bitwiseAND(F.lit(signed(m))) == 0, F.lit(n)) for n, m in enumerate(masks)
    ]))
    first = F.slice(agree, 1, blocks - max_distance)
    chosen = F.element_at(F.array(*[F.array(*map(F.lit, c)) for c in choices]), F.col("choice") + 1)
    pairs = left.join(right, ["choice", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_distance)
    )
    return pairs.where(first == chosen).select("a", "b")


def near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every row of ``docs``, the group of near-duplicates it belongs to.

    Returns ``id, digest, fingerprint, component_id, kept``, one row per input
    row.  Documents link when their fingerprints differ in at most
    ``max_distance`` bits, groups are everything reachable over links, and
    ``component_id`` is a group's smallest id.  Texts without words (null,
    empty, blank) have fingerprint 0 and link like any other.  Null ids are
    never the smallest unless all are null.  ``kept`` marks the text that stays
    for its group; rows repeated with the same id and text agree on it.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        fingerprint_column(F.col(text_col).cast("string"), shingle_words, seed).alias("fp"),
    ).checkpoint()
    first = F.struct(F.col("id").isNull().alias("unknown"), "id", "digest")
    texts = rows.groupBy("fp").agg(F.min(first).alias("first")).checkpoint()
    links = close_pairs(texts.select("fp"), max_distance)
    member = connected_components(links)
    grouped = texts.join(member, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("stays"))
    groups = (
        grouped.join(firsts, "component").select(F.col("fp").alias("group"), "stays").checkpoint()
    )
    return rows.join(groups, F.col("fp") == F.col("group")).select(
        "id",
        "digest",
        F.col("fp").alias("fingerprint"),
        F.col("stays.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("stays.id")) & (F.col("digest") == F.col("stays.digest")))
        .alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept."""
    groups = near_copies(docs, shingle_words, max_distance, seed, id_col, text_col).checkpoint()
    dropped = groups.where(~F.col("kept")).select("id", "digest").distinct()
    kept = apply_to_documents(docs, dropped, id_col, text_col, "left_anti")
    repeated = groups.where("kept").groupBy("component_id", "digest").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return first_of_repeats(kept, id_col, text_col)
