"""License notices in documents: MinHash retrieval, then exact containment.

Documents are read in overlapping windows about as long as a notice.  A window
and a notice meet when one of their MinHash bands agrees; the number of bands
follows from the lowest similarity that a window holding the notice can have,
so that such a window is missed once in ``1 / MISSED`` times at most.  Exact
shingle containment then decides.
"""

from __future__ import annotations

import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.session import checkpoint_root

# Usual notices by SPDX identifier, one in a line.  The BSD licenses begin alike; what
# follows the second condition tells them apart.
_FILE = resources.files(__package__).joinpath("license_notices.tsv").read_text(encoding="utf-8")
NOTICES = [tuple(line.split("\t")) for line in _FILE.splitlines()]
# The GNU licenses share their notices but for name and version.
for _id, _name, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    NOTICES.append((_id, f"This work is licensed under the GNU {_name} Public License, version {_version}."))
    for _work in ["program", "library"] if _id[0] == "L" else ["program"]:
        NOTICES.append((
            f"{_id}-or-later",
            f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {_name} Public License as published by the Free Software Foundation, either version "
            f"{_version} of the License, or (at your option) any later version.",
        ))

MISSED = 0.001


def _plain_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _rare_words(notices: list[tuple[str, str]], shingle: int, containment: float) -> list[str]:
    """Words of which every text that holds a notice has at least one.

    A match lacks at most ``1 - containment`` of a notice's shingles.  Words
    that occur in more of them than that can't all be missing.
    """
    chosen: set[str] = set()
    for _, notice in notices:
        words = _plain_words(notice)
        count = max(1, len(words) - shingle + 1)
        covered: set[int] = set()
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            if len(covered) > (1 - containment) * count:
                break
            chosen.add(word)
            for k, other in enumerate(words):
                if other == word:
                    covered |= set(range(max(0, k - shingle + 1), min(k, count - 1) + 1))
    return sorted(chosen)


def _telling(notices: list[tuple[str, str]], shingle: int) -> list[list[list[str]]]:
    """For each notice, its shingles that each similar notice of another license lacks.

    A text that holds none of them is as likely to be under that other license.
    """
    def shingles(notice: str) -> set[str]:
        words = _plain_words(notice)
        return {" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))}

    held = [(name, shingles(notice)) for name, notice in notices]
    return [
        [sorted(own - other) for also, other in held
         if also != name and own - other and 2 * len(own & other) >= len(own)]
        for name, own in held
    ]


def _with_shingles(texts: DataFrame, shingle: int, rare: list[str]) -> DataFrame:
    """Replace the column ``text`` by ``hashes`` of every run of ``shingle`` words.

    ``spots`` tells the places of the words in ``rare``.  A text with fewer words
    is one shingle.  The result is checkpointed, so that later steps on single
    windows don't hash the whole text again.
    """
    plain = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    words = texts.withColumn("words", F.split(plain, " ")).drop("text").checkpoint()
    runs = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(shingle - 1), F.lit(1)))
    hashes = F.transform(runs, lambda k: F.xxhash64(F.array_join(F.slice("words", k, shingle), " ")))
    spots = F.array_compact(F.transform("words", lambda word, k: F.when(word.isin(rare), k)))
    return words.withColumns({"hashes": hashes, "spots": spots}).drop("words").checkpoint()


def _bands(shingles: str, bands: int) -> Column:
    """One MinHash of the column ``shingles`` per band."""

    def smallest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))))

    return F.array(*[
        F.struct(F.lit(n).alias("band"), smallest(n).alias("hash")) for n in range(bands)
    ])


def _windows(step: int, width: int, shingle: int) -> Column:
    """Every ``step`` shingles, the different ones among the next ``width``.

    Windows without any of the words that every notice has can't hold one and are
    left out.
    """
    last = F.floor((F.size("hashes") - 1) / step)

    def around(spot: Column) -> Column:
        """Numbers of the windows whose words include that place."""
        first = F.greatest(F.ceil((spot - (width + shingle - 2)) / step), F.lit(0))
        final = F.least(F.floor(spot / step), last)
        return F.when(first <= final, F.sequence(first, final)).otherwise(F.array().cast("array<bigint>"))

    numbers = F.array_distinct(F.flatten(F.transform("spots", around)))
    return F.transform(numbers, lambda n: F.struct(
        (n * step).cast("int").alias("first_word"),
        F.array_distinct(F.slice("hashes", (n * step).cast("int") + 1, width)).alias("window"),
    ))


def find_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    shingle: int = 5,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licenses whose notice a document holds, one row per document and license.

    Returns ``id, license, containment, first_word``: the largest share of a
    notice's word shingles found together, at least ``containment``, and the
    number of words before the window that holds them.  Where licenses have similar
    notices, the words that tell them apart must be there.  Case and punctuation
    don't count.  Documents without a notice, null and empty texts give no row;
    documents that share an id count as one.
    """
    spark: SparkSession = docs.sparkSession
    rare = _rare_words(notices, shingle, containment)
    anchors = "|".join(map(re.escape, rare))
    text = F.col(f"`{text_col}`").cast("string")
    checkpoint_root(spark)
    read = _with_shingles(
        docs.where(F.lower(text).rlike(anchors)).select(
            F.col(f"`{id_col}`").alias("id"), text.alias("text")
        ),
        shingle,
        rare,
    )
    hashed = _with_shingles(
        spark.createDataFrame(
            [(*pair, pair[1], telling) for pair, telling in zip(notices, _telling(notices, shingle))],
            "license string, spelled string, text string, telling array<array<string>>",
        ),
        shingle,
        rare,
    ).select(
        "license", "spelled", F.array_distinct("hashes").alias("notice"),
        F.transform("telling", lambda t: F.transform(t, lambda s: F.xxhash64(s))).alias("telling"),
    )
    # Notices of about the same length share a set of windows.
    groups: dict[int, list[tuple[str, str]]] = {}
    for name, notice in notices:
        count = max(1, len(_plain_words(notice)) - shingle + 1)
        longest = max(1, math.ceil(1.5 ** math.ceil(math.log(count, 1.5) - 1e-9)))
        groups.setdefault(longest, []).append((name, notice))
    known, windows = None, []
    for longest, members in sorted(groups.items()):
        step = max(1, longest // 2)
        width = longest + step - 1  # every run of ``longest`` lies in one window
        least = min(max(1, len(_plain_words(n)) - shingle + 1) for _, n in members)
        likeness = containment * least / (width + (1 - containment) * least)
        bands = math.ceil(math.log(MISSED) / math.log(1 - likeness))
        held = (
            hashed.where(F.col("spelled").isin([notice for _, notice in members]))
            .select("license", "notice", "telling", F.lit(longest).alias("length"),
                    F.explode(_bands("notice", bands)).alias("key"))
        )
        known = held if known is None else known.union(held)
        windows.append((longest, step, width, bands))
    found = None
    for longest, step, width, bands in windows:
        part = (
            read.select("id", F.explode(_windows(step, width, shingle)).alias("w"))
            .select("id", "w.*", F.lit(longest).alias("length"))
            .withColumn("key", F.explode(_bands("window", bands)))
        )
        found = part if found is None else found.union(part)
    # The notices' bands are a fixed list, whatever the corpus.
    share = F.size(F.array_intersect("window", "notice")) / F.size("notice")
    return (
        found.join(F.broadcast(known), ["length", "key"])
        .where(share >= containment)
        .where(F.forall("telling", lambda t: F.arrays_overlap("window", t)))
        .select("id", "license", "first_word", share.alias("share"))
        .groupBy("id", "license")
        .agg(F.max(F.struct("share", (-F.col("first_word")).alias("before"))).alias("best"))
        .select("id", "license", F.col("best.share").alias("containment"),
                (-F.col("best.before")).alias("first_word"))
    )
