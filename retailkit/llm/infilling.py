"""Fill-in-the-middle: documents cut in three and reordered, so that models learn to infill.

A text is cut after a number of code points, but stored as UTF-8, where code
points have one to four bytes.  To find a cut without decoding, the bytes of a
batch are viewed as 64-bit words: the bytes that end a code point are marked by
arithmetic on whole words, counted per word, the word that holds the cut is
found in the running counts, and the byte in it by arithmetic again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW = np.uint64(0x0101010101010101)  # the lowest bit of each byte
_HIGH = np.uint64(0x8080808080808080)  # the highest
_BYTES = np.uint64(8)


@dataclass(frozen=True)
class Markers:
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class UnitIndex:
    """Where the code points of UTF-8 bytes end."""

    def __init__(self, data: np.ndarray):
        # A code point ends where the next byte starts one, that is, isn't 10xxxxxx.
        following = np.full((len(data) // 8 + 1) * 8, 0x80, np.uint8)
        following[: max(len(data) - 1, 0)] = data[1:]
        following[len(data) - 1 : len(data)] = 0
        words = following.view("<u8")
        self.ends = (~(words >> np.uint64(7)) | (words >> np.uint64(6))) & _LOW
        self.upto = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def count_before(self, offsets: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, inside = offsets >> 3, (offsets & 7).astype(np.uint64)
        below = self.ends[word] & ((np.uint64(1) << inside * _BYTES) - np.uint64(1))
        earlier = np.where(word > 0, self.upto[word - 1], 0)
        return earlier + np.bitwise_count(below)

    def offset_after(self, units: np.ndarray) -> np.ndarray:
        """The byte offset at which that many code points have ended; 0 for none."""
        word = np.searchsorted(self.upto, units)
        rank = (units - np.where(word > 0, self.upto[word - 1], 0)).astype(np.uint64)
        # Each byte of the product counts the ends up to it; those below the rank come before.
        reached = ((self.ends[word] * _LOW | _HIGH) - rank * _LOW) & _HIGH
        return np.where(units > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.StructArray:
    """Two cuts of each text, drawn by two numbers: ``units, prefix, middle, prefix_bytes, middle_bytes``.

    A text of n code points is cut after ``first % (n + 1)`` and ``second % (n + 1)``
    of them; the part before both is the prefix, that between them the middle.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    begins, index = bounds - bounds[0], UnitIndex(data)
    before = index.count_before(begins)
    units = np.diff(before)
    cuts = np.sort(np.stack([first % (units + 1), second % (units + 1)]), axis=0)
    places = [np.where(cut > 0, index.offset_after(before[:-1] + cut), begins[:-1]) for cut in cuts]
    parts = {
        "units": units,
        "prefix": cuts[0],
        "middle": cuts[1] - cuts[0],
        "prefix_bytes": places[0] - begins[:-1],
        "middle_bytes": places[1] - places[0],
    }
    return pa.StructArray.from_arrays([pa.array(p.astype(np.int64)) for p in parts.values()], list(parts))


def _draws(id_column: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(key, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(
    docs: DataFrame,
    share: int = 90,
    suffix_first: int = 20,
    markers: Markers = Markers(),
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document as a training text: ``id, n, form, prefix_chars, middle_chars, output``.

    ``share`` percent of the texts are cut in three at two random code points.
    They come as prefix, suffix, middle (form ``psm``) or, for ``suffix_first``
    percent of them, as suffix, prefix, middle (``spm``), each part after its
    marker.  The others stay ``plain``, as do empty texts and texts that hold a
    marker, and their part lengths are null.  Null texts count as empty.  The
    choice depends on id and seed alone: reruns agree, and rows that share an id
    (null is one too) and text come out alike.  Other columns don't matter.
    """
    # Made here, so that the function travels to the executors with its markers' values.
    @F.arrow_udf("units long, prefix long, middle long, prefix_bytes long, middle_bytes long")
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_texts(texts, first.to_numpy(), second.to_numpy())

    first, second, chance, order = _draws(F.col("id"), seed)
    cut = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    ).withColumn("cut", cuts("text", first, second))

    marks = [markers.prefix, markers.suffix, markers.middle]
    held = F.lit(False)
    for mark in marks:
        held |= F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("cut.units") == 0) | held | (chance % 100 >= share), "plain")
        .when(order % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    whole, after = F.col("text").cast("binary"), F.col("cut.prefix_bytes") + F.col("cut.middle_bytes")

    def part(begin: Column, length: Column) -> Column:
        return F.substring(whole, (begin + 1).cast("int"), length.cast("int")).cast("string")

    prefix = F.concat(F.lit(marks[0]), part(F.lit(0), F.col("cut.prefix_bytes")))
    suffix = F.concat(F.lit(marks[1]), part(after, F.octet_length("text") - after))
    middle = F.concat(F.lit(marks[2]), part(F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
    )
    split = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "id",
        F.col("cut.units").alias("n"),
        "form",
        F.when(split, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(split, F.col("cut.middle")).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``rearrange`` turned into ``output``: no text that it cut holds a marker."""
    marks = "|".join(re.escape(mark) for mark in (markers.prefix, markers.suffix, markers.middle))
    part = F.split(output, marks, -1)  # the first part is empty
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
