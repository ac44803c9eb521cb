"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and one binary n-gram classifier per
bit says which side of the split a text is on.  A text's language is the one
whose codeword fits best, each classifier counting by how well it separates
the language; wrong answers of single classifiers are corrected by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_BUCKETS = 1 << 16
_WORTH = 60  # bytes of text after which more of the same makes no surer
_BLOCK = 1 << 21  # bytes turned into n-grams at a time, which bounds memory
_LEAD = 3  # spaces before each text, so that its first n-grams hold nothing else


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A (languages, bits) table of 0 and 1 whose rows lie far apart.

    Up to five languages have every possible split as a bit.  More get random
    balanced splits, about ten per doubling, from the best of several draws.
    """
    if languages < 2:
        return np.zeros((languages, 0), np.int64)
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        return (splits[None, :] >> np.arange(languages)[:, None]) & 1
    draw, best, width = np.random.default_rng(seed), None, int(np.ceil(10 * np.log2(languages)))
    for _ in range(50):
        code = np.argsort(draw.random((languages, width)), axis=0) % 2
        apart = min(
            int((code[a] != code[b]).sum()) for a in range(languages) for b in range(a)
        )
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the two-byte and of the four-byte n-gram that ends at each byte."""
    pairs = data.astype(np.uint32)
    pairs[1:] |= pairs[:-1] << np.uint32(8) & np.uint32(0xFF00)
    fours = pairs.copy()
    fours[2:] |= pairs[:-2] << np.uint32(16)
    fours = fours * np.uint32(2654435761) >> np.uint32(17)
    pairs = pairs * np.uint32(2654435761) >> np.uint32(17)
    return pairs.astype(np.intp), (fours | np.uint32(_BUCKETS // 2)).astype(np.intp)


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text of each n-gram, its pairs, its fours) in blocks; n-grams lie within one text.

    Letters are lower-cased, all between them becomes one space, and spaces stand
    around each text.
    """
    plain = pc.utf8_lower(pc.fill_null(texts, ""))
    plain = pc.replace_substring_regex(plain, r"[^\pL\pM]+", " ")
    plain = pc.binary_join_element_wise(" " * _LEAD, plain, " ", "")
    if isinstance(plain, pa.ChunkedArray):
        plain = plain.combine_chunks()
    if not len(plain):
        return
    plain = plain.cast(pa.large_string())
    bounds = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset :][: len(plain) + 1]
    data = np.frombuffer(plain.buffers()[2], np.uint8)
    documents = np.arange(len(plain))
    for k in range(int(bounds[0]), int(bounds[-1]), _BLOCK):
        end = min(k + _BLOCK, int(bounds[-1]))
        document = np.repeat(documents, np.diff(np.clip(bounds, k, end)))
        own = np.arange(k, end) - bounds[document] >= _LEAD
        # The bytes before the block belong to the n-grams that end at its first ones.
        before = min(_LEAD, k - int(bounds[0]))
        yield document[own], *(grams[before:][own] for grams in _grams(data[k - before : end]))


def count_grams(texts: pa.Array) -> np.ndarray:
    """How often each n-gram bucket occurs in all of ``texts`` together."""
    total = np.zeros(_BUCKETS, np.int64)
    for _, *kinds in _blocks(texts):
        for grams in kinds:
            total += np.bincount(grams, minlength=_BUCKETS)
    return total


@dataclass
class LanguageModel:
    """Learned languages, their codewords and the classifiers' n-gram weights."""

    languages: list[str]
    code: np.ndarray  # (languages, bits) of 0 and 1
    weights: np.ndarray  # (bits, buckets): evidence for bit value 1
    trust: np.ndarray  # (languages, bits): a classifier's share in judging a language

    @staticmethod
    def fit(counts: dict[str, np.ndarray]) -> LanguageModel:
        """Learn from the n-gram counts of each language.

        A classifier compares the mean n-gram rates of the languages on either
        side of its split.  Its trust for a language is the mean evidence that
        language's own text gives for the right side, so that splits a language
        can't be told by count little for it.
        """
        languages = sorted(counts)
        code = codewords(len(languages))
        rates = np.array([counts[x] + 0.5 for x in languages], float).reshape(-1, _BUCKETS)
        rates /= rates.sum(axis=1, keepdims=True)
        weights = np.stack(
            [np.log(rates[bit == 1].mean(axis=0) / rates[bit == 0].mean(axis=0)) for bit in code.T],
        ).astype(np.float32) if code.shape[1] else np.zeros((0, _BUCKETS), np.float32)
        trust = np.maximum((rates @ weights.T) * (2 * code - 1), 1e-6)
        trust /= trust.sum(axis=1, keepdims=True) if code.shape[1] else 1
        return LanguageModel(languages, code, weights, trust)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, score, ambiguous) of each text.

        The score is the chance of the chosen language among all learned ones.
        A text is ambiguous when the runner-up is within a factor of two.
        Texts without letters are ``und`` with score 0.
        """
        count = len(texts)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(
            zero_copy_only=False
        )
        if not self.languages or not count:
            return [UNKNOWN] * count, np.zeros(count), np.zeros(count, bool)
        evidence, sizes = np.zeros((count, self.code.shape[1])), np.zeros(count)
        for document, pairs, fours in _blocks(texts):
            starts = np.flatnonzero(np.diff(document, prepend=-1))
            for bit in range(self.code.shape[1]):
                each = np.take(self.weights[bit], pairs, mode="clip")
                each += np.take(self.weights[bit], fours, mode="clip")
                evidence[document[starts], bit] += np.add.reduceat(each, starts, dtype=np.float64)
            sizes += np.bincount(document, minlength=count)
        # N-grams of one text repeat each other: it counts as _WORTH bytes at most.
        evidence *= (np.minimum(sizes, _WORTH) / np.maximum(sizes, 1))[:, None]
        # Loss-weighted decoding: the logistic loss of each bit, were the language right.
        sides = 2 * self.code - 1
        loss = np.stack(
            [(np.logaddexp(0, -evidence * side) * trust).sum(axis=1)
             for side, trust in zip(sides, self.trust)],
            axis=1,
        )
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        score = chance[np.arange(count), best]
        others = chance.copy()
        others[np.arange(count), best] = 0
        ambiguous = letters & (2 * others.max(axis=1) > score)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, letters)]
        return names, np.where(letters, score, 0.0), ambiguous


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows of ``labelled`` that have a language.

    Every task counts the n-grams of its rows, Spark sums them, and one row of
    at most a fixed size per language reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1)
            for lang in pc.unique(langs).to_pylist():
                grams = count_grams(texts.filter(pc.equal(langs, lang)))
                totals[lang] = totals.get(lang, 0) + grams
        pa.default_memory_pool().release_unused()  # the worker stays for later stages
        for lang, grams in totals.items():
            used = np.flatnonzero(grams)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(grams[used])],
                ["lang", "bucket", "n"],
            )

    rows = (
        labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("counts"))
    )
    counts = {}
    for lang, found in rows.toLocalIterator():
        counts[lang] = np.zeros(_BUCKETS)
        counts[lang][list(found)] = list(found.values())
    return LanguageModel.fit(counts)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    names: tuple[str, str, str] = ("lang_pred", "score", "ambiguous"),
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` from the whole text.

    ``names`` gives these columns other names.  A text's result depends on that
    text alone, whatever stands in other rows.

    The language is ``und`` for null texts and texts without letters, and for
    every text if nothing was learned.  Columns of ``docs`` with the new names are
    replaced; no column but the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = [c for c in docs.columns if c.lower() not in names]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, score, ambiguous = shared.value.predict(batch.column(len(carried)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(score), pa.array(ambiguous)],
                [*carried, *names],
            )
        pa.default_memory_pool().release_unused()  # the worker stays for later stages

    fields = docs.select(*[f"`{c}`" for c in carried]).schema
    schema = fields.add(names[0], "string").add(names[1], "double").add(names[2], "boolean")
    return docs.select(
        *[F.col(f"`{c}`") for c in carried], F.col(f"`{text_col}`").cast("string").alias("_text")
    ).mapInArrow(predict, schema)
