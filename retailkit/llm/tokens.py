"""Tokenizing whole documents fast: each different word is tokenized once."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


class _Letters(dict):
    """How the model spells each letter; ``\\0`` for letters that the normalizer changes."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if self._tokenizer.normalizer.normalize_str(letter) == letter:
            self[code] = self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        else:
            self[code] = "\0"
        return self[code]


class WordCachedTokenizer:
    """A tokenizer that drops white space and never joins characters across it.

    Texts are split at ASCII white space in Arrow, the different words of a
    block are looked up or tokenized once, and the ids are gathered back into
    documents.  The result equals ``Tokenizer.encode(text,
    add_special_tokens=False).ids``; ``load`` verifies the assumption on a probe.
    """

    CACHED_WORDS = 400_000  # the cache is emptied beyond this, which bounds memory
    BLOCK_BYTES = 8 << 20

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _Letters(self._tokenizer)
        self._cache: dict[str, bytes] = {}
        probe = "A  first\tprobe, of WORDS.\n\n Then 12 more; café (x)! "
        ids, _ = self._encode_block(pa.array([probe]))
        if ids.tobytes() != self._encode(probe):
            raise ValueError("this tokenizer keeps white space or joins words across it")

    @staticmethod
    @lru_cache(maxsize=1)
    def load(path: str) -> WordCachedTokenizer:
        """The tokenizer of ``path``, kept with its cache while the worker lives."""
        return WordCachedTokenizer(path)

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, word: str) -> bytes:
        """Tokenize and remember a word; letters that need no normalizing go to the model."""
        ids = None
        if word.isalpha() and is_normalized("NFC", word):
            spelled = word.translate(self._letters)
            if "\0" not in spelled:
                ids = array("I", [p.id for p in self._model.tokenize(spelled)]).tobytes()
        if ids is None:
            ids = self._encode(word)
        self._cache[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, bounds) for consecutive blocks of ``texts``.

        Document k of a block has ``ids[bounds[k]:bounds[k + 1]]``.  Blocks hold
        about BLOCK_BYTES of text, or one longer document.
        """
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(texts):
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + self.BLOCK_BYTES, "right")))
            yield self._encode_block(texts.slice(begin, end - begin))
            begin = end

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._cache) > self.CACHED_WORDS:
            self._cache.clear()
        # Fewer different words: lower case, and the mark after a word on its own.
        # Texts that may hold special tokens such as <|name|> stay as they are.
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring_regex(texts, r"(\pL)([.,])(\s|$)", r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        spelled = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        # White space at either end of a text leaves empty words there.
        self._cache[""] = b""
        coded = [
            self._learn(word) if ids is None else ids
            for word, ids in zip(spelled, map(self._cache.get, spelled))
        ]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        table = pa.LargeListArray.from_arrays(
            pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(coded), dtype="<u4"))
        )
        taken = table.take(words.indices)
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[first]
