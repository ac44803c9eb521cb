import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailkit.llm.packing import pack_documents, pack_histogram
from retailkit.llm.tokens import WordCachedTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " ", "A.", "Éaux. L'été, c'est fini!! don't", "x" * 5000, "1234567890 3.14, a.b,c ...",
    "<|endoftext|> and <|ENDOFTEXT|>", "été. 가 İstanbul ΣΑΣ.", "tab\x0bvt\x1cfs\xa0nbsp",
    " ".join(f"word{n}" for n in range(9000)),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_cached_words_give_the_tokenizers_ids(tokenizer):
    cached = WordCachedTokenizer(PATH)
    texts = [t or "" for t in TEXTS]
    cached.BLOCK_BYTES = 3000
    found = [ids[a:b].tolist() for ids, ends in cached.encode(pa.array(texts)) for a, b in zip(ends, ends[1:])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_cached_words_on_any_text(text):
    cached = WordCachedTokenizer.load(PATH)
    (ids, _), = cached.encode(pa.array([text]))
    assert ids.tobytes() == cached._encode(text)


def test_histogram_is_packed_whole_and_tight():
    draw = random.Random(5)
    histogram = Counter(min(512, int(draw.lognormvariate(4, 1)) + 1) for _ in range(20_000))
    patterns = pack_histogram(histogram, 512)
    held = Counter()
    for packs, lengths in patterns:
        assert packs > 0 and sum(n * each for n, each in lengths.items()) <= 512
        for length, each in lengths.items():
            held[length] += packs * each
    assert held == histogram
    sequences = sum(packs for packs, _ in patterns)
    assert sequences * 512 < 1.01 * sum(n * c for n, c in histogram.items())


def test_packed_pieces_rebuild_every_document(documents, tokenizer):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(50, "copy me"), (50, "copy me")]
    rows += [(100 + k, "some words " * (k % 40)) for k in range(300)]
    found = pack_documents(documents(rows), PATH, end_id=2, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces, position = sorted(set(by_doc[doc_id])), 0
        for start, length, crc, tokens in pieces:
            assert start == position and tokens == len(ids)
            assert crc == zlib.crc32(ids[start : start + length].tobytes())
            position += length
        assert position == len(ids)
    assert len(by_doc[50]) == 2
    for pieces in by_sequence.values():
        position = 0
        for offset, length in sorted(pieces):
            assert offset == position
            position += length
        assert position <= 256


def test_empty_table(documents):
    assert pack_documents(documents([(1, "a")]).limit(0), PATH, end_id=2).count() == 0
