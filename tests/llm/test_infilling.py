import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from retailkit.llm.infilling import Markers, UnitIndex, cut_texts, rearrange, restore
from retailkit.llm.queries import infilling_texts

ODD = [
    "", "a", "é", "€uro", "😀😀", "plain words of a text", "naïve café – 10 €", "\x00\n\r", "<P>", "a<S>b", "x<", "<M",
    "word " * 50_000, "ß" * 4097, None,
]


def by_characters(doc_id, text, share=90, suffix_first=20, marks=("<P>", "<S>", "<M>")):
    """What the operator does, on a Python string."""
    text, n = text or "", len(text or "")
    key = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(key[8 * k : 8 * k + 8], 16) for k in range(4))
    low, high = sorted((a % (n + 1), b % (n + 1)))
    if not n or any(mark in text for mark in marks) or chance % 100 >= share:
        return (doc_id, n, "plain", None, None, text)
    prefix, middle, suffix = marks[0] + text[:low], marks[2] + text[low:high], marks[1] + text[high:]
    first_last = order % 100 < suffix_first
    return (
        doc_id, n, "spm" if first_last else "psm", low, high - low,
        suffix + prefix + middle if first_last else prefix + suffix + middle,
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(max_size=30) | st.none(), max_size=12), st.integers(0, 2**32 - 1), st.integers(0, 3))
def test_cuts_fall_between_code_points(texts, number, skip):
    held = pa.array(texts, pa.string())[skip:]
    first = np.arange(number, number + len(held))
    cuts = cut_texts(held, first, first * 7 + 3).to_pylist()
    for text, a, cut in zip(held.to_pylist(), first.tolist(), cuts):
        text = text or ""
        low, high = sorted((a % (len(text) + 1), (a * 7 + 3) % (len(text) + 1)))
        assert cut == {
            "units": len(text), "prefix": low, "middle": high - low,
            "prefix_bytes": len(text[:low].encode()), "middle_bytes": len(text[low:high].encode()),
        }


def test_every_code_point_is_found_in_its_word():
    text = "aé€😀" * 9
    data = np.frombuffer(text.encode(), np.uint8)
    index = UnitIndex(data)
    ends = np.cumsum([len(c.encode()) for c in text])
    assert index.offset_after(np.arange(len(text) + 1)).tolist() == [0, *ends]
    assert index.count_before(np.arange(len(data) + 1)).tolist() == [
        int((ends <= offset).sum()) for offset in range(len(data) + 1)
    ]


def test_output_equals_the_one_made_by_characters(spark, documents):
    rows = [(k, ODD[k % len(ODD)]) for k in range(150)] + [(7, "twice"), (7, "twice")]
    made = rearrange(documents(rows))
    restored = made.withColumn("text", restore(made.output, made.form)).collect()
    texts = sorted((k, text or "") for k, text in rows)
    assert sorted((r.id, r.text) for r in restored) == texts
    assert Counter(tuple(r)[:6] for r in restored) == Counter(by_characters(*row) for row in rows)
    assert {r.form for r in restored} == {"plain", "psm", "spm"}


def test_other_markers_empty_tables_and_null_ids(spark, documents):
    marks = Markers("[pre|", "[suf|", "[mid|")
    made = rearrange(documents([(None, "a text that is cut"), (2, "[pre| stays")]), share=100, markers=marks)
    rows = made.withColumn("text", restore(made.output, made.form, marks)).collect()
    assert {(r.id, r.text, r.form == "plain") for r in rows} == {
        (None, "a text that is cut", False), (2, "[pre| stays", True)
    }
    assert rearrange(documents([(1, "a")]).limit(0)).count() == 0


def test_query_restores_every_document(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = infilling_texts(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = by_characters(r.doc_id, texts[r.doc_id])
        assert (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars) == expected[:5]
        assert r.output_sha256 == hashlib.sha256(expected[5].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
