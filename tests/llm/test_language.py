import pyarrow as pa
import pytest

from retailkit.llm.language import codewords, count_grams, fit_languages, identify_languages
from retailkit.llm.queries import document_languages

SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog and then it runs through the whole forest with them",
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft dann durch den ganzen wald",
    "fr": "le rapide renard brun saute par dessus le chien paresseux et court à travers toute la forêt",
}


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 12, 60])
def test_codewords_lie_apart(languages):
    code = codewords(languages)
    apart = min((code[a] != code[b]).sum() for a in range(languages) for b in range(a))
    assert apart >= max(1, code.shape[1] // 4)
    assert all(0 < bit.sum() < languages for bit in code.T)


def test_whole_texts_and_odd_rows(documents):
    rows = [(k, text, lang) for k, (lang, text) in enumerate(SAMPLES.items())]
    model = fit_languages(documents([*rows, (9, None, "xx"), (10, "no language given", None)]))
    assert model.languages == ["de", "en", "fr"]
    docs = documents([
        (1, "through the forest"), (2, "durch den wald"), (3, "À TRAVERS LA FORÊT"), (4, None), (5, ""),
        (6, "12 34 !?"), (7, "1 " * 200_000 + SAMPLES["de"]), (2, "durch den wald"), (None, "the dog"),
    ])
    found = identify_languages(docs, model)
    assert set(found.columns) == {*docs.columns, "score", "ambiguous"}
    rows = found.collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in rows) == [
        (0, "en"), (1, "en"), (2, "de"), (2, "de"), (3, "fr"), (4, "und"), (5, "und"), (6, "und"), (7, "de"),
    ]
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.score == 0 for r in rows if r.lang_pred == "und")


def test_mixed_text_is_less_sure(documents):
    rows = [(k, text, lang) for k, (lang, text) in enumerate(SAMPLES.items())]
    model = fit_languages(documents(rows))
    texts = pa.array([SAMPLES["en"] + " " + SAMPLES["de"], SAMPLES["en"]])
    _, scores, _ = model.predict(texts)
    assert scores[0] < scores[1]


def test_nothing_learned(documents):
    model = fit_languages(documents([(1, "text", None)]))
    assert [r.lang_pred for r in identify_languages(documents([(1, "text")]), model).collect()] == ["und"]
    one = fit_languages(documents([(1, "text", "en")]))
    assert [r.lang_pred for r in identify_languages(documents([(1, "text")]), one).collect()] == ["en"]
    assert identify_languages(documents([(1, "a")]).limit(0), one).count() == 0


def test_held_out_accuracy(spark, sf01):
    found = document_languages(spark, sf01).where("held_out")
    truth = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right, total = found.join(truth, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 100 and right / total > 0.97


def test_a_text_is_judged_by_itself(documents):
    rows = [(k, text, lang) for k, (lang, text) in enumerate(SAMPLES.items())]
    model = fit_languages(documents(rows))
    texts = ["le chat", "le", "de", "in", "", "d", "wald und", None, "x" * 5, "für", "the"]
    alone = [[part[0] for part in model.predict(pa.array([t], pa.string()))] for t in texts]
    for before in (["der wald"], ["à la forêt"], ["the dog"] * 3, ["a" * (1 << 21)], ["a" * ((1 << 21) - 12)]):
        names, scores, unsure = model.predict(pa.array(before + texts, pa.string()))
        n = len(before)
        assert [[*found] for found in zip(names[n:], scores[n:], unsure[n:])] == alone
    docs = documents([(k, t) for k, t in enumerate(texts)])
    for parts in (1, 5):
        found = identify_languages(docs.repartition(parts), model, names=("language", "chance", "unsure"))
        got = {r.doc_id: [r.language, r.chance, r.unsure] for r in found.collect()}
        assert [got[k] for k in range(len(texts))] == alone


def test_long_texts_are_counted_across_blocks():
    text = "ab cd " * 400_000  # more than one block
    counts = count_grams(pa.array([text]))
    assert counts.sum() == 2 * (len(text) + 1)
    # Six n-grams of either length repeat; the first text's start and end add a few others.
    assert (counts >= 399_998).sum() == 12
