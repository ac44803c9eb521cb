import corpus_pipeline
from retailkit.sources.tables import read_table


def test_stages_drop_what_they_should(spark, documents, scratch):
    long = " ".join(f"word{n}" for n in range(600))
    rows = [
        (1, "the first text of all, it is short", "en", "a"), (2, "the first text of all, it is short", "en", "b"),
        (3, "ein anderer text, er ist auch kurz", "de", "a"), (4, None, "en", "a"), (5, "12345 !!", None, "b"),
        (6, long, "en", None), (7, long + " end", "en", "b"), (8, "un texte court et seul", None, "c"),
    ]
    docs, left = documents(rows), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, scratch).checkpoint()
        assert kept.columns == docs.columns
        docs = kept
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == {1, 2, 3, 6, 7, 8}
    assert left[1] == {2, 3, 6, 7, 8}
    assert left[2] == {2, 3, 6, 8}
    empty = documents(rows).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_texts_stay_when_no_language_is_labelled(spark, documents, scratch):
    docs = documents([(1, "a text"), (2, "ein Text"), (3, None), (4, "123 !!"), (5, "да")])
    kept = corpus_pipeline.identify_language(spark, docs, scratch)
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(1, None), (2, None), (5, None)}


def test_columns_keep_their_values(spark, scratch):
    """Also those that an operator would like to use itself."""
    schema = ("doc_id long, text string, lang string, source string, score double, lang_pred string, "
              "ambiguous string, kept string, fingerprint string, copies string, size string")
    row = (1, "a text of some words", "en", "a", 0.123, "mine", "no", "k", "f", "c", "s")
    docs = spark.createDataFrame([row], schema)
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert {tuple(r) for r in docs.collect()} == {row}, name


def test_whole_run_gives_pieces_of_known_documents(spark, sf01):
    pieces = corpus_pipeline.run(spark, sf01)
    docs = read_table(spark, sf01, "documents")
    assert pieces.count() > 0
    assert pieces.join(docs, "doc_id", "left_anti").count() == 0
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
