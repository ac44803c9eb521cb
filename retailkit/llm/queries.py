"""Corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm import (
    exact_dedup,
    infilling,
    language,
    licenses,
    mixing,
    packing,
    pseudonyms,
    secrets,
    simhash,
    url_filter,
    vector_search,
    warc,
    whitening,
)
from retailkit.session import checkpoint_root, scratch_path
from retailkit.sources.tables import read_table

# Words per source: sources in code point order weigh 5, 2, 1, 5, ... and fill
# one and a half times the corpus; no source is used more than twice over.
MIX = {"weights": [5, 2, 1], "share": 1.5, "max_repeats": 2.0}

# Near-duplicates: three-word shingles, fingerprints at most three bits apart.
NEAR_COPIES = {"shingle_words": 3, "max_distance": 3}

# (verdict, host with its subdomains, beginning of the path)
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def word_tokenizer(folder: str | None = None) -> dict:
    """The tokenizer of the packed sequences and the id that closes a document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return {"tokenizer_path": os.path.join(folder, "word_bpe_49k.json"), "end_id": 2}


def held_out(id_column: Column) -> Column:
    """A fixed fifth of the documents, kept from training to measure accuracy."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document enter the mix of sources."""
    plan = mixing.plan_mix(read_table(spark, tables, "documents"), **MIX)
    return plan.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def private_data_pseudonyms(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The environment variable PSEUDONYM_KEY holds the key that links values
    across runs; without it each run draws a random key of its own.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise_documents(docs, os.environ.get("PSEUDONYM_KEY") or os.urandom(32).hex())


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses whose notice stands in a document."""
    found = licenses.find_licenses(read_table(spark, tables, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays for its text, the largest id of equal texts."""
    groups = exact_dedup.copy_groups(read_table(spark, tables, "documents"), keep="largest")
    return groups.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five most similar other vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", vector_search.quantised("embedding").alias("embedding")
    )
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def possible_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every string in the documents that may be a credential, and whether it is one."""
    forest = secrets.fit_forest(secrets.known_findings(spark))
    found = secrets.scan_secrets(read_table(spark, tables, "documents"), forest)
    return found.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token sequences of at most 4096 ids, one row per piece."""
    return packed(read_table(spark, tables, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in their sequences, named by document."""
    return packing.pack_documents(docs, **word_tokenizer(), capacity=4096).withColumnRenamed(
        "id", "doc_id"
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_copies(read_table(spark, tables, "documents"), **NEAR_COPIES)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.RuleTrie(URL_RULES), default="allow")
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to web archives, and what their captures hold when read back."""
    archive = scratch_path(spark, "captures")
    warc.write_pages(read_table(spark, tables, "pages"), archive)
    records = warc.read_records(spark, archive).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "payload_bytes",
        # Of a response the payload that was read counts, a revisit names its response's.
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")).alias("note"),
    )
    captures = warc.assemble_captures(records.checkpoint())

    def noted(field: str) -> Column:
        value = F.regexp_extract(F.col("metadata")[0].note, rf"(?m)^{field}: (-?\d+)", 1)
        return F.when(value != "", value).cast("long")

    return captures.select(
        noted("id").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        noted("refers-to-id").alias("refers_to"),
        "capture_id",
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first eight whitened components of every embedding, in steps of 1/1024."""
    steps = vector_search.quantised("embedding", 1024)
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", F.transform(steps, lambda x: F.try_add(x, F.lit(100_000))).alias("embedding")
    )
    return whitening.whiten(vectors, components=8).withColumnRenamed("id", "vec_id")


def infilling_texts(spark: SparkSession, tables: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, by digest, and restored again."""
    texts = infilling.rearrange(read_table(spark, tables, "documents"))
    return texts.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
