"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on everything the stage before it kept.  ``run`` writes every
stage's result as Parquet under the shared folder and reads it back, so a lost
executor never makes an earlier stage run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm import exact_dedup, language, mixing, simhash
from retailkit.llm.queries import MIX, NEAR_COPIES, packed
from retailkit.llm.rows import free_name
from retailkit.session import scratch_path
from retailkit.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; set ``lang`` where it is missing.

    Without any labelled text no language can be learned, and ``lang`` stays missing.
    All other columns keep their values, whatever their names.
    """
    model = language.fit_languages(docs)
    names = tuple(free_name(docs, f"_{name}") for name in ("predicted", "score", "ambiguous"))
    found = language.identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), model, names=names)
    known = f"coalesce(lang, nullif({names[0]}, '{language.UNKNOWN}')) as lang"
    return found.selectExpr(*[known if c == "lang" else f"`{c}`" for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs, **NEAR_COPIES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their share of the words."""
    return mixing.mix_sources(docs, **MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packed(docs)


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
