"""From raw documents to a tokenised, mixed training set.

STAGES names the steps in order. Each takes (spark, docs, root) and returns a
DataFrame that is written as Parquet and read again as the next one's ``docs``.
All but the last return the columns of the documents table. ``root`` is the
folder of stored tables, for steps that need one beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.llm import bpe, language, line_dedup, mixing, simhash
from zonerate.llm.tables import store
from zonerate.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are not prose of a labelled language; name the language of the rest.

    Without any labelled text there is nothing to judge by, and all stay as they are.
    """
    models = language.learn(docs.select("text", "lang"))
    if not models.languages:
        return docs
    found = docs.withColumn("lang", language.identify(F.col("text"), models)).where("lang.accepted")
    return found.withColumn("lang", F.col("lang.lang"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each line's first occurrence, and the documents that still have a line."""
    left = line_dedup.dedup_lines(docs).where("n_lines = 0 or n_removed < n_lines")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.near_duplicates(docs).where("representative").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of words."""
    mixed = mixing.mix(docs, mixing.word_count(F.col("text"))).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokens = bpe.round_trip(F.col("text"), bpe.default_vocabulary())
    encoded = docs.select("doc_id", "source", "lang", tokens.alias("tokens"))
    return encoded.select("doc_id", "source", "lang", F.size("tokens.ids").alias("n_tokens"), "tokens.ids", "tokens.intact")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), f"corpus-{name}")
    return docs
