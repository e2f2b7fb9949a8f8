"""The corpus operators applied to whole stored tables, one function per job.

Each takes (spark, root), reads ``<root>/documents.parquet`` (or ``pages``)
and returns one row per document (or page) with a compact result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.llm import bpe, collocations, decontamination, fingerprints, language, licenses, line_dedup, mixing, quality
from zonerate.llm import secret_scan, simhash, urls
from zonerate.llm.tables import store
from zonerate.sources.tables import read_table


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    docs = read_table(spark, root, "documents")
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of each document and the smallest id in its group of near copies."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    groups = simhash.near_duplicates(docs, keep_text=False)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = language.learn(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def encode_bpe(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the text they decode to."""
    docs = read_table(spark, root, "documents")
    sums = bpe.digest(F.col("text"), vocabulary_path or bpe.default_vocabulary())
    return docs.select("doc_id", sums.alias("sums")).select("doc_id", "sums.*")


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text of each document without the lines that an earlier line repeats."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names, by phrase and by template."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return docs.select("doc_id", licenses.scan(docs).alias("found")).select("doc_id", "found.*")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    docs = read_table(spark, root, "documents").select("doc_id", secret_scan.scan(F.col("text")).alias("found"))

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in secret_scan.KINDS]
    base = F.filter("found", lambda s: s["kind"] != "novel")
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = quality.judge(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.drop("text")


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The edit replaces the last third of a text by the start of the next one, by
    descending document id; the last document is followed by the first. Rows
    equal in id and text count as one document and get the same result.
    """
    missing = F.col("doc_id").isNull()
    # Ascending order of (missing, down, key) is descending order of the id.
    keys = ["missing", "down", "key"]
    docs = read_table(spark, root, "documents").select(
        missing.alias("missing"), F.coalesce(F.bitwise_not("doc_id"), F.lit(0)).alias("down"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    sizes = docs.select(*keys, F.length("text").alias("n_chars")).groupBy(*keys).agg(
        F.first("n_chars").alias("n_chars"), F.count(F.lit(1)).alias("copies"))
    pairs = store(fingerprints.followers(sizes, keys), "next-documents")

    texts = docs.groupBy(*keys).agg(F.first("text").alias("text"))
    wanted = pairs.select(*[F.col(f"next_{k}").alias(k) for k in keys], *[F.col(k).alias(f"for_{k}") for k in keys],
                          F.floor(F.col("n_chars") / 3).cast("int").alias("n"))
    starts = texts.join(wanted, keys).select(*[F.col(f"for_{k}").alias(k) for k in keys],
                                             F.substring("text", F.lit(1), F.col("n")).alias("start"), "n")
    head = F.substring("text", F.lit(1), F.length("text") - F.col("n"))
    both = texts.join(starts, keys).select(*keys, "text", head.alias("head"), F.concat(head, "start").alias("edited"))
    # Shingles within the words that both versions share are made once. The
    # last word before the edit may go on differently, so it is not among them.
    split = both.select(*keys, *[fingerprints.split_words(F.col(c)).alias(c) for c in ("text", "edited")],
                        F.greatest(F.size(fingerprints.split_words(F.col("head"))) - 1, F.lit(0)).alias("same"))
    first = F.greatest(F.col("same") - (fingerprints.SHINGLE_WORDS - 1), F.lit(0))
    parts = split.select(*keys, F.explode(F.array(
        F.struct(F.lit(0).alias("part"), F.slice("text", F.lit(1), F.when(first > 0, F.col("same")).otherwise(0)).alias("words")),
        F.struct(F.lit(1).alias("part"), F.slice("text", first + 1, F.size("text") + 1).alias("words")),
        F.struct(F.lit(2).alias("part"), F.slice("edited", first + 1, F.size("edited") + 1).alias("words")))).alias("p"))
    parts = parts.select(*keys, "p.*").where("part > 0 or size(words) > 0")
    counted = fingerprints.shingles(parts, [*keys, "part"]).groupBy(*keys, "term").agg(
        F.max("letters").alias("letters"), F.count_if(F.col("part") != 2).alias("own"), F.count_if(F.col("part") != 1).alias("changed"))
    # A shingle that both versions have equally often (part 0) is sampled once for both.
    both_, own, changed = [F.struct(F.lit(part).alias("part"), F.col(n).alias("n")) for part, n in enumerate(("own", "own", "changed"))]
    versions = F.when(F.col("own") == F.col("changed"), F.array(both_)).otherwise(F.array(own, changed))
    weighted = counted.select(*keys, "term", "letters", F.explode(versions).alias("v")).where("v.n > 0")
    sampled = fingerprints.sample(weighted.select(*keys, "v.part", "term", (F.col("letters") * F.col("v.n")).alias("weight")),
                                  [*keys, "part"])
    minima = [c for c in sampled.columns if c not in (*keys, "part")]

    def of_parts(*chosen: int) -> Column:
        return F.array(*[F.hash(F.min(F.when(F.col("part").isin(*chosen), F.col(m)))) for m in minima])
    sums = both.select(*keys, F.sha2("edited", 256).alias("edited_sha256"))
    signed = store(sampled.groupBy(*keys).agg(of_parts(0, 1).alias("own"), of_parts(0, 2).alias("changed")).join(sums, keys),
                   "signatures")
    following = signed.select(*[F.col(k).alias(f"next_{k}") for k in keys], F.col("own").alias("following"))
    found = pairs.join(signed, keys).join(following, [f"next_{k}" for k in keys])
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.when(~F.col("missing"), F.bitwise_not("down")).alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on each page's URL, by rule or by its characters."""
    return urls.judge(read_table(spark, root, "pages").select("page_id", "url")).drop("url")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and a digest of the items."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    return collocations.collocations(read_table(spark, root, "documents"))
