"""Counting phrases of a corpus and finding those that belong together.

Texts are first cut into chunks wherever three words in a row have a hash that
ends a chunk, so equal passages give equal chunks wherever they stand. A chunk
ends with the three words that the next one starts with: every phrase of up to
four words lies in one chunk, and counts in the first that holds it. Phrases are
then counted once per different chunk, weighted by how often the chunk occurs.

Phrases of each length are counted in turn. One that occurs often has only parts
that occur often, so others are passed over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonerate.llm.tables import bound_batches, chunks, store
from zonerate.llm.words import byte_class, find_words, key_filter, may_hold, run_keys, signed

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
# Scores are shares of two occurrences in so many.
SCALE = 2_000_000
# A phrase goes if a longer one around it occurs at least so many times in 100.
COVERED_PERCENT = 80
_OVERLAP = LONGEST - 1
# One in so many runs of three words ends a chunk.
_CHUNK_WORDS = 16
_BREAKS = byte_class(b".,;:!?\n\x0b\x0c\r")
_PIECE_WORDS = ~byte_class(b" \t.,;:!?\n\x0b\x0c\r")
_CHUNK_BYTES = ~byte_class(b" \n")


def _cut(texts: list[str]) -> Counter:
    """Counted chunks of the texts, each with whether it ends its piece."""
    found = find_words(texts, _PIECE_WORDS)
    n = len(found.start)
    if not n:
        return Counter()
    piece = np.cumsum(_BREAKS[found.data])[found.start]
    begins = np.append(True, piece[1:] != piece[:-1])
    cuts = begins.copy()
    if n >= _OVERLAP:
        ends = run_keys(found.keys, _OVERLAP) % np.uint64(_CHUNK_WORDS) == 0
        cuts[:len(ends)] |= ends & (piece[:len(ends)] == piece[_OVERLAP - 1:])
    first = np.flatnonzero(cuts)
    following = np.append(first[1:], n)
    final = np.append(begins, True)[following]
    low, high = found.start[first], found.end[following - 1 + np.where(final, 0, _OVERLAP)]
    data = found.data.tobytes()
    parts = [data[a:b] for a, b in zip(low.tolist(), high.tolist())]
    return Counter(zip([b" ".join(p.split()) if b"  " in p or b"\t" in p else p for p in parts], final.tolist()))


def chunk_dictionary(texts: DataFrame) -> DataFrame:
    """Different chunks per language of ``texts`` (lang, text) and how often they occur."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang")["text"]:
                for run in chunks(rows.tolist()):
                    counted = _cut(run)
                    if counted:
                        yield pd.DataFrame({
                            "lang": lang, "chunk": [c.decode("utf-8", "replace") for c, _ in counted],
                            "final": [f for _, f in counted], "n": list(counted.values())})

    rows = texts.mapInPandas(parse, "lang string, chunk string, final boolean, n long")
    return rows.groupBy("lang", "chunk", "final").agg(F.sum("n").alias("n"))


def _phrases(dictionary: DataFrame, length: int, parts: np.ndarray | None) -> DataFrame:
    """Counts of the phrases of ``length`` words whose two parts of one word less
    may be in the bit table ``parts`` (all, if none)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass")))
                final, times = rows["final"].to_numpy(bool), rows["n"].to_numpy(np.int64)
                done = 0
                for run in chunks(rows["chunk"].tolist()):
                    found = find_words(run, _CHUNK_BYTES)
                    owner = found.text_numbers()
                    last = np.cumsum(np.bincount(owner, minlength=len(run))) - 1
                    own = last - np.where(final[done:done + len(run)], 0, _OVERLAP)
                    weight = times[done:done + len(run)]
                    done += len(run)
                    place = np.arange(max(0, len(owner) - length + 1))
                    chunk = owner[:len(place)]
                    wanted = (place + length - 1 <= last[chunk]) & (place <= own[chunk])
                    if parts is not None:
                        known = may_hold(parts, run_keys(found.keys, length - 1) ^ seed)
                        wanted &= known[:-1] & known[1:]
                    place = place[wanted]
                    if not len(place):
                        continue
                    keys, at, which = np.unique(run_keys(found.keys, length)[place], return_index=True, return_inverse=True)
                    n = np.zeros(len(keys), np.int64)
                    np.add.at(n, which, weight[chunk[wanted]])
                    data, first = found.data.tobytes(), place[at]
                    texts = [data[a:b].decode("utf-8", "replace") for a, b in
                             zip(found.start[first].tolist(), found.end[first + length - 1].tolist())]
                    yield pd.DataFrame({"lang": lang, "phrase": texts, "key": signed(keys ^ seed), "n": n})

    rows = dictionary.mapInPandas(count, "lang string, phrase string, key long, n long")
    return rows.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words (lang, phrase, length, n) that occur at least
    ``min_count`` times, and the number of words of each language (lang, n)."""
    dictionary = store(chunk_dictionary(texts), "chunks")
    words = store(_phrases(dictionary, 1, None), "words")
    frequent = [words.where(F.col("n") >= min_count)]
    for length in range(2, LONGEST + 1):
        parts = key_filter(frequent[-1])
        frequent.append(store(_phrases(dictionary, length, parts).where(F.col("n") >= min_count), "phrases"))
    found = [f.select("lang", "phrase", F.lit(i + 1).alias("length"), "n") for i, f in enumerate(frequent)]
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language by how seldom their
    parts occur apart.

    A phrase's occurrences (``a``) are compared with those of its first words
    (``l``) and its last words (``r``), cut where the ``score`` 2a / (l + r), in
    millionths, is lowest. Phrases that mostly occur inside a longer one are left
    out. ``n`` is the number of words in the language. Rows without a language
    are of language ``und``; null, empty and wordless texts add nothing, repeated
    rows count each time, other columns are not read, and an empty table gives an
    empty result. Equal scores are ordered by ``a``, then by phrase.
    """
    bound_batches()
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    phrases, sizes = count_phrases(texts.where("text is not null"), min_count)
    words = F.split("phrase", " ")
    longer = phrases.where("length > 2")
    inner = longer.select("lang", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("length") - 1), " "),
        F.array_join(F.slice(words, F.lit(2), F.col("length") - 1), " "))).alias("phrase"), F.col("n").alias("around"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    candidates = phrases.where("length > 1").join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * COVERED_PERCENT))

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"),
                             words.alias("w"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"))
    part = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cuts = cuts.join(part.withColumnsRenamed({"part": "first", "n": "l"}), ["lang", "first"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "rest", "n": "r"}), ["lang", "rest"])
    score = F.expr(f"cast(a as decimal(20,0)) * {SCALE} div (cast(l as decimal(20,0)) + r)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
