"""Removing lines that repeat an earlier line of the corpus, but for one word.

The first line, by document id and place, stays. Lines equal but for white
space at their ends are found by hash. Lines that differ by one word changed,
added or left out share a deletion variant: the line less one word, or the
whole line. Variants are joined by hash, and each match is verified.

Only lines that can have such a neighbour emit variants. One edit leaves a
line's first or last half whole, so these are the lines that share a half with
another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonerate.llm.quality import spaced
from zonerate.llm.tables import bound_batches, store, text_udf, unused

# Shorter lines must be equal to count as repeated.
MIN_EDIT_WORDS = 8
# Candidate lines are broadcast up to this many (8 bytes each), joined by shuffle beyond.
MAX_BROADCAST_LINES = 1_000_000
_LINES_AT_ONCE = 1000
_TRIMMED = " \t\r\x0b\x0c"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def variant_hashes(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line less each word and of the whole line, with the place
    of the missing word (-1 for none)."""
    words = [xxhash.xxh3_64_intdigest(w) for w in line.encode("utf-8", "surrogatepass").split()]
    n = len(words)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
    parts = np.array(words, np.uint64) * power[:n]
    before = np.concatenate([[np.uint64(0)], np.cumsum(parts)])
    back = np.uint64(pow(int(_BASE), -1, 2**64))
    less = before[:-1] + (before[-1] - before[1:]) * back
    lengths = np.append(np.full(n, n - 1), n).astype(np.uint64)
    return (np.append(less, before[-1]) ^ lengths * _BASE).view(np.int64), np.append(np.arange(n), -1)


def within_one_edit(a: str, b: str) -> bool:
    """Whether the lines' words differ by at most one changed, added or missing word."""
    left, right = sorted((a.encode("utf-8", "surrogatepass").split(), b.encode("utf-8", "surrogatepass").split()), key=len)
    if len(right) - len(left) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(left, right)) if x != y), len(left))
    return left[same + (len(left) == len(right)):] == right[same + 1:]


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _LINES_AT_ONCE):
            part = batch.iloc[start:start + _LINES_AT_ONCE]
            made = [variant_hashes(line) for line in part["line"]]
            yield pd.DataFrame({"hash": np.repeat(part["hash"].to_numpy(), [len(places) for _, places in made]),
                                "variant": np.concatenate([hashes for hashes, _ in made]),
                                "place": np.concatenate([places for _, places in made])})


def _halves(words: Column, min_words: int) -> Column:
    """Hashes of a line's first and last half. Lines of odd length also give
    the next longer halves, which a line of one word more has."""
    n = F.size(words)
    short, long = F.floor(n / 2).cast("int"), F.floor((n + 1) / 2).cast("int")
    halves = [F.xxhash64(F.lit(side), k, F.slice(words, start, k)) for k in (short, long)
              for side, start in (("first", F.lit(1)), ("last", n - k + 1))]
    return F.when(n >= min_words, F.array_distinct(F.array(*halves)))


def _lines(rows: DataFrame) -> DataFrame:
    """Lines with a word, less white space at the ends: the document's key, place, text and hash."""
    lines = rows.select("id", "key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.select("id", "key", "place", F.trim("line", F.lit(_TRIMMED)).alias("line")).where("line <> ''")
    return lines.withColumn("hash", F.xxhash64("line"))


def _edited(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of lines of which an earlier line is one edit away."""
    bound_batches()
    halves = firsts.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    candidates = store(halves.join(shared, "half", "left_semi").select("hash").distinct(), "line-candidates")
    few = candidates.count() <= MAX_BROADCAST_LINES
    found = _lines(rows).join(F.broadcast(candidates) if few else candidates, "hash", "left_semi")
    # Of a repeated line only the first is needed.
    places = firsts.select("hash", "first").join(candidates, "hash", "left_semi")
    found = found.join(F.broadcast(places) if few else places, "hash")
    texts = store(found.where(F.col("first") == F.struct(F.col("id").isNull().alias("none"), "id", "key", "place"))
                  .dropDuplicates(["hash"]).select("hash", "line", "first"), "line-texts")
    variants = texts.select("hash", "line").mapInPandas(_variants, "hash long, variant long, place int")
    variants = store(variants, "line-variants")
    # Most variants are one line's only; what is left is small.
    shared = variants.groupBy("variant").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    variants = store(variants.join(shared, "variant", "left_semi").join(texts.select("hash", "first"), "hash"), "shared-variants")

    # Lines that lack a word at the same place differ by that word; a line
    # equal to another's variant differs by the word left out.
    line = F.struct("first", "hash")
    places = variants.groupBy("variant", "place").agg(F.min(line).alias("low"), F.count(F.lit(1)).alias("n"))
    kinds = places.groupBy("variant").agg(
        F.min(F.when(F.col("place") < 0, F.col("low"))).alias("whole"),
        F.min(F.when(F.col("place") >= 0, F.col("low"))).alias("less"), F.sum("n").alias("all")).where("all > 1")
    alike = places.where("n > 1 and place >= 0").select("variant", "place", "low")
    same = variants.join(alike, ["variant", "place"]).select("hash", "first", "low")
    other = variants.join(kinds, "variant").select("hash", "first", F.when(F.col("place") < 0, F.col("less")).otherwise(F.col("whole")).alias("low"))
    pairs = same.unionByName(other).where(F.col("low.first") < F.col("first")).select("hash", F.col("low.hash").alias("other")).distinct()

    @text_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(x, y) for x, y in zip(a, b)], dtype=bool)

    earlier = texts.select(F.col("hash").alias("other"), F.col("line").alias("earlier"))
    return (pairs.join(texts.select("hash", "line"), "hash").join(earlier, "other")
            .where(verified("line", "earlier")).select("hash").distinct())


def dedup_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                min_edit_words: int = MIN_EDIT_WORDS) -> DataFrame:
    """Drop each line that an earlier line of any document repeats.

    Earlier means a smaller document id, or a smaller place in one document;
    documents without an id come last. A line counts as repeated if an earlier
    one equals it or, from ``min_edit_words`` words on, differs by one word,
    whether or not that line itself stays. Returns all rows and columns of
    ``docs`` with the text that is left, and ``n_lines`` (lines with a word)
    and ``n_removed``; input columns with these names are replaced. Where a
    line goes, blank lines go too; other texts stay as they are. A text that
    loses all its lines becomes empty. Null texts stay null. Rows repeated in
    id and text count as one document. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    key = unused(docs, "text_key")
    docs = docs.select(*kept).withColumn(key, F.xxhash64(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(key).alias("key"), F.col(text_col).alias("text"))
    place = F.struct(F.col("id").isNull().alias("none"), "id", "key", "place")
    lines = _lines(rows).select("hash", place.alias("first"), F.array_remove(F.split(spaced(F.col("line")), " "), "").alias("words"))
    firsts = store(lines.select("hash", "first", _halves(F.col("words"), min_edit_words).alias("halves"))
                   .groupBy("hash").agg(F.min("first").alias("first"), F.first("halves").alias("halves")), "lines")
    left = firsts.select("hash", "first").join(_edited(rows, firsts), "hash", "left_anti")
    left = left.groupBy(F.col("first.id").alias("id_"), F.col("first.key").alias("key_")).agg(
        F.sort_array(F.collect_list("first.place")).alias("left_"))
    joined = docs.join(left, F.col(key).eqNullSafe(F.col("key_")) & F.col(id_col).eqNullSafe(F.col("id_")), "left")
    text = F.col(text_col)
    n_lines = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D][^\n]*")), F.lit(0))
    n_left = F.coalesce(F.size("left_"), F.lit(0))
    # The one-element array holds the split lines, so that they are made once.
    rebuilt = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(
        F.transform("left_", lambda i: lines[i]), "\n"))[0]
    shorter = F.when(n_left == n_lines, text).when(n_left == 0, F.lit("")).otherwise(rebuilt)
    return joined.select(*[shorter.alias(c) if c == text_col else F.col(c) for c in kept],
                         n_lines.cast("long").alias("n_lines"), (n_lines - n_left).cast("long").alias("n_removed"))
