"""Fingerprints of weighted word shingles by consistent weighted sampling.

A text is its five-word shingles, each weighted by its letters times how often
it occurs, so that long words count more than short ones and a passage said
twice more than one said once. For each of K samples a shingle draws two
gamma variates and a uniform one from its hash; with its weight they give it a
value, and the smallest value in the text is the sample. Two texts share a
sample with a probability equal to their generalised Jaccard similarity: the
lesser weights of all shingles over the greater ones. A value depends on nothing
but the shingle and its weight, so equal values stand for equal picks.

Everything runs in built-in Spark functions: shingles are exploded inside a
task, and each text leaves it as one row of minima.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonerate.llm.quality import spaced
from zonerate.llm.tables import store

SAMPLES = 32
SHINGLE_WORDS = 5
_TABLE_BITS = 11
_UNIFORM_BITS = 64 - 2 * _TABLE_BITS


def _gamma_quantiles() -> np.ndarray:
    """Gamma(2, 1) variates at the middles of 2^_TABLE_BITS equal shares."""
    n = 1 << _TABLE_BITS
    share = (np.arange(n) + 0.5) / n
    low, high = np.zeros(n), np.full(n, 60.0)
    for _ in range(60):  # bisection of the distribution function
        middle = (low + high) / 2
        below = 1 - np.exp(-middle) * (1 + middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


def _sample_value(term: Column, log_weight: Column, k: int, gammas: Column, log_gammas: Column) -> Column:
    """Logarithm of the shingle's value in sample ``k``."""
    draw = F.xxhash64(term, F.lit(k))
    mask = (1 << _TABLE_BITS) - 1
    r = F.get(gammas, draw.bitwiseAND(F.lit(mask)).cast("int"))
    log_c = F.get(log_gammas, F.shiftrightunsigned(draw, _TABLE_BITS).bitwiseAND(F.lit(mask)).cast("int"))
    beta = F.shiftrightunsigned(draw, 2 * _TABLE_BITS) * F.lit(2.0 ** -_UNIFORM_BITS)
    return log_c - r * (F.floor(log_weight / r + beta) - beta + 1)


def split_words(text: Column) -> Column:
    """Words of a text, ended by ASCII white space; none for null."""
    return F.array_remove(F.split(spaced(text), " "), "")


def shingles(texts: DataFrame, keys: list[str], words_col: str = "words", width: int = SHINGLE_WORDS) -> DataFrame:
    """Each occurrence of a shingle: ``keys``, ``term`` (its hash) and ``letters`` (its bytes and one).

    ``words_col`` holds arrays of words. Fewer words than a shingle has are one
    shingle; no words are an empty one, so wordless texts equal each other.
    """
    words, i = F.col(words_col), F.col("i")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    each = texts.select(*keys, words_col, F.explode(starts).alias("i"))
    parts = [F.get(words, i + k) for k in range(width)]
    letters = sum((F.coalesce(F.octet_length(w), F.lit(0)) for w in parts), F.lit(1))
    return each.select(*keys, F.xxhash64(*parts).alias("term"), letters.alias("letters"))


def sample(terms: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """Smallest values m0, m1, ... of the terms (``term``, ``weight``) with the same ``keys``.

    A term stands once for each of the keys, with its whole weight. Rows already
    partitioned by some of the keys are not shuffled.
    """
    gammas = _gamma_quantiles()
    # Tied to a column, the two tables stay columns; as plain constants they
    # would be written into each of the samples' expressions.
    tables = [F.when(F.col("weight") > 0, F.lit(t)).alias(name) for t, name in ((gammas, "gamma"), (np.log(gammas), "log_gamma"))]
    each = terms.select(*keys, "term", F.log(F.col("weight").cast("double")).alias("log_weight"), *tables)
    return each.groupBy(*keys).agg(*[F.min(_sample_value(
        F.col("term"), F.col("log_weight"), k, F.col("gamma"), F.col("log_gamma"))).alias(f"m{k}") for k in range(samples)])


def signature(samples: int = SAMPLES) -> Column:
    """The columns m0, m1, ... as an array of 32-bit numbers."""
    return F.array(*[F.hash(f"m{k}") for k in range(samples)])


def sign(texts: DataFrame, keys: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Column ``signature`` for each distinct ``keys``; null texts count as empty.

    Repeated rows change nothing; of different texts with the same keys the
    greatest is signed.
    """
    single = texts.groupBy(*keys).agg(F.max(text_col).alias("text"))
    found = shingles(single.select(*keys, split_words(F.col("text")).alias("words")), keys)
    weighted = found.groupBy(*keys, "term").agg((F.max("letters") * F.count(F.lit(1))).alias("weight"))
    return sample(weighted, keys, samples).select(*keys, signature(samples).alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: the estimated generalised Jaccard similarity."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal))
    return same / F.size(a)


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal digits, eight per sample."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def followers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The next row's keys, as columns ``next_<key>``, in order of the keys;
    the first row's after the last.

    ``rows`` has distinct, non-null keys. Rows are put in ranges of the order;
    only the ranges' first rows, one each, are ordered among themselves.
    """
    order = F.struct(*keys)
    ranged = store(rows.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()), "ranges")
    firsts = ranged.groupBy("range").agg(F.min(order).alias("first"))
    after = Window.orderBy("range")
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(after), F.first("first").over(after)).alias("beyond"))
    inside = F.lead(order).over(Window.partitionBy("range").orderBy(*keys))
    found = ranged.withColumn("inside", inside).join(F.broadcast(firsts), "range")
    nexts = F.coalesce("inside", "beyond")
    return found.select(*[c for c in rows.columns], *[nexts[k].alias(f"next_{k}") for k in keys])
