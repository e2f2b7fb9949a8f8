"""SimHash near-duplicate detection with a covering code of anchors.

A document's 64-bit SimHash has a bit set where more than half of its word
shingles' hashes have it set, so near copies differ in few bits. To find the
close pairs without comparing all, fingerprints meet at anchors: the words of
the perfect Hamming code of length 63, of which every 63-bit value has one
within one bit (the covering radius). Two fingerprints at most two bits apart
have a value between them that is within one bit of both, and the anchor next
to that value is within two bits of both. Sending every distinct fingerprint
to its 32 (or, for code words, one) anchors within two bits therefore brings
each linked pair together. An anchor can hold no more fingerprints than lie
within two bits of it: 4,034, however large the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonerate.llm.tables import store, text_udf, unused
from zonerate.operators.components import connect

MAX_BITS = 2
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def _anchor_masks() -> np.ndarray:
    """Row s: the bit flips of at most two bits that lead from a value with
    syndrome s to a code word; rows with fewer repeat their first."""
    masks = np.zeros((64, 32), np.uint64)
    for s in range(1, 64):
        flips = [1 << (s - 1)] + [1 << (p - 1) | 1 << ((p ^ s) - 1) for p in range(1, 64) if p < p ^ s and p != s]
        masks[s] = flips
    return masks


_MASKS = _anchor_masks()


def text_simhash(text: str | None, words: int = 3) -> int:
    """The SimHash of one text, as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space. A text shorter
    than a shingle is one shingle; one without words (or null) gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    runs = [tokens[i:] for i in range(words)] if len(tokens) >= words else [[t] for t in tokens]
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*runs))
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        block = hashes[i:i + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text, words: int = 3):
    """Column of SimHashes, as signed 64-bit numbers."""
    @text_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_simhash(t, words) for t in texts], np.uint64).view(np.int64))
    return of_texts(text)


def _anchors(prints: pd.Series) -> pd.Series:
    value = prints.to_numpy(np.int64).view(np.uint64) & np.uint64((1 << 63) - 1)
    syndrome = np.zeros(len(value), np.int64)
    for p in range(1, 64):
        syndrome ^= np.where(value >> np.uint64(p - 1) & np.uint64(1), p, 0)
    found = (value[:, None] ^ _MASKS[syndrome]).view(np.int64)
    return pd.Series([row if s else row[:1] for s, row in zip(syndrome, found)])


def local_links(prints: np.ndarray, max_bits: int) -> list[dict]:
    """Links that join the fingerprints met at one anchor as all pairs within
    ``max_bits`` would: each newly reached fingerprint with its neighbour."""
    values = np.sort(prints.astype(np.int64)).view(np.uint64)
    waiting = np.ones(len(values), bool)
    links = []
    for start in range(len(values)):
        if not waiting[start]:
            continue
        waiting[start] = False
        front = [start]
        while front:
            at = front.pop()
            near = np.flatnonzero(waiting & (np.bitwise_count(values ^ values[at]) <= max_bits))
            waiting[near] = False
            front.extend(near.tolist())
            links += [{"a": int(values[at].view(np.int64)), "b": int(v)} for v in values[near].view(np.int64)]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct values of column ``fp`` as all
    pairs at most ``max_bits`` (up to 2) apart would."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"anchors cover distances up to {MAX_BITS} bits")

    anchors = F.pandas_udf(_anchors, "array<long>")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([local_links(np.asarray(g), max_bits) for g in groups])

    met = (prints.select("fp", F.explode(anchors("fp")).alias("anchor"))
           .groupBy("anchor").agg(F.collect_list("fp").alias("met")).where(F.size("met") > 1))
    return met.select(F.explode(links("met")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = 3,
                    max_bits: int = MAX_BITS, keep_text: bool = True) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by a chain.

    Returns the columns of ``docs`` (without the text if ``keep_text`` is
    false) and ``fingerprint`` (signed long), ``component_id`` (the smallest
    id in the group; null if the group has none) and ``representative`` (true
    for one row of each group: that with the smallest id). Input columns with
    these names are replaced. Null and wordless texts have fingerprint 0 and
    group like any other; repeated rows each count, and one represents them.
    An empty table gives an empty result.
    """
    out = ("fingerprint", "component_id", "representative")
    kept = [c for c in docs.columns if c not in out and (keep_text or c != text_col)]
    row, doc = unused(docs, "row_key"), unused(docs, "row_id")
    rows = store(docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{id_col}`").alias(doc),
                             simhash(F.col(f"`{text_col}`"), words).alias("fingerprint"),
                             F.monotonically_increasing_id().alias(row)), "simhash")
    prints = rows.groupBy(F.col("fingerprint").alias("fp")).agg(
        F.min(F.struct(F.col(doc).isNull().alias("none"), F.col(doc).alias("id"), F.col(row).alias("row"))).alias("first"))
    prints = store(prints, "prints")
    roots = connect(close_links(prints.select("fp"), max_bits))
    groups = prints.join(roots, prints.fp == roots.node, "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = groups.groupBy("root").agg(F.min("first").alias("first"))
    of_print = groups.select("fp", "root").join(firsts, "root").select("fp", "first")
    return (rows.join(of_print, rows.fingerprint == of_print.fp)
            .select(*[F.col(f"`{c}`") for c in kept], "fingerprint", F.col("first.id").alias("component_id"),
                    (F.col(row) == F.col("first.row")).alias("representative")))
