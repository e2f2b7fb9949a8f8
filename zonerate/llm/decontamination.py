"""Finding passages of benchmark items in documents.

An item's windows are its runs of ten consecutive words; an item of fewer words
is one window. A document holds a window if the same words stand in it one after
another. The search is a set join on shingles of five words:

1. The windows' shingles are counted over all documents. A window with a shingle
   that no document has occurs nowhere.
2. To hold a window, a document must hold all its shingles, so it is enough to
   look for one: the rarest. Neighbouring windows mostly share it.
3. Where a document has such a shingle, it must have room for the window around
   it, and the words there are compared one by one.

Tasks recognise wanted shingles by a bit table of fixed size; what it lets
through goes to an ordinary join. So neither the benchmark nor the documents are
ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonerate.llm.tables import bound_batches, chunks, store, text_udf, unused
from zonerate.llm.words import byte_class, find_words, key_filter, may_hold, run_keys, signed

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Words are made of ASCII digits, lower-case letters and all beyond ASCII.
WORD_BYTES = byte_class(bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def _windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Each different window with its items, number of words and shingles."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                found = find_words([text], WORD_BYTES)
                n = len(found.start)
                size = min(n, window)
                if not n:
                    continue
                part = min(size, shingle)
                keys = signed(run_keys(found.keys, part)).tolist()
                words = [found.slice(i, i).decode("utf-8", "replace") for i in range(n)]
                starts = range(n - size + 1)
                yield pd.DataFrame({
                    "item": item, "window": [" ".join(words[i:i + size]) for i in starts], "size": size, "part": part,
                    "shingles": [keys[i:i + size - part + 1] for i in starts]})

    rows = benchmark.where("text is not null").mapInPandas(
        split, "item string, window string, size int, part int, shingles array<long>")
    return rows.groupBy("window").agg(F.collect_set("item").alias("items"), F.first("size").alias("size"),
                                      F.first("part").alias("part"), F.first("shingles").alias("shingles"))


def _shingle_counts(texts: DataFrame, wanted: np.ndarray, parts: list[int]) -> DataFrame:
    """How often the documents have each wanted shingle (column ``key``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in chunks(batch["text"].tolist()):
                found = find_words(run, WORD_BYTES)
                for part in parts:
                    keys = run_keys(found.keys, part)
                    keys, n = np.unique(keys[may_hold(wanted, keys)], return_counts=True)
                    yield pd.DataFrame({"key": signed(keys), "n": n})

    return texts.where("text is not null").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _places(wanted: np.ndarray, parts: list[int], window: int):
    """Function from texts to their number of words and, for each place with a
    wanted shingle, the words around it: as many as a window can reach."""
    @text_udf("struct<n_words:long,found:array<struct<key:long,place:long,before:int,around:string>>>")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        counts, places = [], []
        for run in chunks([t or "" for t in texts]):
            found = find_words(run, WORD_BYTES)
            owner = found.text_numbers()
            size = np.bincount(owner, minlength=len(run))
            first = np.cumsum(size) - size
            here: list[list] = [[] for _ in run]
            for part in parts:
                keys = run_keys(found.keys, part)
                hits = np.flatnonzero(may_hold(wanted, keys) & (owner[:len(keys)] == owner[part - 1:]))
                for i, key in zip(hits.tolist(), signed(keys[hits]).tolist()):
                    text = owner[i]
                    low = max(int(first[text]), i - window + part)
                    high = min(int(first[text] + size[text]), i + window)
                    words = [found.slice(j, j).decode("utf-8", "replace") for j in range(low, high)]
                    here[text].append({"key": key, "place": int(i - first[text]), "before": i - low, "around": " ".join(words)})
            counts += size.tolist()
            places += here
        return pd.DataFrame({"n_words": counts, "found": places})
    return of_texts


def _merged(spans: pd.Series) -> pd.Series:
    """Spans in order, overlapping and touching ones made one."""
    out = []
    for each in spans:
        rows = np.array(sorted((s["start"], s["end"]) for s in each))
        reach = np.maximum.accumulate(rows[:, 1])
        new = np.append(True, rows[1:, 0] > reach[:-1])
        starts, ends = rows[new, 0], reach[np.append(new[1:], True)]
        out.append([{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)])
    return pd.Series(out)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Benchmark passages in each document.

    Returns one row per row of ``docs``: its id, ``n_words``, ``spans`` (stretches
    of words, from 0 and without the end, that occurrences of windows cover) and
    ``items`` (ids, as strings, of the items with a window in the text; an item
    without id has spans but isn't listed). Other columns of ``docs`` are not
    read. Null and wordless texts have no words and no spans, and null or
    wordless items no windows. Repeated documents each get their row; repeated
    items count once. Without documents or items there are no spans.
    """
    bound_batches()
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    windows = store(_windows(items, window, shingle), "benchmark-windows")
    parts = sorted(row[0] for row in windows.select("part").distinct().collect())
    shingles = windows.select("window", F.posexplode("shingles").alias("at", "key"))
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    counts = _shingle_counts(texts, key_filter(shingles), parts)
    rarest = shingles.join(counts, "key", "left").groupBy("window").agg(
        F.min(F.struct("n", "key", "at")).alias("rarest"), F.bool_and(F.col("n").isNotNull()).alias("possible")).where("possible")
    sought = store(windows.select("window", "items", "size").join(rarest, "window").select(
        "window", "items", "size", "rarest.key", "rarest.at"), "sought-windows")

    doc, row = unused(docs.select(f"`{id_col}`"), "doc"), "row"
    scanned = docs.select(F.col(f"`{id_col}`").alias(doc), _places(key_filter(sought), parts, window)(F.col(f"`{text_col}`")).alias("scan"))
    scanned = store(scanned.select(doc, "scan.*", F.monotonically_increasing_id().alias(row)), "benchmark-places")
    met = scanned.select(row, F.explode("found").alias("f")).select(row, "f.*").join(sought, "key")
    first = F.col("before") - F.col("at")
    there = F.array_join(F.slice(F.split("around", " "), F.greatest(first, F.lit(0)) + 1, F.col("size")), " ")
    start = F.col("place") - F.col("at")
    hits = met.where((first >= 0) & (there == F.col("window"))).groupBy(row).agg(
        F.collect_set(F.struct(start.alias("start"), (start + F.col("size")).alias("end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    merged = F.pandas_udf(_merged, "array<struct<start:long,end:long>>")
    hits = hits.select(row, merged("spans").alias("spans"), "items")
    none = F.array()
    return scanned.select(row, doc, "n_words").join(hits, row, "left").select(
        F.col(doc).alias(id_col), "n_words", F.coalesce("spans", none.cast("array<struct<start:long,end:long>>")).alias("spans"),
        F.coalesce("items", none.cast("array<string>")).alias("items"))
