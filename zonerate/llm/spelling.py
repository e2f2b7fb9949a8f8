"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Near words are found with an index of letter groups (grams) of different
lengths. A gram starts at each letter and is as short as can be without being
frequent: common beginnings are extended until few words hold them, so no list
of words is long.

An edit changes only the grams that the edited letter is part of; the others are
in both words. A word with g grams of which at least b outlast any edit shares b
with each near word, so it is enough to look in the lists of g - b + 1 of them,
chosen by one order for all words. Where an edit would leave no gram, both words
are listed under what is left of them without the edited letter. Words that meet
in a list are then compared.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonerate.llm.tables import store

# Letters of a gram. One that is still frequent at its greatest length isn't used.
SHORTEST, LONGEST = 2, 8
# A gram is frequent if more words than this hold it.
LISTED_WORDS = 100
# Frequent grams that tasks know of. With more, the least frequent of them count
# as rare, so lists grow.
FREQUENT_GRAMS = 300_000
_PAIRS_AT_ONCE = 1 << 20


def frequent_grams(words: DataFrame, listed: int = LISTED_WORDS, most: int = FREQUENT_GRAMS) -> frozenset[str]:
    """Grams that more than ``listed`` of the different words hold."""
    starts = F.sequence(F.lit(1), F.length("word") - SHORTEST + 1)
    grams = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.length("word") - i + 1)), lambda n: F.substring(F.col("word"), i, n))))
    held = words.where(F.length("word") >= SHORTEST).select(F.explode(F.array_distinct(grams)).alias("gram"))
    counted = held.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > listed)
    return frozenset(counted.orderBy(F.desc("n"), "gram").limit(most).toPandas()["gram"])


def index_keys(word: str, frequent: Collection[str]) -> list[str]:
    """What a word is listed under: grams, and itself less one letter for edits
    that no gram outlasts."""
    places: dict[str, list[tuple[int, int]]] = {}
    for first in range(len(word) - SHORTEST + 1):
        for last in range(first + SHORTEST, min(first + LONGEST, len(word)) + 1):
            if word[first:last] not in frequent:
                places.setdefault(word[first:last], []).append((first, last))
                break
    changed = np.zeros(len(word) + 1, np.int64)
    for spans in places.values():
        # A gram that stands at several places is lost only where they overlap.
        low, high = max(a for a, _ in spans), min(b for _, b in spans)
        if low < high:
            changed[low] += 1
            changed[high] -= 1
    outlast = len(places) - np.cumsum(changed[:-1])
    keys = []
    if outlast.any():
        bound = int(outlast[outlast > 0].min())
        keys = sorted(places, key=lambda g: (-len(g), g))[:len(places) - bound + 1]
    lost = np.flatnonzero(outlast == 0).tolist()
    if lost or not word:
        keys = [*keys, word, *(word[:i] + word[i + 1:] for i in lost)]
    return list(dict.fromkeys(keys))


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def near_pairs(words: list[str]) -> list[dict]:
    """Pairs of near words in one list, the smaller word first.

    Only words of about the same length and letters are compared: an edit
    changes at most two kinds of letters.
    """
    words = sorted(words)
    size = np.array([len(w) for w in words])
    kinds = np.zeros(len(words), np.uint64)
    for i, w in enumerate(words):
        for letter in set(w):
            kinds[i] |= np.uint64(1 << ord(letter) % 64)
    pairs = []
    step = max(1, _PAIRS_AT_ONCE // len(words))
    for low in range(0, len(words), step):
        alike = np.bitwise_count(kinds[low:low + step, None] ^ kinds) <= 2
        alike &= np.abs(size[low:low + step, None] - size) <= 1
        for i, j in zip(*(part.tolist() for part in np.nonzero(np.triu(alike, low + 1)))):
            if one_edit(words[low + i], words[j]):
                pairs.append({"a": words[low + i], "b": words[j]})
    return pairs


def near_words(words: DataFrame, listed: int = LISTED_WORDS) -> DataFrame:
    """All pairs (a, b), a < b, of near words among the different values of ``word``."""
    frequent = frequent_grams(words, listed)

    @F.pandas_udf("array<string>")
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series([index_keys(w, frequent) for w in column])

    @F.pandas_udf("array<struct<a:string,b:string>>")
    def compared(lists: pd.Series) -> pd.Series:
        return pd.Series([near_pairs(list(each)) for each in lists])

    met = words.select("word", F.explode(keys("word")).alias("key")).groupBy("key").agg(F.collect_list("word").alias("met"))
    return met.where(F.size("met") > 1).select(F.explode(compared("met")).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one, twice as far each time."""
    ends = store(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = store(ends.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if ends.where("moved").isEmpty():
            return ends.drop("moved")


def group_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3,
                   times: int = 2) -> DataFrame:
    """Usual form of each word of a text corpus.

    ``words`` has one row per occurrence. Words of at least ``min_length``
    letters and ``min_count`` occurrences (``n``) are returned, one row each,
    with ``n_near`` near words; ``form``, the near word that occurs most (the
    smallest of several), if at least ``times`` as often as the word, and its
    number ``form_n``; and ``root``, where the forms lead in the end. Without a
    form these are null and the word is its own root. Null words are left out,
    other columns are not read, and an empty table gives an empty result.
    """
    counted = words.select(F.col(f"`{word_col}`").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    kept = store(counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "vocabulary")
    pairs = store(near_words(kept.select("word")), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    near = both.join(kept.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    usual = -F.col("most.less") >= F.col("n") * times
    found = store(kept.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("most.near")).alias("form"),
        F.when(usual, -F.col("most.less")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
