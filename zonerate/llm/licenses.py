"""Finding licence notices by exact set similarity with known templates.

Each line of a text is a block of words, and so is each run of as many words as
a template has, on however many lines. A block matches a template if it holds at
least a given share of the template's words. Words are put in order
of how many documents have them, rarest first. A matching block must then share
a word with the template's prefix, have enough template words (length filter)
and enough of them from the shared word on (positional filter); what passes is
counted exactly, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonerate.llm.tables import bound_batches, text_udf

# Phrases that name a licence wherever their words follow each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices of common licences.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
CONTAINMENT = 0.9
# Lower-cases A-Z and turns every other ASCII character but digits into a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def fold(text: str) -> list[bytes]:
    """Words of a text: runs of letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Templates:
    """Template word sets indexed by their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], documents_with: dict[bytes, int], containment: float):
        words = {w for _, text in templates for w in fold(text)}
        self.rank = {w: i for i, w in enumerate(sorted(words, key=lambda w: (documents_with.get(w, 0), w)))}
        self.sets, self.sizes, self.prefixes = [], [], {}
        for number, (label, text) in enumerate(templates):
            ordered = sorted(set(fold(text)), key=self.rank.__getitem__)
            needed = next(k for k in range(1, len(ordered) + 1) if k >= containment * len(ordered) - 1e-9)
            self.sets.append((label, frozenset(ordered), needed))
            self.sizes.append(len(fold(text)))
            for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.prefixes.setdefault(word, []).append((number, len(ordered) - place))

    def matches(self, block: set[bytes]) -> dict[str, float]:
        """Labels of matching templates with the share of their words in the block."""
        if self.prefixes.keys().isdisjoint(block):
            return {}
        shared = sorted(block & self.rank.keys(), key=self.rank.__getitem__)
        found: dict[str, float] = {}
        tried = set()
        for place, word in enumerate(shared):
            for number, rest in self.prefixes.get(word, ()):
                label, words, needed = self.sets[number]
                if number in tried or min(rest, len(shared) - place) < needed:
                    continue
                tried.add(number)
                overlap = len(words & block)
                if overlap >= needed:
                    found[label] = max(found.get(label, 0.0), overlap / len(words))
        return found


    def runs(self, words: list[bytes]) -> dict[str, float]:
        """As ``matches``, for the best run of a template's own number of words."""
        found: dict[str, float] = {}
        if self.prefixes.keys().isdisjoint(words):
            return found
        for at, word in enumerate(words):
            for number, _ in self.prefixes.get(word, ()):
                label, wanted, needed = self.sets[number]
                size = self.sizes[number]
                near = words[max(0, at - size + 1):at + size]
                if len(wanted.intersection(near)) < needed:
                    continue
                overlap = max(len(wanted.intersection(near[i:i + size])) for i in range(max(1, len(near) - size + 1)))
                if overlap >= needed:
                    found[label] = max(found.get(label, 0.0), overlap / len(wanted))
        return found


def scan_text(text: str | None, templates: Templates, phrases: dict[str, str]) -> tuple:
    """One text's words, phrase places (count, first and last word), labels by
    phrase, all labels and the best match."""
    words: list[bytes] = []
    labels: dict[str, float] = {}
    for line in (text or "").split("\n"):
        block = fold(line)
        for label, share in templates.matches(set(block)).items():
            labels[label] = max(labels.get(label, 0.0), share)
        words += block
    for label, share in templates.runs(words).items():
        labels[label] = max(labels.get(label, 0.0), share)
    joined = b" " + b" ".join(words) + b" "
    places, by_phrase = [], set()
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at = joined.find(wanted)
        while at >= 0:
            places.append(joined.count(b" ", 0, at))
            by_phrase.add(label)
            at = joined.find(wanted, at + 1)
    score = 1.0 if by_phrase else max(labels.values(), default=0.0)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(by_phrase)), ",".join(sorted(by_phrase | labels.keys())), score)


def _documents_with(docs: DataFrame, text_col: str, words: set[bytes]) -> dict[bytes, int]:
    """How many documents have each of the given words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = dict.fromkeys(words, 0)
            for text in batch[text_col]:
                for word in words.intersection(fold(text or "")):
                    found[word] += 1
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})
    bound_batches()
    counts = docs.select(text_col).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def scan(docs: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] | None = None,
         phrases: dict[str, str] | None = None, containment: float = CONTAINMENT) -> Column:
    """Column with the licences that each text of ``docs`` names: a struct of
    ``n_words``, ``n_base`` (phrase places), ``first_word`` and ``last_word``
    (the smallest and largest word number at which a phrase starts, else null),
    ``base_labels`` (by phrase), ``labels`` (by phrase or template), both sorted
    and comma-joined, and ``score`` (1 for a phrase, else the largest share of a
    template's words that one block holds, 0 without a match).

    Null counts as empty. Works for an empty table.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    vocabulary = {w for _, text in templates for w in fold(text)}
    index = Templates(templates, _documents_with(docs, text_col, vocabulary), containment)
    fields = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @text_udf("struct<n_words:long,n_base:long,first_word:long,last_word:long,"
                  "base_labels:string,labels:string,score:double>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan_text(t, index, phrases) for t in texts], columns=fields)
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})
    return found(F.col(text_col))
