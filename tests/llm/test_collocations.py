"""Phrase counts and collocations, against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from corpus import ODD_TEXTS, docs_frame, words
from zonerate.llm.collocations import collocations, count_phrases


def all_phrases(docs):
    counts = defaultdict(Counter)
    for text, lang in docs:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                for i in range(len(found) - n + 1):
                    counts[lang or "und"][tuple(found[i:i + n])] += 1
    return counts


def plain_collocations(docs, min_count, top):
    out = set()
    for lang, counts in all_phrases(docs).items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        found = {p: n for p, n in counts.items() if len(p) > 1 and n >= min_count}
        covered = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= 80 * found[p[i:i + n]]}
        rows = []
        for p in found.keys() - covered:
            cuts = [(2_000_000 * found[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -found[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def made_up_docs():
    rng = random.Random(5)
    docs = []
    for i in range(250):
        found = words(i, rng.randrange(200), 12)
        for _ in range(rng.randrange(6)):
            found.insert(rng.randrange(len(found) + 1), rng.choice(["New York", "New  York city", "in\tspite of the", "Île de ré", "a.b", "x;", "y\n"]))
        docs.append((" ".join(found), rng.choice(["en", "en", "fr", None])))
    return docs + [docs[0]] * 40


def frame(spark, docs):
    return docs_frame(spark, [(i, text, lang, "s") for i, (text, lang) in enumerate(docs)])


def test_counts_are_whole(spark):
    docs = made_up_docs()
    phrases, sizes = count_phrases(frame(spark, docs).selectExpr("coalesce(lang, 'und') lang", "text"), min_count=4)
    want = all_phrases(docs)
    got = {(r.lang, tuple(r.phrase.split(" "))): r.n for r in phrases.collect()}
    assert got == {(lang, p): n for lang, counts in want.items() for p, n in counts.items() if n >= 4}
    assert {r.lang: r.n for r in sizes.collect()} == {
        lang: sum(n for p, n in counts.items() if len(p) == 1) for lang, counts in want.items()}


def test_collocations_equal_plain_ones(spark):
    docs = made_up_docs()
    for top in (7, 2000):
        got = [tuple(r) for r in collocations(frame(spark, docs), min_count=5, top=top).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_collocations(docs, 5, top)


def test_odd_rows(spark):
    docs = [(t, lang) for t in ODD_TEXTS for lang in ("en", None)]
    assert {tuple(r) for r in collocations(frame(spark, docs)).collect()} == plain_collocations(docs, 30, 2000)
    assert collocations(frame(spark, [])).collect() == []
    assert collocations(frame(spark, [(None, None), ("", "en")])).collect() == []
