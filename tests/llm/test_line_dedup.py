"""Line de-duplication against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
from corpus import ODD_TEXTS, docs_frame, words
from pyspark.sql import functions as F

from zonerate.llm import line_dedup


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(rows: list[tuple]) -> dict:
    seen: list[list[str]] = []
    out = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            w = line.split()
            if not w:
                continue
            if not any(s == w or (min(len(s), len(w)) >= 7 and max(len(s), len(w)) >= 8 and len(w) >= 8 and len(s) >= 8
                                  and edit_distance(s, w) <= 1) for s in seen):
                kept.append(line)
            seen.append(w)
        full = sum(bool(x.split()) for x in lines)
        out[doc_id] = text if len(kept) == full else "\n".join(kept)
    return out


def edited(rng: random.Random, line: list[str]) -> list[str]:
    line, at = list(line), rng.randrange(len(line))
    return rng.choice([line[:at] + line[at + 1:], line[:at] + ["new"] + line[at:], line[:at] + ["new"] + line[at + 1:],
                       line, line[:1] + ["far"] + line[2:-1] + ["away"]])


def test_same_lines_stay_as_by_brute_force(spark):
    rng = random.Random(4)
    base = [words(i, rng.randrange(1, 25), 300) for i in range(60)]
    rows = []
    for doc_id in range(150):
        lines = [" ".join(edited(rng, rng.choice(base))) for _ in range(rng.randrange(1, 6))]
        rows.append((doc_id, "\n".join(lines + [""] * (doc_id % 2))))
    docs = docs_frame(spark, rows[::-1]).withColumn("hash", F.lit(1)).withColumn("text_key", F.lit("x"))
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    want = brute(rows)
    assert {k: r.text for k, r in got.items()} == want
    assert sum(r.n_removed for r in got.values()) > 100
    assert {r.text_key for r in got.values()} == {"x"}


def test_variants_meet_exactly_within_one_edit():
    rng = random.Random(7)
    for _ in range(500):
        a = words(rng.randrange(10**6), rng.randrange(1, 8), 4)
        b = words(rng.randrange(10**6), rng.randrange(1, 8), 4)
        near = edit_distance(a, b) <= 1
        (ha, pa), (hb, pb) = line_dedup.variant_hashes(" ".join(a)), line_dedup.variant_hashes(" ".join(b))
        meet = any(x == y and (i == j or min(i, j) < 0) for x, i in zip(ha, pa) for y, j in zip(hb, pb))
        assert near == meet == line_dedup.within_one_edit(" ".join(a), " ".join(b))
    assert len(np.unique(line_dedup.variant_hashes("a b c d")[0])) == 5


def test_odd_rows(spark):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "one"), (3, "one"), (50, "one\nfresh line")]
    got = sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in line_dedup.dedup_lines(docs_frame(spark, rows)).collect()), key=str)
    texts = {(i, t and t[:20]) for i, t, _, _ in got}
    assert len(got) == len(rows)
    assert (None, "") in texts and (50, "fresh line") in texts and (0, None) in texts and (2, "   \n\t ") in texts
    assert [g for g in got if g[0] == 3] == [(3, "one", 1, 0)] * 2
    assert line_dedup.dedup_lines(docs_frame(spark, rows).limit(0)).count() == 0
