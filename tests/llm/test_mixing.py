"""Source targets and draws of the mixing operator."""

from __future__ import annotations

import random

import pytest
from corpus import ODD_TEXTS, docs_frame
from pyspark.sql import functions as F

from zonerate.llm import mixing


def brute_targets(words: dict, max_copies: int = 3) -> dict:
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_, target = float(sum(words.values())), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > max_copies * words[s]}
        for s in full or open_:
            target[s] = max_copies * words[s] if full else level * weight[s]
            left -= target[s] if full else 0
        open_ -= full or open_
    return target


def mixed(docs):
    return mixing.mix(docs, mixing.word_count(F.col("text")))


def test_sources_reach_their_targets(spark):
    rng = random.Random(3)
    sources = ["b"] * 900 + ["a"] * 200 + ["c"] * 150 + [None] * 40 + ["ä"] * 5 + ["tiny"]
    rows = [(i, "w " * int(rng.lognormvariate(3, 1.2)), "en", s) for i, s in enumerate(sources)]
    rows += [(5000 + i, t, None, "odd") for i, t in enumerate(ODD_TEXTS)]
    got = mixed(docs_frame(spark, rows)).collect()
    words, taken, target = {}, {}, {}
    for r in got:
        words[r.source] = words.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    want = brute_targets(words)
    assert target == pytest.approx(want)
    for s in want:
        assert taken[s] == pytest.approx(want[s], abs=max(2, 0.01 * want[s]) if s not in ("tiny", "ä", "odd") else want[s])
    again = mixed(docs_frame(spark, rows[::-1]).repartition(3)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)


def test_a_long_document_does_not_end_the_draw(spark):
    rows = [(1000 * s + i, "w " * (1500 if i == 0 else 10), None, f"s{s:02d}") for s in range(30) for i in range(201)]
    by_source = mixed(docs_frame(spark, rows)).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    got = by_source.collect()
    assert {r.target for r in got} == {1750, 3500, 5250}
    assert all(abs(r.taken - r.target) <= 10 for r in got)


def test_longer_odds_are_drawn_less(spark):
    rows = [(i, "w " * 10, None, "ab"[i >= 3000]) for i in range(6000)]
    docs = docs_frame(spark, rows)
    even = (F.col("doc_id") % 2 == 0)
    got = mixing.mix(docs, mixing.word_count(F.col("text")), preference=F.when(even, 9.0).otherwise(1.0))
    counts = got.where("source = 'a'").groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum("copies").alias("n"))
    n = {r.odd: r.n for r in counts.collect()}
    assert n[0] + n[1] == 2000
    assert 6 < n[0] / (1500 - n[0]) / (n[1] / (1500 - n[1])) < 13  # the odds differ by 9


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    docs = docs_frame(spark, [(1, "a b", None, "s")] * 4 + [(None, "a b", None, None)] * 2)
    docs = docs.withColumn("size", F.lit("old")).withColumn("row_key", F.lit(0)).withColumn("mix_source", F.lit(0))
    assert mixed(docs).count() == 6
    assert mixed(docs.limit(0)).count() == 0
