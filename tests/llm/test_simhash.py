"""SimHash fingerprints and groups against brute force."""

from __future__ import annotations

import numpy as np
from corpus import ODD_TEXTS, docs_frame, words
from pyspark.sql import functions as F

from zonerate.llm import simhash


def brute_groups(prints: list[int], max_bits: int) -> list[int]:
    """For each fingerprint, the first index it is linked with by a chain."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_every_close_pair_meets_at_an_anchor(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    values = set(int(b) for b in base) | {0, 2**64 - 1, 2**63}
    for b in base:
        near = int(b)
        for _ in range(6):  # chains of small steps, so that groups have far ends
            for bit in rng.integers(0, 64, rng.integers(1, 4)):
                near ^= 1 << int(bit)
            values.add(near)
    values = sorted(values)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fp long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.close_links(frame).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    place = {v: i for i, v in enumerate(values)}
    root = list(range(len(values)))
    for _ in values:
        for a, b in links:
            low = min(root[place[a]], root[place[b]])
            root[place[a]] = root[place[b]] = low
    assert root == brute_groups(values, 2)


def test_fingerprint_bits_are_majorities_of_shingle_hashes(spark):
    text = "The cat SAT on\tthe\n mat the cat sat"
    grams = [" ".join(text.lower().split()[i:i + 3]) for i in range(7)]
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g").alias("h")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_simhash(text) == expected


def test_groups_of_documents(spark):
    long = words(1, 400)
    rows = [(7, " ".join(long)), (3, " ".join(long)), (9, " ".join(long[:-1] + ["changed"])), (4, " ".join(words(2, 400)))]
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, " ".join(long)), (4, " ".join(words(2, 400)))]
    docs = docs_frame(spark, rows).withColumn("component_id", F.lit("old")).withColumn("row_key", F.lit(1))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = [simhash.text_simhash(t) for _, t in rows]
    groups = brute_groups(prints, 2)
    smallest = {}
    for (i, _), g in zip(rows, groups):
        smallest[g] = min(x for x in (smallest.get(g), i) if x is not None) if i is not None or g in smallest else None
    want = sorted((str(i), str(t)[:50], p, smallest[g]) for (i, t), p, g in zip(rows, prints, groups))
    assert sorted((str(r.doc_id), str(r.text)[:50], r.fingerprint % 2**64, r.component_id) for r in got) == want
    assert sum(r.representative for r in got) == len(set(groups))
    assert {r.row_key for r in got} == {1}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
