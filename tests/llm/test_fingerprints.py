"""Weighted-sampling fingerprints against exact similarities."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from corpus import ODD_TEXTS, docs_frame, words
from pyspark.sql import functions as F

from zonerate.llm import fingerprints, jobs


def similarity(a: list[str], b: list[str]) -> float:
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    weight = lambda shingles: sum(n * (1 + len("".join(s).encode())) for s, n in shingles.items())
    return weight(x & y) / weight(x | y)


def test_shared_samples_estimate_the_weighted_similarity(spark):
    pairs = []
    for i in range(30):
        own, other = words(i, 300), words(1000 + i, 300)
        cut = 30 * (i % 10)
        long = [w * 9 for w in other]  # other weights than the first text's
        pairs.append((own, own[:cut] + (long if i % 2 else other)[cut:]))
    texts = docs_frame(spark, [(2 * i + k, " ".join(p[k])) for i, p in enumerate(pairs) for k in (0, 1)])
    signed = {r.doc_id: np.array(r.signature) for r in fingerprints.sign(texts, ["doc_id"], samples=256).collect()}
    found = np.array([(signed[2 * i] == signed[2 * i + 1]).mean() for i in range(30)])
    exact = np.array([similarity(*p) for p in pairs])
    assert exact.min() < 0.1 and exact.max() > 0.6
    assert abs(found - exact).max() < 0.12 and abs((found - exact).mean()) < 0.02


def test_a_passage_said_often_weighs_more(spark):
    passage, rest = words(1, 40), words(2, 400)
    versions = [passage + rest, passage * 10 + rest, passage * 1000 + rest]
    texts = docs_frame(spark, [(i, " ".join(w)) for i, w in enumerate(versions)])
    signed = {r.doc_id: np.array(r.signature) for r in fingerprints.sign(texts.union(texts), ["doc_id"], samples=256).collect()}
    for a, b in ((0, 1), (1, 2), (0, 2)):
        assert abs((signed[a] == signed[b]).mean() - similarity(versions[a], versions[b])) < 0.12
    assert (signed[0] == signed[2]).mean() < 0.1


def test_documents_and_their_edits(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = sorted(((r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()), reverse=True)
    got = {r.doc_id: r for r in jobs.fingerprint_edits(spark, root).collect()}
    assert len(got) == len(docs)
    prints, versions = {}, []
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        k, r = len(text) // 3, got[i]
        edited = text[:len(text) - k] + after[:k]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        if len(text) > 500:
            assert abs(r.near_edited - similarity(text.split(), edited.split())) < 0.4
        versions += [(2 * i, text), (2 * i + 1, edited)]
    whole = fingerprints.sign(docs_frame(spark, versions), ["doc_id"]).withColumn("print", fingerprints.as_text(F.col("signature")))
    whole = {r.doc_id: r.print for r in whole.collect()}
    assert all((whole[2 * i], whole[2 * i + 1]) == (r.fingerprint, r.edited_fingerprint) for i, r in got.items())
    assert 0.35 < np.mean([r.near_edited for r in got.values()]) < 0.65


def test_odd_rows(spark, tmp_path):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "x"), (3, "one"), (3, "one"), (3, "other")]
    docs_frame(spark, rows).write.parquet(f"{tmp_path}/a/documents.parquet")
    docs_frame(spark, rows).limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    got = jobs.fingerprint_edits(spark, f"{tmp_path}/a").collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    assert len({r.fingerprint for r in got if r.doc_id in (0, 1, 2, 6)}) == 1
    assert jobs.fingerprint_edits(spark, f"{tmp_path}/b").count() == 0
