"""Quality measures against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

from corpus import ODD_TEXTS, docs_frame
from pyspark.sql import functions as F

from zonerate.llm import jobs, quality


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if n[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_measures(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = [r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    texts += [*ODD_TEXTS, "a b c a b c", "a a a a", "a b a b a", "x\n x\nx\n\n\n", " a b c  a\tb c d a b"]
    docs = docs_frame(spark, list(enumerate(texts))).withColumn("n_words", F.lit("old"))
    got = quality.judge(docs).orderBy("doc_id").collect()
    for r, text in zip(got, texts, strict=True):
        want = brute(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, (text or "")[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert quality.judge(docs.limit(0)).count() == 0


def test_labelled_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    got = jobs.judge_quality(spark, root).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in got}
    assert kept[1] > 0.97 and kept[0] < 0.3
