"""Language identification on held-out texts, and its models' arithmetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from corpus import ODD_TEXTS, docs_frame
from pyspark.sql import functions as F

from zonerate.llm import jobs, language


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    got = jobs.identify_languages(spark, root).join(docs, "doc_id").toPandas()
    held = got[got.held_out]
    assert len(got) == 1000 and len(held) > 200
    assert (held.lang_pred == held.lang).mean() > 0.98
    assert held.accepted.mean() > 0.98
    assert got.score.between(0, 1).all()


def test_probabilities_of_all_next_characters_sum_to_one():
    texts = ["the then that than other", "der die das dem den", "le la les des de"]
    runs = pd.concat(language._runs_of([pd.DataFrame({"lang": ["en", "de", "fr"], "text": texts})]))
    models = language.fit(runs.groupby(["lang", "run"])["n"].sum().reset_index())
    nexts = sorted({r[-1] for r in runs["run"]})
    for context in (" th", "zzz", " de", "\0\0\0"):
        windows = np.array([[ord(c) for c in context + n] for n in nexts], np.uint32)
        total = np.exp(models.log_probabilities(windows)).sum(axis=0)
        assert (total <= 1.001).all() and (total > 0.5).all()  # the rest is for characters never seen


def test_odd_texts_and_rejection(spark):
    prose = ["the house of the rising sun and all that is in it " * 4, "das haus und der garten mit den alten baeumen " * 4]
    train = docs_frame(spark, [(i, prose[i % 2][i % 30:], ("en", "de")[i % 2], None) for i in range(300)] + [(900, None, "fr", None)])
    models = language.learn(train)
    assert models.languages == ["de", "en"]
    rows = docs_frame(spark, list(enumerate([*ODD_TEXTS, "xq zv kwpf jjq " * 20, prose[0], "1234 !?"])))
    got = [r.found for r in rows.select(language.identify(F.col("text"), models).alias("found"), "doc_id").orderBy("doc_id").collect()]
    assert [g.lang for g in got[:3]] == ["und"] * 3 and got[-1].lang == "und"
    assert not got[-3].accepted and got[-2].accepted and got[-2].lang == "en"
    assert got[-2].score == pytest.approx(1, abs=0.5)
    nothing = language.learn(train.limit(0))
    assert {r.found.lang for r in rows.select(language.identify(F.col("text"), nothing).alias("found")).collect()} == {"und"}


def test_mislabelled_texts_do_not_lift_the_rejection_limit(spark):
    rng = random.Random(4)
    known = {"en": "the house of rising sun and all that is in it was never seen by other people".split(),
             "de": "das haus und der garten mit den alten baeumen wurde nie von anderen leuten gesehen".split()}

    def prose(lang):
        return " ".join(rng.choices(known[lang], k=rng.randrange(15, 80)))

    def junk():  # made up for the test: random letters, no language
        return " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=5)) for _ in range(rng.randrange(15, 80)))
    train = [(i, prose(lang), lang, None) for lang in known for i in range(1000)]
    train += [(i, junk(), lang, None) for lang in known for i in range(15)]
    models = language.learn(docs_frame(spark, train))
    rows = docs_frame(spark, [(i, (prose("en"), prose("de"), junk())[i % 3]) for i in range(300)])
    found = rows.select("doc_id", language.identify(F.col("text"), models).alias("found")).collect()
    assert sum(r.found.accepted for r in found if r.doc_id % 3 == 2) <= 1
    assert sum(r.found.accepted for r in found if r.doc_id % 3 < 2) >= 198


def test_copies_of_a_text_are_sampled_once(spark):
    rows = [(i, f"text number {i}" if i < 900 else f"copy {i % 3}", "en", None) for i in range(1800)]
    got = [r.text for r in language.sample(docs_frame(spark, rows), 600).collect()]
    assert len(got) == len(set(got)) == 600
    assert language.sample(docs_frame(spark, rows), 1000).count() == 903
