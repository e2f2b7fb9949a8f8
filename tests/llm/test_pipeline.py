"""The whole corpus pipeline on small stored tables."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus import ODD_TEXTS, docs_frame

from zonerate.llm import bpe


def test_stages_take_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = spark.createDataFrame(stage(spark, table, root).toPandas(), docs.schema)
        assert table.columns == docs.columns, name
        sizes.append(table.count())
    assert sizes[1] > 0.95 * sizes[0] and sizes[3] <= sizes[2] <= sizes[1]
    encoded = corpus_pipeline.encode_documents(spark, table, root).toPandas()
    assert len(encoded) == sizes[4] and encoded.intact.all()
    texts = {r.doc_id: r.text for r in table.collect()}
    encoder = bpe.Encoder(bpe.load_vocabulary(bpe.default_vocabulary()))
    assert all(encoder.decode(ids).decode() == texts[i] for i, ids in zip(encoded.doc_id, encoded.ids))


def written(spark, tmp_path, rows):
    docs_frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    return corpus_pipeline.run(spark, str(tmp_path)).toPandas()


def test_odd_documents_pass_all_stages(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    prose = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").where("lang = 'en'").select("doc_id", "text", "lang", "source").collect()]
    odd = [(10_000 + i, text, lang, source) for i, text in enumerate(ODD_TEXTS) for lang, source in (("en", None), (None, "s"))]
    got = written(spark, tmp_path, prose + odd + prose[:3])
    assert got.intact.all() and (got.n_tokens == got.ids.map(len)).all()
    assert set(got.doc_id) <= {r[0] for r in prose + odd} and got.doc_id.isin([r[0] for r in prose]).sum() > len(prose) / 2


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(i, f"{word} alone on line {i}", None, "s") for i, word in enumerate(["apples", "rivers", "houses", "green", "winter", "seven"])]
    assert len(written(spark, tmp_path / "plain", rows)) > 0
    assert len(written(spark, tmp_path / "empty", [])) == 0


def test_each_text_is_worked_on_once(spark):
    docs = docs_frame(spark, [(i, "some words of a text " * 9, "en", "s") for i in range(9)])
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.encode_documents):
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1, plan
