"""The corpus pipeline over a small table of documents made up for this test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from pacecurve.session import fresh_dir
from tests.llm.test_collections import sentence

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def store(spark, documents, labels, items):
    root = fresh_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "xx", "made up", None if t is None else len(t)) for i, t in documents], COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect_and_spares_clean_documents(spark):
    draw = random.Random(11)
    line = lambda text: text.capitalize() + "."
    page = lambda: "\n".join(line(sentence(draw, 25)) for _ in range(6))
    clean = {i: page() for i in range(120)}
    bad = {1000 + i: " ".join(w.upper() + "!!" for w in sentence(draw, 9).split() * 8) for i in range(40)}
    item, notice = sentence(draw, 30), line(sentence(draw, 14))
    more = {
        2000: f"{page()}\n{notice}", 2001: f"{page()}\n{notice}",  # a recurring line
        2002: clean[0],  # an exact copy
        2003: clean[1].replace("\n", " "), 2004: f"{page()}\n{line(item)}",  # a near copy; a benchmark passage
    }
    documents = {**clean, **bad, **more}
    labels = [(i, 1) for i in range(60)] + [(1000 + i, 0) for i in range(20)] + [(5, None), (None, 1)]
    out = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, store(spark, documents.items(), labels, [(1, item)])).collect()}
    assert {i: out.get(i) for i in clean} == clean
    assert not set(out) & {*bad, 2002, 2003, 2004}
    assert out[2000] == more[2000] and out[2001] == more[2001].rpartition("\n")[0]


def test_stages_keep_the_columns_of_documents_and_take_odd_rows(spark):
    root = store(spark, [(1, None), (2, ""), (3, "a few words"), (3, "a few words"), (None, "no id")], [(3, 1)], [(1, None)])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, root)
            assert out.dtypes == docs.dtypes and out.count() == table.count()
