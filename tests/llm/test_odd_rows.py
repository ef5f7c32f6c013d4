"""Every operator over texts on odd rows: null, empty, very long and repeated ones, clashing columns, empty tables."""

from __future__ import annotations

import os
import random

import pytest

from pacecurve.llm import (decontamination, language, license_templates, likelihood, lexical_search, line_templates, near_duplicates,
                           pieces, quality, sharding)

CLASHING = "id long, hash long, `key` long, `n` long, row long, line long, _id long, _text string, score double, size long, shard int, class_id long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts; ids 1 and 2 are copies, 4 is null, 5 empty, 6 very long, and row 7 stands there twice."""
    draw = random.Random(17)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))
    copy, again = text(40), text(30)
    texts = {1: copy, 2: copy, 3: text(20), 4: None, 5: "", 6: text(150_000), 7: again}
    rows = [(i, t, "aa" if i % 2 else "bb") for i, t in texts.items()] + [(7, again, "aa")]
    return spark.createDataFrame([(*r, *[0] * 7, "x", 0.5, 1, 2, 3) for r in rows], f"doc_id long, text string, lang string, {CLASHING}")


def score_quality(docs):
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality").distinct()
    return quality.score_quality(docs, quality.fit_quality(docs, labels))


OPERATORS = {
    "sharding": (sharding.shard_texts, 8),
    "licenses": (license_templates.scan_licenses, 8),
    "lines": (line_templates.drop_recurring_lines, 8),
    "quality": (score_quality, 8),
    "language": (lambda d: language.predict_language(d, language.fit_languages(d)), 8),
    "likelihood": (lambda d: likelihood.score_texts(d, likelihood.fit_katz(d)), 7),
    "near duplicates": (near_duplicates.near_duplicate_classes, 8),
    "overlaps": (lambda d: decontamination.find_overlaps(d, d.where("doc_id = 3"), item_column="hash"), 1),
    "search": (lambda d: lexical_search.rank_documents(d, d.where("doc_id = 3"), query_column="hash").where("doc_id = 3"), 1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(docs, name):
    operator, rows = OPERATORS[name]
    found = operator(docs).collect()
    assert len(found) == rows and {"doc_id"} <= set(found[0].asDict())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name][0](docs.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")
def test_pieces_of_odd_rows(docs):
    found = pieces.sample_pieces(docs, pieces.default_model())
    assert found.count() == 8 and pieces.sample_pieces(docs.limit(0), pieces.default_model()).count() == 0
