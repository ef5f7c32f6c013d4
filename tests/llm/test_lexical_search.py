"""Ranked search against scores worked out for every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pacecurve.llm import lexical_search
from pacecurve.llm.lexical_search import Lists, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: common and rare words, copies, and odd ones."""
    draw = random.Random(3)
    words = ["the", "of", "and", "Tion", "ÉTÉ", "日本", *(f"w{i}" for i in range(300))]
    weights = [60, 40, 30, 20, 9, 5, *(6 / (i + 1) for i in range(300))]
    out = [" ".join(draw.choices(words, weights, k=draw.randrange(1, 80))) for _ in range(1500)]
    return [*out, None, "", "?!", *out[:40], *out[:40], "the of w7 " * 30_000]


@pytest.mark.parametrize("k, postings, terms_at_once", [(50, 1 << 21, 1 << 19), (3, 3000, 1 << 19), (2000, 9000, 40)])
def test_ranking_equals_scores_of_all_documents(spark, texts, monkeypatch, k, postings, terms_at_once):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms_at_once)
    docs = list(enumerate(texts))
    queries = [(1, texts[3]), (2, "the THE of"), (3, "w250 w251, w7"), (4, None), (5, "nowhere"), (6, texts[9] + " " + texts[10]), (7, "")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                         spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, k)


def test_skipped_blocks_hold_none_of_the_best():
    draw = np.random.default_rng(1)
    for _ in range(30):
        documents, k = int(draw.integers(1, 3000)), int(draw.integers(1, 60))
        rows = [(t, d, g) for t in range(8) for d in np.flatnonzero(draw.random(documents) < draw.choice([0.01, 0.2, 0.9]))
                for g in [int(draw.integers(0, 40))]]
        term, document, gain = np.array(rows or [(0, 0, 1)], np.int64).T
        lists = Lists(documents, term, document, gain, k)
        wanted = np.arange(0, 8, 2)
        total = np.bincount(document[term % 2 == 0], gain[term % 2 == 0], documents).astype(int)
        best = np.argsort(-total, kind="stable")[:k]
        found, score = lists.search(wanted, 1)
        order = np.argsort(-score, kind="stable")
        assert list(found[order]) == list(best[total[best] > 0]) and list(score[order]) == list(total[found[order]])


def test_empty_tables_null_ids_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a", 1), (2, "a", 1)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(None, "a", 5), (1, "b", 5), (1, "b", 5)], "item_id string, text string, rank int")
    got = [tuple(r)[:3] for r in rank_documents(docs, queries.where("item_id = 1")).collect()]
    assert got == [("1", 1, None)]
    got = [tuple(r)[:3] for r in rank_documents(docs, queries.where("item_id IS NULL")).orderBy("rank").collect()]
    assert got == [(None, 1, 2), (None, 2, 2), (None, 3, None)]  # the shorter documents first
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
