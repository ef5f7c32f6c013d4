"""Katz backoff model against one worked out token by token in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from pacecurve.llm.likelihood import KEPT_COUNTS, discounts, fit_katz, score_texts

TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
END = "\n"


def tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TOKEN.findall(text) + [END]


class PlainKatz:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.words = Counter(t for x in texts for t in tokens(x))
        self.n, self.v = sum(self.words.values()), len(self.words)
        self.pairs = Counter(p for x in texts for p in self.pairs_of(x))
        seen = [0] * (KEPT_COUNTS + 2)
        for c in self.pairs.values():
            if c <= KEPT_COUNTS + 1:
                seen[c] += 1
        self.factor = discounts(seen)

    def pairs_of(self, text):
        words = ["<start>", *tokens(text)]
        return list(zip(words, words[1:]))

    def alone(self, word):
        return (self.words[word] + 0.5) / (self.n + 0.5 * (self.v + 1))

    def chance(self, before, word):
        after = {w: c for (h, w), c in self.pairs.items() if h == before}
        if not after:
            return self.alone(word)
        kept = {w: c * self.factor[min(c, KEPT_COUNTS + 1)] for w, c in after.items()}
        lower = sum(map(self.alone, after))
        total = sum(after.values())
        if total - sum(kept.values()) <= 1e-9:
            total += 1
        if word in kept:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) / (1 - lower) * self.alone(word)

    def score(self, text):
        return sum(math.log10(self.chance(h, w)) for h, w in self.pairs_of(text))

    def base(self, text):
        return sum(math.log10(self.alone(w)) for w in tokens(text))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over a few common and many rare words, with odd ones among them."""
    draw = random.Random(5)
    words = ["the", "The", "of", "a,", "é", "日本", *(f"w{i}" for i in range(60))]
    weights = [30, 5, 20, 10, 8, 8, *(3 / (i + 1) for i in range(60))]
    out = [" ".join(draw.choices(words, weights, k=draw.randrange(1, 60))) for _ in range(80)]
    return [*out, None, "", " \t\n ", "a b \x00 c", "the " * 20_000, out[0], out[0]]


@pytest.mark.parametrize("word_share, pair_share", [(1 << 16, 1 << 20), (100, 50), (1, 1)])
def test_scores_equal_a_plain_model(spark, texts, word_share, pair_share):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = PlainKatz(texts[:70] + texts[80:])
    model = fit_katz(rows.where("doc_id < 70 OR doc_id >= 80"), word_share=word_share, pair_share=pair_share)
    assert (model.tokens, model.types) == (plain.n, plain.v)
    got = {r["doc_id"]: r for r in score_texts(rows, model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i]["n_tokens"] == len(tokens(text))
        assert got[i]["n_known"] == sum(w in plain.words for w in tokens(text))
        assert got[i]["base_score"] == pytest.approx(plain.base(text), rel=1e-9)
        assert got[i]["score"] == pytest.approx(plain.score(text), rel=1e-9)


def test_chances_after_every_context_sum_to_one(texts):
    plain = PlainKatz(texts)
    words = {*plain.words, "never seen"}
    for before in {"<start>", *words}:
        assert sum(plain.chance(before, w) for w in words) == pytest.approx(1, abs=1e-9)


def test_pairs_of_rare_words_are_told_apart(spark):
    """Made-up texts: the same rare words in a known and in an unknown order."""
    rows = spark.createDataFrame([(0, "the " * 500), (1, "red fox dim owl"), (2, "red owl dim fox")], "doc_id long, text string")
    model = fit_katz(rows.where("doc_id < 2"), word_share=10, pair_share=10)
    got = {r["doc_id"]: r for r in score_texts(rows, model).collect()}
    assert got[1]["base_score"] == pytest.approx(got[2]["base_score"])
    assert got[1]["score"] > got[2]["score"] + 3


def shuffled_bytes(plan):
    """What all exchanges of an executed plan have written."""
    name = plan.nodeName()
    below = ([plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if name.endswith("QueryStage")
             else [plan.children().apply(i) for i in range(plan.children().size())])
    own = plan.metrics().apply("shuffleBytesWritten").value() if name == "Exchange" else 0
    return own + sum(map(shuffled_bytes, below))


def test_scoring_shuffles_a_few_bytes_a_token(spark):
    """Made-up texts, in which most pairs of words are rare."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(20_000)]
    weights = list(accumulate(1 / (i + 1) for i in range(len(words))))
    texts = [" ".join(draw.choices(words, cum_weights=weights, k=500)) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    scored = score_texts(rows, fit_katz(rows, word_share=1 << 16, pair_share=1 << 12))
    tokens = sum(r["n_tokens"] for r in scored.collect())
    assert tokens == 600 * 501
    assert shuffled_bytes(scored._jdf.queryExecution().executedPlan()) < 20 * tokens


def test_discounts_stay_between_none_and_half_an_occurrence_where_counts_are_few():
    assert list(discounts([0, 1, 0, 0, 0, 0, 0])) == [1, 0.5, 0.75, 2.5 / 3, 3.5 / 4, 0.9, 1]
    smooth = discounts([0, 1000, 400, 220, 140, 100, 75])
    assert all(0 < x < 1 for x in smooth[1:-1]) and smooth[-1] == 1


def test_empty_tables_clashing_columns_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_katz(empty)
    assert model.tokens == 0 and score_texts(empty, model).count() == 0
    odd = spark.createDataFrame([(None, "a b", 1, 2), (1, "a", 1, 2), (1, "b", 1, 2)], "doc_id long, body string, id int, key int")
    rows = {r["doc_id"]: r["n_tokens"] for r in score_texts(odd, fit_katz(odd, "body"), text_column="body").collect()}
    assert rows == {None: 3, 1: 4}
    assert {r["score"] for r in score_texts(odd, model, text_column="body").collect()} == {0.0}
