"""Main text, licenses, quality, language and pieces on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa

from pacecurve.llm import language, license_templates, main_text, pieces, quality
from pacecurve.llm.words import shingles, words_of

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return WORD.findall((text or "").translate(LOW))


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB1 .\né中🙂_", max_size=30)), max_size=8))
def test_words_and_shingles_equal_a_regular_expression(texts):
    words = words_of(pa.array(texts, pa.string()))
    want = [plain_words(t) for t in texts]
    got = [[words.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b], words.ends[a:b])]
           for a, b in zip(words.rows[:-1], words.rows[1:])]
    assert got == want
    hashes, at = shingles(words, 3)
    runs = [tuple(w[i:i + 3]) for w in want for i in range(len(w) - 2 if len(w) >= 3 else min(len(w), 1))]
    assert len(runs) == len(hashes) == at[-1]
    assert len(set(runs)) == len(set(hashes.tolist())) == len(set(zip(runs, hashes.tolist())))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies. Please agree to them all.</div>
<article><h1>A  title &amp; more</h1><p>First <b>bold</b> text,
with a break.<p>Second paragraph&nbsp;here.<script>var x = "</p>";</script></p>Loose words.</article>
<div id="comments"><p>Great article, thanks a lot, I read it all.</p></div><form>Name <input></form>
<aside>Read this too, it is long and has commas, many of them.</aside><footer>&copy; 2024</footer></body></html>"""


def test_main_text_keeps_the_article_alone():
    assert main_text.main_text(PAGE) == ("A title & more\nFirst bold text, with a break.\n"
                                         "Second paragraph here.\nLoose words.")


@pytest.mark.parametrize("html,text", [(None, ""), ("", ""), ("<p>", ""), ("plain words", "plain words"),
                                       ("<div>cut off &lt;here<a hr", "cut off <here"),
                                       ("<main><section><h2>Be.</h2></section><p>a</main>", "Be.\na")])
def test_main_text_of_odd_pages(html, text):
    assert main_text.main_text(html) == text


def test_link_lists_lose_against_prose():
    html = ("<body><div class=x><a>one</a></div><div class=y><p>" + "Long prose, with commas, and more of it. " * 9 + "</p></div></body>")
    assert main_text.main_text(html, threshold=0.4).startswith("Long prose") and "one" not in main_text.main_text(html, 0.4)


PROSE = "".join(f"<p>Paragraph {i} of the article, with commas, and a full stop at its end.</p>" for i in range(6))
PLAIN = "\n".join(f"Paragraph {i} of the article, with commas, and a full stop at its end." for i in range(6))


@pytest.mark.parametrize("wrapper", ['class="content with-sidebar"', 'class="overflow-hidden"', 'id=page-nav-layout', 'class="ad-free"'])
def test_names_around_the_whole_article_mean_nothing(wrapper):
    html = f'<body><div class="ad">Buy this now, it is good.</div><div {wrapper}>{PROSE}<div class=comments><p>Nice, thanks.</p></div></div></body>'
    assert main_text.main_text(html) == PLAIN


def test_everything_inside_the_article_stays():
    """Made-up page: a section that sounds like buttons, table cells and short blocks."""
    html = (f"<body><ul><li><a>Home</a><li><a>News</a></ul><div class=text>{PROSE}<section class=market-share>{PROSE}</section>"
            f"<table><tr><td>Year</td><td>7</td></tr></table><div>Short</div></div><div hidden>Not shown, at all.</div></body>")
    assert main_text.main_text(html) == f"{PLAIN}\n{PLAIN}\nYear\n7\nShort"


def test_ratios_decide():
    html = f"<body><div class=x><a>one</a></div><div class=ad>Buy this now, it is good.</div><div>{PROSE}</div></body>"
    assert main_text.main_text(html) == PLAIN
    assert main_text.main_text(html, threshold=0) == f"one\nBuy this now, it is good.\n{PLAIN}"


def test_long_comments_and_a_very_long_page():
    """Made-up page with more text in its comments than in the article."""
    comments = "<p>I read it all, and I liked it, thank you very much.</p>" * 40
    assert main_text.main_text(f"<body><article>{PROSE}</article><div id=comments>{comments}</div></body>") == PLAIN
    assert len(main_text.main_text(f"<body><div>{PROSE * 5000}</div></body>")) == 5000 * (len(PLAIN) + 1) - 1


def test_extraction_keeps_rows_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "old", "<p>a</p>"), (1, "old", "<p>a</p>"), (None, None, None)],
                                 "page_id long, text string, html string")
    out = main_text.extract_main_text(rows)
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a"), (1, "a"), (None, "")]
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_license_phrases_and_templates(spark):
    texts = ["Released under the MIT license. Under the MIT License!", "licensed under the apache license, version 2.0",
             "Licensed under a Creative Commons CC BY-NC 4.0 license", "licensed under the GNU general public license v3",
             "This work is licensed under the GNU General Public License, version 3.", "", None, "x " * 50_000 + "cc by nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_templates.scan_licenses(docs).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels, got[0].score) == (2, 1, 5, "mit", 1.0)
    assert (got[1].base_labels, got[1].labels) == ("apache-2", "apache-2")
    assert (got[2].base_labels, got[2].score) == ("cc-by-nc", 1.0)
    assert (got[3].labels, got[3].score) == ("", 0.0)
    assert (got[4].base_labels, got[4].labels) == ("", "gpl-3")
    assert (got[5].n_words, got[6].n_words, got[6].first_word) == (0, 0, None)
    assert (got[7].first_word, got[7].labels, got[7].score) == (50_000, "cc-by-nc", 0.5)


def test_whole_licenses_match_word_for_word(spark):
    """The licenses as they are published, and the same with terms made up for the test."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE."""
    bsd = re.sub(r"\{\S+\}", "Example Corporation", license_templates.BSD.replace("[", "").replace("]", ""))
    short = re.sub(r"\{\S+\}", "the authors", re.sub(r"\[3\].*?permission\]", "", license_templates.BSD, flags=re.S).replace("[", "").replace("]", "."))
    texts = [f"Copyright 2024 Example. {mit} The end.", mit.replace("without restriction", "without restriction, never for sale"),
             mit.replace("The above copyright", "The software shall be used for good, not evil. The above copyright"), mit[:-40], bsd, short,
             bsd.replace("source code must", "source code may")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    got = {r.doc_id: r.labels for r in license_templates.scan_licenses(docs).collect()}
    assert got == {0: "mit", 1: "", 2: "", 3: "", 4: "bsd", 5: "bsd", 6: ""}
    assert license_templates.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,accepted", [("a b c d", True), ("a b x c d", True), ("a b x y c d", True),
                                           ("a b x y z c d", False), ("a b c e d", False), ("a b c", False)])
def test_template_wording_is_exact_outside_its_regions(text, accepted):
    assert license_templates.compile_template("t", "[so] a b {0-2} c [or c] d").accepts(text.split(), 0) is accepted


def test_optional_region_may_be_taken_or_left():
    automaton = license_templates.compile_template("t", "a [b c] d")
    assert [automaton.accepts(t.split(), 0) for t in ("a d", "a b c d", "a b d")] == [True, True, False]


def made_up_documents(n, seed=3):
    """Invented good and bad texts in two invented languages."""
    draw = random.Random(seed)
    kinds = {"aa": ["lore", "mipo", "sedi", "tum", "ala"], "bb": ["krag", "zwit", "schno", "urk", "gnu"]}
    out = []
    for i in range(n):
        lang = draw.choice(list(kinds))
        words = ["".join(draw.choices(kinds[lang], k=draw.randint(1, 3))) for _ in range(draw.randint(20, 90))]
        good = draw.random() < 0.7
        text = " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words[:9] * 5)
        out.append((i, text, lang, int(good)))
    return out


def test_quality_on_held_out_texts(spark):
    rows = spark.createDataFrame(made_up_documents(600), "doc_id long, text string, lang string, quality int")
    model = quality.fit_quality(rows.where("doc_id < 400").select("doc_id", "text"), rows.select("doc_id", "quality"))
    scored = quality.score_quality(rows.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.97
    odd = spark.createDataFrame([(1, None, 5.0, "x"), (1, None, 5.0, "x"), (2, "", 1.0, "y"), (3, "word " * 90_000, 0.0, "z")],
                                "doc_id long, text string, score double, _text string")
    found = quality.score_quality(odd, model).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found) and found[0]._text == "x"


def test_quality_without_both_labels_is_undecided(spark):
    rows = spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert [r.score for r in quality.score_quality(rows, model).collect()] == [0.5]


def test_languages_of_held_out_texts(spark):
    rows = spark.createDataFrame(made_up_documents(300), "doc_id long, text string, lang string, quality int")
    models = language.fit_languages(rows.where("doc_id < 200"))
    found = language.predict_language(rows.where("doc_id >= 200"), models).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) == 1.0
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "lore mipo"), (4, "qqqq xxxx qqqq xxxx")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict_language(odd, models).collect()}
    assert (got[1].lang_pred, got[1].score, got[2].lang_pred) == ("und", 0.0, "und")
    assert (got[3].lang_pred, got[3].accepted, got[4].accepted) == ("aa", True, False)
    none = language.fit_languages(rows.limit(0))
    assert {r.lang_pred for r in language.predict_language(odd, none).collect()} == {"und"}


def test_character_models_are_probabilities():
    tables = []
    for name, text in (("x", ["abab abba", "baab"]), ("y", ["cab ba"])):
        keys, n = np.unique(language.runs(pa.array(text))[0], return_counts=True)
        tables.append(pa.table({"lang": [name] * len(keys), "run": keys, "n": n}))
    models = language.build_models(pa.concat_tables(tables))
    letters = [0, *map(ord, "abcz")]  # z stands for all unknown ones
    for first, second in [(0, 0), (0, ord("a")), (ord("a"), ord("b")), (ord("c"), ord("c")), (ord("z"), ord("a")), (5, 6)]:
        every = np.array([(first << 2 * language.BITS) | (second << language.BITS) | c for c in letters])
        for logs in models.log_chances(every):
            assert np.exp(logs).sum() == pytest.approx(1, abs=1e-5)


def test_languages_of_one_large_script_and_vowel_signs(spark):
    """Invented texts: two languages share a script of thousands of characters."""
    draw = random.Random(15)
    shared = [chr(0x4E00 + i) for i in range(3000)]
    words = {lang: ["".join(draw.choices(shared, k=2)) for _ in range(800)] for lang in ("one", "two")}
    rows = [(i, "".join(draw.choices(words[lang], k=40)), lang) for i in range(600) for lang in ("one", "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit_languages(docs.where("doc_id < 400"))
    found = language.predict_language(docs.where("doc_id >= 400"), models).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.99
    codes, row = language.characters(pa.array(["\u0915\u093f \u093f!", "\u093f", "e\u0301A"]))
    assert [list(codes[row == i]) for i in range(3)] == [[0, 0, 0x915, 0x93F, 0], [0, 0], [0, 0, ord("e"), 0x301, ord("a")]]


def test_rare_runs_count_nothing(spark):
    docs = spark.createDataFrame([("aaaa " * 2000 + "xyz", "a")], "text string, lang string")
    assert [len(r) for r in (language.fit_languages(docs, rare=x).runs[-1] for x in (0, 0.01))] == [8, 4]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_pieces(pieces.default_model())


needs_model = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")


@needs_model
@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40), st.text(alphabet=" ▁a\nthe", max_size=40)), max_size=6))
def test_pieces_decode_to_the_same_text(vocabulary, texts):
    texts = [t if t is None else t.encode("utf-8", "ignore").decode() for t in texts]
    column = pa.array(texts, pa.string())
    found = pieces.encode(column, np.arange(len(texts)), vocabulary)
    assert pieces.decode(found, vocabulary).to_pylist() == texts


@needs_model
def test_segmentations_are_sampled_in_proportion(vocabulary):
    """Draws of one short word against the exact probabilities of all its segmentations."""
    word, n = " the", 20_000
    found = pieces.encode(pa.array([word[1:]] * n), np.arange(n), vocabulary).to_pylist()
    counts = {}
    for f in found:
        counts[tuple(f)] = counts.get(tuple(f), 0) + 1
    known = set(vocabulary.ids.tolist())
    names = {vocabulary.data[a:b].tobytes().decode("utf-8", "ignore"): i for i, (a, b) in
             enumerate(zip(vocabulary.offsets[:-1], vocabulary.offsets[1:])) if i in known}

    def paths(rest):
        if not rest:
            yield (), 0.0
        for size in range(1, len(rest) + 1):
            if rest[:size] in names:
                for ids, log in paths(rest[size:]):
                    yield (names[rest[:size]], *ids), log + vocabulary.logs[names[rest[:size]]]

    every = {ids: np.exp(log) for ids, log in paths(word)}
    total = sum(every.values())
    assert set(counts) <= set(every)
    for ids, weight in every.items():
        assert counts.get(ids, 0) / n == pytest.approx(weight / total, abs=0.01)


@needs_model
def test_sampling_depends_on_the_row_alone(spark):
    rows = [(i, f"some words of row number {i % 7}") for i in range(60)] + [(1, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, two = (pieces.sample_pieces(d, pieces.default_model()).collect() for d in (docs, docs.repartition(5)))
    assert sorted(map(str, one)) == sorted(map(str, two))
    assert len({tuple(r.pieces) for r in one if r.decoded == rows[0][1]}) > 1
    assert sorted((r.doc_id, r.decoded or "") for r in one) == sorted((i, t or "") for i, t in rows)
