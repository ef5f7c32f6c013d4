"""Sharding, line deduplication, decontamination, neighbours and near duplicates on made-up rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pacecurve.llm import decontamination, line_templates, near_duplicates, nearest, sharding
from pacecurve.llm.components import components
from tests.llm.test_texts import plain_words


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(n))


# --- sharding ---

def test_shards_are_even_and_keep_copies_together(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, draw.randint(1, 60))) for i in range(3000)] + [(9000 + i, "a copy of one text") for i in range(900)]
    rows += [(None, None), (None, ""), (5, rows[5][1])]
    out = sharding.shard_texts(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).collect()
    assert len(out) == len(rows)
    sizes = [sum(r.size for r in out if r.shard == s) for s in range(5)]
    assert max(sizes) <= 1.003 * sum(sizes) / 5 and min(sizes) > 0.98 * sum(sizes) / 5
    for s in range(5):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sum(r.shard == s for r in out)))
    assert len({r.shard for r in out if r.text_crc32 == zlib.crc32(b"a copy of one text")}) == 1


def test_one_hot_text_is_split_and_growth_moves_little(spark):
    hot = spark.createDataFrame([(i, "hot text") for i in range(2000)], "doc_id long, text string")
    counts = [r["count"] for r in sharding.shard_texts(hot, shards=4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) < 0.1 * 500
    draw = random.Random(2)
    docs = spark.createDataFrame([(i, sentence(draw, 9)) for i in range(6000)], "doc_id long, text string")
    four, five = ({r.doc_id: r.shard for r in sharding.shard_texts(docs, shards=n).collect()} for n in (4, 5))
    between_old = sum(four[i] != five[i] != 4 for i in four) / len(four)
    assert between_old < 0.15
    assert sharding.shard_texts(docs.limit(0)).count() == 0


# --- lines ---

def test_recurring_templates_go_from_all_but_one_document(spark):
    line = "user alice logged in from host 17 at noon on this day"
    rows = [(3, f"own words of the third text stand here alone today\n{line}\n\nend"),
            (1, line), (2, line.replace("17", "99")), (4, line.replace("alice", "robert")),
            (5, "short line\nshort line"), (6, "short line"), (7, None), (8, ""), (9, "a line with some words in it twice\n" * 2)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, _lines string")
    out = {r.doc_id: (r.text, r.n_dropped, r._lines) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert out[1] == (line, 0, "kept") and out[2][:2] == out[4][:2] == out[6][:2] == ("", 1)
    assert out[3][:2] == ("own words of the third text stand here alone today\n\nend", 1)
    assert [out[i][:2] for i in (5, 7, 8, 9)] == [(t, 0) for i, t in rows if i in (5, 7, 8, 9)]


def test_variable_fields_may_stand_anywhere(spark):
    words = "w1a b c d e f g h i j k l m n o".replace("w1a", "a").split()
    other = lambda *places: " ".join("x" + w if i in places else w for i, w in enumerate(words))
    docs = [(1, other()), (2, other(4)), (3, other(13, 14)), (4, other(1)), (5, other(4, 14)), (6, other(0, 7, 12)),
            (7, other(2, 3, 5, 8, 9, 10, 11))]
    out = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    # 7 differs from all others in more than a quarter of its words
    assert out == {1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 0}


def test_short_lines_recur_word_for_word(spark):
    docs = [(1, "Share this page\nyes\nPage 3"), (2, "share this page!\nno\n---"), (3, "Share that page\nPage 4\nyes\n\n---")]
    out = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert out == {1: (docs[0][1], 0), 2: ("no\n---", 1), 3: ("Share that page\nPage 4\n\n---", 1)}


@pytest.mark.parametrize("block, min_documents", [(1024, 2), (16, 2), (16, 3)])
def test_recurring_lines_equal_brute_force(spark, monkeypatch, block, min_documents):
    monkeypatch.setattr(line_templates, "BLOCK", block)
    draw = random.Random(12)
    bases = [sentence(draw, n).split() for n in (8, 9, 15, 40, 300) for _ in range(3)]
    docs = []
    for i in range(150):
        words = list(draw.choice(bases))
        for place in draw.sample(range(len(words)), int(len(words) * draw.choice([0, 0.1, 0.2, 0.3, 0.5]))):
            words[place] = sentence(draw, 1)
        docs.append((i, words))
    alike = lambda a, b: len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= len(a) // 4
    holders = {i: [j for j, b in docs if alike(a, b)] for i, a in docs}
    expected = {i: int(len(h) >= min_documents and min(h) < i) for i, h in holders.items()}
    out = line_templates.drop_recurring_lines(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
                                              min_documents=min_documents)
    assert {r.doc_id: r.n_dropped for r in out.collect()} == expected and 0 < sum(expected.values()) < 140


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine")] * 2, "doc_id long, text string")
    assert [r.n_dropped for r in line_templates.drop_recurring_lines(docs).collect()] == [0, 0]
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


# --- benchmark ---

def test_overlaps_with_substitutions(spark):
    draw = random.Random(4)
    item, short = sentence(draw, 30), sentence(draw, 6)
    swapped = item.split()
    swapped[7], swapped[16] = "other", "words"
    rows = [(1, f"{sentence(draw, 40)}. {item.upper()}! {sentence(draw, 9)}"), (2, " ".join(swapped)),
            (3, sentence(draw, 300)), (4, f"so {short} it ends"), (5, " ".join(item.split()[:12])),
            (6, None), (7, ""), (8, " ".join(item.split()[5:20])), (8, " ".join(item.split()[5:20]))]
    items = spark.createDataFrame([(1, item), (2, short), (3, "too short"), (4, None)], "item_id long, text string")
    out = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    got = {(r.doc_id, r.item_id): r for r in out}
    assert set(got) == {(1, 1), (2, 1), (4, 2), (8, 1)}
    assert (got[1, 1].first_word, got[1, 1].last_word, got[1, 1].share) == (40, 69, 1.0)
    assert (got[4, 2].first_word, got[4, 2].last_word) == (1, 6)
    assert decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), items.limit(0)).count() == 0


def test_every_passage_of_an_item_is_found(spark):
    draw = random.Random(5)
    items = [sentence(draw, 40) for _ in range(20)]
    rows = []
    for i in range(300):
        words = items[i % 20].split()
        start = draw.randint(0, 25)
        rows.append((i, f"{sentence(draw, draw.randint(0, 20))} {' '.join(words[start:start + draw.randint(13, 15)])} {sentence(draw, 5)}"))
    out = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                                        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in out.collect()} == {(i, i % 20) for i in range(300)}


def test_overlaps_with_any_fifth_of_words_substituted_equal_brute_force(spark):
    draw = random.Random(21)
    items = [sentence(draw, draw.choice([11, 12, 18, 40])).split() for _ in range(12)]
    docs = []
    for i in range(500):
        item = draw.choice(items)
        size = min(len(item), draw.randint(13, 25))
        start = draw.randint(0, len(item) - size)
        part = item[start:start + size]
        for place in draw.sample(range(size), int(size * draw.choice([0, 0.1, 0.2, 0.2, 0.2, 0.3]))):
            part[place] = sentence(draw, 1)
        docs.append(sentence(draw, draw.randint(0, 12)).split() + part + sentence(draw, draw.randint(0, 12)).split())

    def overlap(doc, item):
        """Whether some stretch has 13 equal words, or all of a shorter item, that make up 80% of it."""
        for shift in range(-len(item) + 1, len(doc)):
            same = [0, *np.cumsum([0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)])]
            for a in range(len(item)):
                for b in range(a + min(13, len(item)), len(item) + 1):
                    if same[b] - same[a] >= max(min(13, len(item)), 0.8 * (b - a)):
                        return True
        return False

    out = decontamination.find_overlaps(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
                                        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    want = {(i, j) for i, d in enumerate(docs) for j, x in enumerate(items) if set(d) & set(x) and overlap(d, x)}
    assert len(want) > 200 and {(r.doc_id, r.item_id) for r in out.collect()} == want


def test_an_item_inside_the_overlap_with_another_is_found(spark):
    draw = random.Random(13)
    long = sentence(draw, 60)
    inner = f"{sentence(draw, 20)} {' '.join(long.split()[17:30])} {sentence(draw, 20)}"
    out = decontamination.find_overlaps(spark.createDataFrame([(1, long)], "doc_id long, text string"),
                                        spark.createDataFrame([(1, long), (2, inner)], "item_id long, text string"))
    assert {(r.item_id, r.first_word, r.last_word) for r in out.collect()} == {(1, 0, 59), (2, 17, 29)}


# --- neighbours ---

def exact_neighbours(rows, k):
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and np.all(np.isfinite(v)) and any(v)}
    out = {}
    for q in {i for i, _ in usable if i % 10 == 0}:
        best = {}
        for _, v in [r for r in usable if r[0] == q]:
            for i, w in usable:
                if i != q and len(w) == len(v):
                    best[i] = min(best.get(i, np.inf), float(np.sqrt(np.square(np.subtract(v, w)).sum())))
        out[q] = sorted((d, i) for i, d in best.items())[:k]
    return out


@pytest.mark.parametrize("shard_rows,block_rows", [(16_384, 8_192), (300, 7)])
def test_full_reach_is_exact(spark, shard_rows, block_rows):
    draw = np.random.default_rng(6)
    rows = [(i, (4 * draw.normal(size=6)).round().tolist()) for i in range(1200)]  # whole numbers, for true ties
    rows += [(2000 + i, rows[0][1]) for i in range(30)] + [rows[10]] + [
        (3000, None), (3010, [0.0] * 6), (3020, [float("nan")] * 6), (3030, [1.0, 2.0]), (None, [1.0] * 6), (3040, [1.0, None] * 3)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0,
                            k=5, shard_rows=shard_rows, block_rows=block_rows).collect()
    got = {}
    for r in sorted(found, key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = {q: n for q, n in exact_neighbours(rows, 5).items() if n}
    assert {q: [i for _, i in n] for q, n in got.items()} == {q: [i for _, i in n] for q, n in want.items()}
    assert all(np.allclose([d for d, _ in got[q]], [d for d, _ in want[q]], atol=1e-12) for q in want)


def test_copies_in_several_shards_take_one_place(spark):
    rows = [(i, [1.0 + i, 1.0]) for i in range(20)]
    rows = [row for _ in range(4) for row in rows]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1), F.col("vec_id") == 0,
                            k=5, shard_rows=20).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(i, i) for i in range(1, 6)]


def test_many_copies_of_one_vector_take_few_places(spark):
    draw = np.random.default_rng(8)
    centres = 100 * draw.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + draw.normal(size=8)).round().tolist()) for i in range(3000)]
    rows += [(5000 + i // 2, rows[20][1]) for i in range(1500)]  # a third of all rows, each twice
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(table, F.col("vec_id") % 10 == 0, k=4, shard_rows=100).collect()
    got = {}
    for r in sorted(found, key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for _, i in n] for q, n in exact_neighbours(rows, 4).items()}


def test_shards_tell_how_near_they_can_be():
    draw = np.random.default_rng(9)
    points, vantage, queries = draw.normal(size=(400, 5)), draw.normal(size=(7, 5)), 3 * draw.normal(size=(50, 5))
    cell, away = nearest._place(points, vantage)
    order = np.lexsort((away, cell))
    batch = pa.RecordBatch.from_arrays([pa.array(order), pa.array(list(points[order])), pa.array(cell[order]), pa.array(away[order])],
                                       names=["id", "vector", "cell", "away"])
    shards = list(nearest._shards(iter([batch]), 5, 60))
    assert sum(len(s.ids) for s in shards) == 400 and max(len(s.ids) for s in shards) == 60
    bounds = np.array([s.least_distance(queries, vantage) for s in shards])
    true = np.array([nearest.distances(queries, s.points).min(1) for s in shards])
    assert (bounds <= true).all() and (bounds > true.min(0)).any()  # some shards can't hold the nearest


def test_queries_skip_most_shards_of_clustered_vectors():
    draw = np.random.default_rng(10)
    centres = draw.normal(size=(40, 16))
    points = centres[np.arange(8000) % 40] + 0.05 * draw.normal(size=(8000, 16))
    vantage, queries = points[draw.choice(8000, 256, replace=False)], points[::80]
    cell, away = nearest._place(points, vantage)
    order = np.lexsort((away, cell))
    batch = pa.RecordBatch.from_arrays([pa.array(order), pa.array(list(points[order])), pa.array(cell[order]), pa.array(away[order])],
                                       names=["id", "vector", "cell", "away"])
    tenth = np.sort(nearest.distances(queries, points), axis=1)[:, 10]
    met = [shard.least_distance(queries, vantage) <= tenth for shard in nearest._shards(iter([batch]), 16, 100)]
    assert len(met) == 80 and np.mean(met) < 0.25


def test_smaller_reach_finds_most_and_empty_tables_none(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.1 * draw.normal(size=16)).tolist()) for i in range(4000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact, fast = ({(r.query_id, r.vec_id) for r in nearest.nearest(table, F.col("vec_id") % 100 == 0, reach=r).collect()}
                   for r in (1.0, 0.5))
    assert len(exact & fast) >= 0.9 * len(exact) == 360
    assert nearest.nearest(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


# --- near duplicates ---

def test_components_of_a_random_graph(spark):
    draw = random.Random(8)
    edges = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1060)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for u, v in edges:
        a, b = sorted((find(u), find(v)))
        root[b] = a
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {x: find(x) for x in root if find(x) != x}


def exact_classes(rows):
    sets = {}
    for i, text in rows:
        w = plain_words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    links = {i: {frozenset(sets[j]) for j in ids if sets[i] != sets[j] and sets[i] and
                 len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in ids}
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if sets[i] and (sets[i] == sets[j] or frozenset(sets[j]) in links[i]) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return {i: (label[i], len(links[i]), sum(sets[i] == sets[j] for j in ids) if sets[i] else 1) for i in ids}


@pytest.mark.parametrize("block", [512, 8])
def test_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(9)
    rows = []
    for group in range(25):
        base = sentence(draw, draw.randint(60, 200)).split()
        for _ in range(draw.choice([1, 2, 3, 40 if group == 3 else 4])):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "changed" + str(draw.randint(0, 99))
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, rows[0][1].upper() + "!"), (1001, "two words"), (1002, "Two words."), (1003, None), (1004, ""), (1005, "?")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set int")
    got = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == exact_classes(rows)


def test_large_buckets_are_split_further(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 3)
    draw = random.Random(10)
    base, rows = sentence(draw, 300).split(), []
    for i in range(40):
        copy = list(base)
        copy[draw.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    out = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in out} == {(0, 39)}


def test_pairs_at_the_threshold_meet_at_the_last_level(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    draw = random.Random(14)
    rows = []
    for i in range(100):
        base = sentence(draw, 12)
        rows += [(2 * i, f"{base} one"), (2 * i + 1, f"{base} two")]  # 8 of 10 runs of five words in common
    out = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in out} == {i: i - i % 2 for i, _ in rows}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 2 + [(2, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id, r.class_id, r.n_copies) for r in near_duplicates.near_duplicate_classes(docs).collect()) == [
        (1, 1, 3), (1, 1, 3), (2, 1, 3)]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0
