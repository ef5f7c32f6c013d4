"""Name suggestions against the comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from pacecurve.operators.names import similar_names


def runs(name):
    name = name.lower()
    return {name[i:i + 3] for i in range(max(len(name) - 2, 1))}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def all_pairs(names, candidates, top):
    out = []
    for a in {x for x in names if x is not None}:
        scored = [(-len(runs(a) & runs(b)) / min(len(runs(a)), len(runs(b))), edits(a.lower(), b.lower()), b)
                  for b in {x for x in candidates if x is not None}]
        out += [(a, r, b, -s, e) for r, (s, e, b) in enumerate(sorted(x for x in scored if x[0] < 0)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed, top", [(1, 3), (2, 1), (3, 5)])
def test_suggestions_equal_those_of_all_pairs(spark, seed, top):
    """Made-up names of common syllables, so that most share some run."""
    draw = random.Random(seed)
    parts = ["land", "and", "stan", "isla", "Port ", "New ", "é", "mar", "or", "ia", " of", "x"]
    name = lambda: "".join(draw.choices(parts, k=draw.randrange(1, 6)))
    names, candidates = [name() for _ in range(60)] + [None, "", "ab"], [name() for _ in range(250)] + [None, "", "Ab"]
    got = similar_names(spark.createDataFrame([(x,) for x in names], "a string"),
                        spark.createDataFrame([(x,) for x in candidates], "b string"), top)
    assert sorted(tuple(r) for r in got.collect()) == all_pairs(names, candidates, top)


def test_no_names_or_candidates(spark):
    none, some = spark.createDataFrame([], "a string"), spark.createDataFrame([("Eastmere",)], "a string")
    assert similar_names(none, some).count() == similar_names(some, none).count() == 0
