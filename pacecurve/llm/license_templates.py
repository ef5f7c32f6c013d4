"""License scans by template markup compiled into token automata.

A template is a license notice in markup: plain words must stand exactly,
``[...]`` is optional and ``{low-high}`` is replaceable by so many words of any
kind.  Templates become small automata over words; a text carries a license
if some stretch of it takes an automaton to its end.  Punctuation, letter case
and white space never matter.

Looking for the places where an automaton may start is done with numpy over
the word hashes of whole batches; the automata then read the actual words.
Short plain phrases are counted the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pacecurve.llm.words import Words, hash_of, slices, words_of
from pacecurve.sources.tables import read_table

# Short phrases that name a license by themselves, with the license's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Whole licenses in template markup.
MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this {1-6} and associated documentation
files the {1-3} to deal in the {1-3} without restriction including without limitation the rights to use copy modify merge
publish distribute sublicense and or sell copies of the {1-3} and to permit persons to whom the {1-3} is furnished to do so
subject to the following conditions the above copyright notice and this permission notice [including the next paragraph]
shall be included in all copies or substantial portions of the {1-3} the {1-3} is provided as is without warranty of any kind
express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and
noninfringement in no event shall {1-12} be liable for any claim damages or other liability whether in an action of contract
tort or otherwise arising from out of or in connection with the {1-3} or the use or other dealings in the {1-3}
"""
BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the
following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and
the following disclaimer in the documentation and or other materials provided with the distribution [3] [neither the name of
{1-12} nor the names of its contributors may be used to endorse or promote products derived from this software without
specific prior written permission] this software is provided by {1-12} as is and any express or implied warranties including
but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event
shall {1-12} be liable for any direct indirect incidental special exemplary or consequential damages including but not limited
to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any
theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of
the use of this software even if advised of the possibility of such damage
"""

# License notices in template markup, with the license's label.
TEMPLATES = [
    ("mit", "released under the [terms of the] mit license"),
    ("mit", MIT),
    ("apache-2", "licensed under the apache license version 2 0 [the license]"),
    ("gpl-3", "[this {1-4} is] licensed under the gnu general public license version 3 [or later]"),
    ("gpl-3", "is free software you can redistribute it and or modify it under the terms of the gnu general public "
              "license as published by the free software foundation either version 3 of the license or "
              "[at your option] any later version"),
    ("cc-by-nc", "licensed under [a] [the] [creative commons] cc by nc {1-2} 0 [international] [license]"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial {1-2} 0 {0-1} license"),
    ("cc-by", "licensed under a creative commons attribution {1-2} 0 {0-1} license"),
    ("bsd", BSD),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
]

ELEMENT = re.compile(r"\[|\]|\{(\d+)-(\d+)\}|[^\s\[\]{}]+")


@dataclass(frozen=True)
class Automaton:
    """States over words: ``steps[s]`` lists (word or None for any, next state); ``free[s]`` costs no word."""

    label: str
    start: tuple[str, ...]
    steps: tuple[tuple[tuple[str | None, int], ...], ...]
    free: tuple[tuple[int, ...], ...]

    def accepts(self, words: list[str], at: int) -> bool:
        """Whether the words from position ``at`` on lead to the final state."""
        last = len(self.steps) - 1
        now = self._spread({0})
        while now and last not in now and at < len(words):
            word = words[at]
            now = self._spread({to for s in now for want, to in self.steps[s] if want is None or want == word})
            at += 1
        return last in now

    def _spread(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in self.free[todo.pop()]:
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states


def compile_template(label: str, markup: str) -> Automaton:
    """Compile template markup; optional regions at its start and end decide nothing and are left out."""
    markup = markup.strip()
    while markup.startswith("["):
        markup = markup[markup.index("]") + 1:].strip()
    while markup.endswith("]"):
        markup = markup[:markup.rindex("[")].strip()
    steps: list[list[tuple[str | None, int]]] = [[]]
    free: list[list[int]] = [[]]
    start: list[str] = []
    fixed = True
    opened = 0

    def advance(word: str | None) -> None:
        steps[-1].append((word, len(steps)))
        steps.append([])
        free.append([])

    for m in ELEMENT.finditer(markup):
        if m[0] == "[":
            opened, fixed = len(steps) - 1, False
        elif m[0] == "]":
            free[opened].append(len(steps) - 1)
        elif m[1]:
            fixed = False
            for _ in range(int(m[1])):
                advance(None)
            begin = len(steps) - 1
            for _ in range(int(m[2]) - int(m[1])):
                advance(None)
            for s in range(begin, len(steps) - 1):
                free[s].append(len(steps) - 1)
        else:
            advance(m[0])
            if fixed:
                start.append(m[0])
    if not start:
        raise ValueError(f"a template needs a fixed word to start with: {markup}")
    return Automaton(label, tuple(start), tuple(map(tuple, steps)), tuple(map(tuple, free)))


def places(words: Words, phrase: tuple[int, ...]) -> np.ndarray:
    """Word positions in the batch where the hashed phrase stands within one row."""
    h = words.hashes
    n = len(h) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(h[:n] == phrase[0])
    for j, want in enumerate(phrase[1:], 1):
        at = at[h[at + j] == want]
    row = np.searchsorted(words.rows, at, "right")
    return at[at + len(phrase) <= words.rows[row]]


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: Iterable[tuple[str, str]] = tuple(TEMPLATES),
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Find license phrases and notices in whole texts.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of
    all phrases), ``first_word`` and ``last_word`` (smallest and largest word
    position of a phrase, from 0), ``base_labels`` (of the phrases),
    ``labels`` (of phrases and templates; distinct, sorted, comma-joined) and
    ``score``: 1 if a template accepts, else 0.5 if a phrase stands, else 0.
    A null text counts as empty and has no words; rows are never dropped, and
    other columns don't matter.
    """
    automata = [compile_template(label, markup) for label, markup in templates]
    phrases = PHRASES if phrases is None else phrases
    id_type = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = [(tuple(hash_of(w) for w in phrase.split()), label) for phrase, label in phrases.items()]
        starts = [(tuple(hash_of(w) for w in a.start), a) for a in automata]
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            n = batch.num_rows
            counts = np.zeros(n, np.int64)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base: dict[int, set[str]] = {}
            more: dict[int, set[str]] = {}
            for phrase, label in hashed:
                at = places(words, phrase)
                rows = np.searchsorted(words.rows, at, "right") - 1
                within = at - words.rows[rows]
                np.add.at(counts, rows, 1)
                np.minimum.at(first, rows, within)
                np.maximum.at(last, rows, within)
                for r in np.unique(rows):
                    base.setdefault(int(r), set()).add(label)
            for start, automaton in starts:
                for at in places(words, start):
                    row = int(np.searchsorted(words.rows, at, "right")) - 1
                    if automaton.label in more.get(row, ()):
                        continue
                    end = min(words.rows[row + 1], at + 2 * len(automaton.steps))
                    told = [words.data[words.starts[i]:words.ends[i]].tobytes().decode() for i in range(at, end)]
                    if automaton.accepts(told, 0):
                        more.setdefault(row, set()).add(automaton.label)
            join = lambda found: ",".join(sorted(found))
            none = counts == 0
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(words.rows)), pa.array(counts),
                pa.array(first, mask=none), pa.array(last, mask=none),
                pa.array([join(base.get(r, ())) for r in range(n)], pa.string()),
                pa.array([join(base.get(r, set()) | more.get(r, set())) for r in range(n)], pa.string()),
                pa.array([1.0 if r in more else 0.5 if r in base else 0.0 for r in range(n)], pa.float64()),
            ], names=["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    out = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text").mapInArrow(
        scan, f"id {id_type}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
    return out.withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every stored document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
