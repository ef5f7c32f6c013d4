"""Sampled SentencePiece segmentations and lossless decoding.

All ways to cut a text into vocabulary pieces form a lattice.  A forward pass
sums the probabilities of all paths to each character; a backward pass then
draws one path exactly in proportion to its probability.  The draws are hashes
of the row's key and the place in the text, so a row always gets the same
pieces, whatever the partitioning.

No piece crosses the start of a word, so the lattice falls apart into words.
The forward pass runs once for each different word of a batch, the backward
pass for all words at once, both in numpy.  Characters outside the vocabulary
become byte pieces, so decoding gives back every text unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.llm.words import _BASE, _INVERSE, _power_table, mix, slices
from pacecurve.sources.tables import read_table

MARK = 0x2581  # stands for a space inside pieces
PLAIN_MARK = 0x110001  # the same character in a text, which no piece holds
BYTES = -2  # a character to be written as byte pieces
TABLE_BITS = 18
CHUNK = 1 << 15  # characters of different words whose lattices are held at once


def _hash(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    if total is None:
        total = prefix(points)
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(points) + 1)[starts])


def prefix(points: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch follows."""
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(points)), out=total[1:])
    return total


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: a hash table from pieces to ids, their log probabilities, and the bytes of each id."""

    keys: np.ndarray
    ids: np.ndarray
    logs: np.ndarray
    longest: int
    first_byte: int
    data: np.ndarray
    offsets: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of hashed pieces, -1 where there is none."""
        slot = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        out = np.full(len(hashes), -1, np.int32)
        left = np.arange(len(hashes))
        while len(left):
            ids = self.ids[slot[left]]
            hit = (self.keys[slot[left]] == hashes[left]) & (ids >= 0)
            out[left[hit]] = ids[hit]
            left = left[~hit & (ids >= 0)]
            slot[left] = (slot[left] + 1) & ((1 << TABLE_BITS) - 1)
        return out


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model with byte fallback.

    A unigram model's scores are log probabilities.  A merge model only ranks
    its pieces; there, probability falls with rank by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    scores = np.array([model.get_score(i) for i in range(size)])
    usual = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                      for i in range(size)])
    scored = usual & (scores > -1e8)  # pieces given by hand have no real score and count as the rarest
    scores[~scored] = scores[scored].min()
    ranked = np.all(scores == np.round(scores))
    logs = -np.log(10.0 - scores) if ranked else scores
    logs -= np.log(np.exp(logs[usual]).sum())
    points = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(n) for n in names])
    hashes = _hash(points, np.concatenate([[0], ends[:-1]]), ends)
    keys, ids = np.zeros(1 << TABLE_BITS, np.uint64), np.full(1 << TABLE_BITS, -1, np.int32)
    for i in np.flatnonzero(usual):
        slot = int(hashes[i] >> np.uint64(64 - TABLE_BITS))
        while ids[slot] >= 0:
            slot = (slot + 1) & ((1 << TABLE_BITS) - 1)
        keys[slot], ids[slot] = hashes[i], i
    first_byte = model.piece_to_id("<0x00>")
    if not model.is_byte(first_byte):
        raise ValueError("lossless encoding needs a model with byte pieces")
    held = [bytes([i - first_byte]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
            else names[i].replace(chr(MARK), " ").encode() for i in range(size)]
    return Pieces(keys, ids, logs, max(len(names[i]) for i in np.flatnonzero(usual)), first_byte,
                  np.frombuffer(b"".join(held), np.uint8), np.concatenate([[0], np.cumsum([len(h) for h in held])]))


def _stretch(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of stretches given by start and length, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _chunks(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of items whose sizes add up to about ``most``, or single larger items."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(total, total[start] + most, "right")) - 1)
        yield start, end
        start = end


def _lattice(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, pieces: Pieces,
             sharpness: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward pass over the words of ``text`` that begin at ``begins``.

    The words are laid end to end with one unused place after each.  Returns,
    for the place after each character and each length of the piece that ends
    there, the running share of paths and the piece's id; then the place at
    which each word ends.
    """
    ends = np.cumsum(sizes + 1) - 1
    starts, n, width = ends - sizes, int(ends[-1]) + 1, pieces.longest
    inside = _stretch(starts, sizes)
    points, left = np.zeros(n, np.uint32), np.zeros(n, np.int64)
    points[inside] = text[_stretch(begins, sizes)]
    left[inside] = np.repeat(ends, sizes) - inside
    total = prefix(points)
    ids = np.full((n + 1, width), -1, np.int32)
    logs = np.full((n + 1, width), -np.inf, np.float32)
    for size in range(1, min(width, int(sizes.max())) + 1):
        at = np.flatnonzero(left >= size)
        found = pieces.find(_hash(points, at, at + size, total))
        if size == 1:
            found[found < 0] = BYTES
        hit = found != -1
        at, found = at[hit], found[hit]
        ids[at + size, size - 1] = found
        logs[at + size, size - 1] = sharpness * np.where(found == BYTES, 3 * pieces.logs[pieces.first_byte], pieces.logs[found])
    width = max(1, int(np.flatnonzero((ids != -1).any(0)).max(initial=0)) + 1)
    reach = np.zeros(n + 1, np.float64)  # of the place after each character, counted from its word's start
    share = logs  # each place's row is read once, then overwritten
    order = np.argsort(-sizes)
    starts, lengths = starts[order], sizes[order]
    for step in range(1, int(lengths[0]) + 1):
        at = starts[:np.searchsorted(-lengths, -step, "right")] + step
        back = min(step, width)
        paths = logs[at, :back].astype(np.float64)
        for size in range(1, back):
            paths[:, size - 1] += reach[at - size]
        if step > width:
            paths[:, back - 1] += reach[at - back]
        most = paths.max(1)
        sums = np.cumsum(np.exp((paths - most[:, None]).astype(np.float32)), 1)
        reach[at] = most + np.log(sums[:, -1])
        share[at, :back] = sums / sums[:, -1:]
        share[at, back:] = 2
    return share, ids, ends


def encode(column: pa.Array, keys: np.ndarray, pieces: Pieces, sharpness: float = 1.0) -> pa.Array:
    """One sampled segmentation per text, as lists of piece ids; null stays null, an empty text has no pieces."""
    texts = [f" {t}" if t else "" for t in column.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).copy()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    at = np.concatenate([[0], np.cumsum(lengths)])
    points[points == MARK] = PLAIN_MARK
    points[points == 0x20] = MARK
    first = points == MARK
    first[1:] &= points[:-1] != MARK
    first[at[:-1][lengths > 0]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(points)) if len(starts) else starts
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    seed = mix(keys.astype(np.uint64))
    out = np.full(len(points), -1, np.int32)
    hashes = _hash(points, starts, ends)
    order = np.argsort(hashes)  # brings equal words together
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    word, one = np.cumsum(new) - 1, np.flatnonzero(new)
    size = (ends - starts)[order[one]]
    for first, last in _chunks(size, CHUNK):
        alike = order[one[first]:one[last] if last < len(one) else len(order)]
        share, ids, own_ends = _lattice(points, starts[order[one[first:last]]], size[first:last], pieces, sharpness)
        which = word[one[first]:one[first] + len(alike)] - first
        place, here = own_ends[which], ends[alike]
        begin = place - size[first:last][which]
        while len(place):
            r = row[here - 1]
            draw = mix(seed[r] + (here - at[r]).astype(np.uint64) * np.uint64(_BASE))
            draw = (draw >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            taken = (share[place] <= draw[:, None]).sum(1)
            out[here - 1] = ids[place, taken]
            place, here = place - taken - 1, here - taken - 1
            more = place > begin
            place, here, begin = place[more], here[more], begin[more]
    chosen = np.flatnonzero(out != -1)
    found, counts = out[chosen], np.bincount(row[chosen], minlength=len(texts))
    spelt = np.flatnonzero(found == BYTES)
    if len(spelt):
        plain = points[chosen[spelt]]
        plain[plain == MARK] = 0x20
        plain[plain == PLAIN_MARK] = MARK
        width = 1 + (plain > 0x7F) + (plain > 0x7FF) + (plain > 0xFFFF)
        utf8 = np.frombuffer(plain.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
        counts += np.bincount(row[chosen[spelt]], width - 1, len(texts)).astype(np.int64)
        times = np.ones(len(found), np.int64)
        times[spelt] = width
        found = np.repeat(found, times)
        found[found == BYTES] = utf8 + pieces.first_byte
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(found), mask=column.is_null())


def decode(column: pa.Array, pieces: Pieces) -> pa.Array:
    """Texts of lists of piece ids; null stays null.  Broken byte sequences become replacement characters."""
    filled = column.fill_null([]) if column.null_count else column
    ids = filled.flatten().to_numpy(zero_copy_only=False)
    size = (pieces.offsets[1:] - pieces.offsets[:-1])[ids]
    data = pieces.data[_stretch(pieces.offsets[ids], size)]
    ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(filled.value_lengths().to_numpy())])]
    led = ends[:-1][(ends[1:] > ends[:-1])]
    led = led[data[led] == 0x20]
    lost = np.zeros(len(data) + 1, np.int64)
    lost[led + 1] = 1
    raw = np.delete(data, led).tobytes()
    ends = ends - np.cumsum(lost)[ends]
    return pa.array([None if gone else raw[a:b].decode("utf-8", "replace")
                     for a, b, gone in zip(ends[:-1], ends[1:], column.is_null().to_pylist())], pa.string())


def sample_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                  sharpness: float = 1.0) -> DataFrame:
    """Encode each text as one sampled segmentation and decode it again.

    Returns the id, ``pieces`` (ids), ``n_pieces`` and ``decoded``, which
    equals the text.  Draws depend on the id and the text alone; rows equal in
    both get equal pieces.  Higher ``sharpness`` favours likely segmentations.
    A null text gives nulls, an empty one an empty list.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sent.value
        for batch in slices(batches):
            found = encode(batch.column("text"), batch.column("key").to_numpy(), pieces, sharpness)
            yield pa.RecordBatch.from_arrays([batch.column("id"), found, found.value_lengths(), decode(found, pieces)],
                                             names=["id", "pieces", "n_pieces", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("key"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(sample, f"id {docs.schema[id_column].dataType.simpleString()}, pieces array<int>, "
                                  "n_pieces int, decoded string")
    return out.withColumnRenamed("id", id_column)


def default_model() -> str:
    """The public 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every stored document, and its decoded text."""
    return sample_pieces(read_table(spark, data_dir, "documents"), default_model())
