"""Packing of tokenized documents into training sequences of a fixed size.

Every document becomes one or more pieces that fit a sequence. How many pieces
there are of each length is all that the packing depends on: full sequences of
two or three pieces are enumerated as patterns, non-negative least squares fits
how often to use each, and what the rounded counts leave over is packed by best
fit, longest pieces first. The result is a short plan that says where the n-th
piece of each length goes, so its size depends on the sequence size and never on
the number of documents.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.tables import maybe_broadcast, prepare_python, written

SEQUENCE_TOKENS, END_TOKEN = 1024, 2
#: Patterns that join the fit at once.
JOIN_PATTERNS = 128
#: Pieces below this share of a sequence are kept for the gaps that patterns leave.
SMALL_SHARE = 1 / 8
#: Texts between white space whose tokens a task remembers.
REMEMBERED = 1_500_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A byte-level tokenizer never merges across the ends of these parts: words up to a stop, and runs of white space.
_PARTS = re.compile(rf" ?[^\W_]+(?![^{_SPACE}.,;:!?])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class TextEncoder(dict):
    """Token ids of whole texts, as bytes of little-endian 32-bit numbers.

    For tokenizer files of the byte-level kind, which split texts at white space.
    Each part between is encoded once and remembered, so a long text never
    reaches the tokenizer as a whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = ids = array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        texts = self.special.split(text) if self.special else [text]
        return b"".join([self[part] for t in texts for part in _PARTS.findall(t)])


@lru_cache(1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of a Python worker share."""
    return TextEncoder(path)


def cut_points(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document start and end: all are full, but the first may be shorter."""
    return [0, *range(tokens % size or size, tokens + 1, size)]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                     id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """``id, piece, start, length, ids_crc32, task, nth`` for each piece of each document.

    ``nth`` counts the pieces of equal length within a task. A null text counts
    as empty; every text ends with ``end_token``. ``with_ids`` adds the token ids.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32", "task", "nth"] + ["ids"] * with_ids
    end = np.array([end_token], "<u4").tobytes()

    def tokenize(batches):
        encoder, seen, task = text_encoder(tokenizer_path), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows, ids = [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encoder.encode(text.as_py()) + end
                cuts = cut_points(len(tokens) // 4, size)
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    data = tokens[4 * a: 4 * b]
                    rows.append((row, piece, a, b - a, zlib.crc32(data), task, seen[b - a]))
                    seen[b - a] += 1
                    if with_ids:
                        ids.append(np.frombuffer(data, "<i4"))
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            arrays = [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                      *map(pa.array, columns[2:5]), pa.array(columns[5].astype(np.int32)), pa.array(columns[6])]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names)

    return docs.mapInArrow(tokenize, f"id {docs.schema['id'].dataType.simpleString()}, piece int, start long, length long, "
                                     "ids_crc32 long, task int, nth long" + ", ids array<int>" * with_ids)


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence with two or three pieces of lengths that occur; 0 stands for no piece.

    ``counts[n]`` is the number of pieces of length n; the last is the sequence size.
    """
    size, there = len(counts) - 1, counts > 0
    there[: int(size * SMALL_SHARE)] = False
    there[0] = True
    lengths = np.flatnonzero(there)
    first, second = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    third = size - first - second
    fits = (first <= second) & (second <= third) & (third < size)
    first, second, third = first[fits], second[fits], third[fits]
    return np.stack([first, second, third], axis=1)[there[third]]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares over the tokens left or overdrawn at each length.

    An active-set method: the patterns that promise most join the fit, several at
    a time and no two with a common length; those that would fall below zero
    leave it. It ends when a round gains less than a hundredth.
    """
    weight = np.arange(len(counts), dtype=float)
    wanted = np.where(np.isin(np.arange(len(counts)), patterns), weight * counts, 0)
    wanted[0] = 0
    repeats, active, rest = np.zeros(len(patterns)), np.zeros(0, int), wanted
    while True:
        promise = (weight * rest)[patterns].sum(axis=1)
        promise[active] = 0
        taken, joined = np.zeros(len(counts), bool), []
        for p in np.argsort(-promise, kind="stable")[: 100 * JOIN_PATTERNS]:
            lengths = patterns[p][patterns[p] > 0]
            if promise[p] > 0 and len(joined) < JOIN_PATTERNS and not taken[lengths].any():
                taken[lengths] = True
                joined.append(p)
        trial, best = np.append(active, joined).astype(int), np.zeros(1)
        while len(trial) and best.min() <= 0:
            uses = np.zeros((len(counts), len(trial)))
            for slot in range(patterns.shape[1]):
                np.add.at(uses, (patterns[trial, slot], np.arange(len(trial))), weight[patterns[trial, slot]])
            best = np.linalg.solve(uses.T @ uses + np.eye(len(trial)), uses.T @ wanted)
            trial = trial[best > 0]
        if not len(trial) or np.square(wanted - uses @ best).sum() > 0.99 * np.square(rest).sum():
            return repeats
        active, rest = trial, wanted - uses @ best
        repeats[:] = 0
        repeats[active] = best


def best_fit(counts: np.ndarray) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Best-fit packing, longest pieces first, of many equal pieces at a time.

    Returns kinds of sequences: how many there are, and their ``length, number`` of pieces.
    """
    size = len(counts) - 1
    gaps, kinds = [size], defaultdict(list)  # the gaps that open sequences have, and those sequences
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            gap = gaps[bisect_left(gaps, length)]
            many, parts = (left, ()) if gap == size else kinds[gap].pop()
            each = min(gap // length, left)
            filled = min(many, left // each)
            left -= filled * each
            if gap < size:
                if many > filled:
                    kinds[gap].append((many - filled, parts))
                if not kinds[gap]:
                    gaps.remove(gap)
            rest = gap - each * length
            if not kinds[rest] and rest:
                insort(gaps, rest)
            kinds[rest].append((filled, (*parts, (length, each))))
    return [kind for group in kinds.values() for kind in group]


class PackingPlan:
    """Where the n-th piece of each length goes, for ``counts[n]`` pieces of length n."""

    def __init__(self, counts: np.ndarray):
        left, patterns = counts.copy(), full_patterns(counts)
        kinds = []
        repeats = fit_repeats(patterns, counts) if len(patterns) else np.zeros(0)
        for p in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 1)]:
            lengths, each = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
            many = min(int(repeats[p]), int((left[lengths] // each).min()))
            if many:
                left[lengths] -= many * each
                kinds.append((many, tuple(zip(lengths.tolist(), each.tolist()))))
        self.sequences, rows, used = 0, [], defaultdict(int)
        for many, parts in kinds + best_fit(left):
            offset = 0
            for length, each in parts:
                rows.append((length, used[length], self.sequences, each, offset))
                used[length] += many * each
                offset += length * each
            self.sequences += many
        rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = self._key(rows[:, 0], rows[:, 1])
        self.first, self.base, self.each, self.offset = rows[:, 1:].T

    @staticmethod
    def _key(length: np.ndarray, nth: np.ndarray) -> np.ndarray:
        return (length << 42) + nth

    def places(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset there of the ``nth`` piece of each length."""
        at = np.searchsorted(self.keys, self._key(length, nth), "right") - 1
        sequence, place = np.divmod(nth - self.first[at], self.each[at])
        return self.base[at] + sequence, self.offset[at] + place * length


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every piece of every document a place in a sequence of at most ``size`` tokens.

    Returns ``id, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents with more than ``size`` tokens are cut. ``start`` counts the
    document's tokens before the piece, and the checksum covers its token ids. A
    sequence has no gaps. Null and empty texts are one end token. Rows that repeat
    an id are packed one by one, and a null id stays null. An empty table gives
    no rows. Other columns are never read.

    At most ``size`` counts reach the driver. Pieces are numbered where they were
    made, so no piece is shuffled for its place unless a cluster's tasks are too
    many for a broadcast of their counts.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_path, size, end_token, id_column, text_column), "pieces")
    per_task = written(pieces.groupBy("task", "length").count(), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for length, count in per_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    plan = docs.sparkSession.sparkContext.broadcast(PackingPlan(counts))

    def place(batches):
        for batch in batches:
            length, nth = (batch.column(name).to_numpy() for name in ("length", "nth"))
            sequence, offset = plan.value.places(length, nth)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(maybe_broadcast(written(earlier, "piece-offsets")), ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("earlier")).alias("nth"))
    return numbered.mapInArrow(place, f"id {pieces.schema['id'].dataType.simpleString()}, piece int, start long, length long, "
                                      "ids_crc32 long, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, places: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                     end_token: int = END_TOKEN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every sequence, for the ``places`` that :func:`pack_documents` gave ``docs``.

    Returns ``sequence_id, ids, starts``; ``starts`` are the offsets where a piece begins, in order. Ids
    must be distinct and not null.
    """
    pieces = tokenized_pieces(docs, tokenizer_path, size, end_token, id_column, text_column, with_ids=True)
    parts = places.select("id", "piece", "sequence_id", "offset").join(pieces.select("id", "piece", "ids"), ["id", "piece"])
    parts = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
