"""Finding benchmark passages in documents, changed by a few edits or not.

Both sides are compared as lower-case words with single separators. By the
q-gram lemma, a passage of m characters within k edits of a document's region
shares at least ``m + 1 - q - k * q`` q-grams with it, on diagonals (document
position less passage position) that are at most k apart. Tasks count shared
q-grams in overlapping bands of diagonals, keep the bands that reach the bound,
and align the passage there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from larder.llm.blocks import LOWER, WORD_CHARACTER, Block, SequenceHash, text_blocks
from larder.llm.tables import prepare_python

Q = 12
#: Edits allowed, as a share of a passage's characters.
EDIT_SHARE = 0.05
#: Shorter passages (in compared characters) must be copied word for word.
MIN_CHARACTERS = 30
#: Passages of fewer words are everyday phrases: only a document that consists of one holds it.
MIN_WORDS = 4
#: Passages are searched in groups of this size, with one pass over the documents for each.
GROUP_CHARACTERS = 4_000_000
_FILTER_BITS = 21
#: Alignments that run side by side hold about this many characters.
ALIGNED_CHARACTERS = 4_000_000
_PHRASES = SequenceHash(41)


def comparable(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words with one space after each, and where each document begins."""
    low = LOWER[block.data]
    solid = WORD_CHARACTER[low]
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    keep[block.offsets[:-1][block.offsets[:-1] < len(low)]] = True  # documents stay apart
    data = np.where(solid, low, np.uint8(32))[keep]
    return data, np.concatenate([[0], np.cumsum(keep)])[block.offsets]


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    head = np.ndarray((n,), "<u8", data, 0, (1,)).copy()
    tail = np.ndarray((n,), "<u8", data, Q - 8, (1,))
    return head * np.uint64(0x9E3779B97F4A7C15) ^ tail * np.uint64(0xC2B2AE3D27D4EB4F)


class PassageIndex:
    """The q-grams of a group of passages, sorted by code."""

    def __init__(self, passages: list[tuple[object, str]]):
        self.ids, self.texts, short, self.phrases = [], [], [], defaultdict(list)
        for identifier, text in passages:
            block = next(text_blocks(pa.array([text or ""])))
            data = comparable(block)[0]
            data = data[np.flatnonzero(data != 32).min(initial=len(data)): len(data) - (data[-1:] == 32).sum()]
            if len(data) >= MIN_CHARACTERS:
                self.ids.append(identifier)
                self.texts.append(data)
            elif len(data):
                short.append((identifier, len(data), block.lower().words(WORD_CHARACTER).hashes()))
        for number, (identifier, length, words) in enumerate(short, len(self.ids)):
            key = _PHRASES.slices(words, np.zeros(1, int), np.array([len(words)]))[0]
            self.phrases[len(words)].append((int(key), number))
        self.ids += [identifier for identifier, _, _ in short]
        codes = [grams(t) for t in self.texts]
        self.lengths = np.array([len(t) for t in self.texts] + [length for _, length, _ in short], np.int64)
        self.budgets = np.minimum((self.lengths * EDIT_SHARE).astype(np.int64), (self.lengths - Q) // Q)
        self.bounds = self.lengths + 1 - Q - self.budgets * Q
        self.phrases = {n: (np.array([key for key, _ in sorted(found)], np.uint64), [number for _, number in sorted(found)])
                        for n, found in self.phrases.items()}
        code = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(code, kind="stable")
        self.codes = code[order]
        self.passage = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.position = np.concatenate([*(np.arange(len(c)) for c in codes), np.zeros(0, np.int64)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.codes >> np.uint64(64 - _FILTER_BITS)] = True

    def copied_phrases(self, block: Block) -> Iterator[tuple[int, int, int]]:
        """``document, passage, 0`` of each short passage that stands in a document word for word."""
        if not self.phrases:
            return
        words = block.lower().words(WORD_CHARACTER)
        hashes, document, counts = words.hashes(), words.documents(), words.counts()
        for size, (keys, passages) in self.phrases.items():
            start = np.arange(max(0, len(words) - size + 1))
            start = start[document[start] == document[start + size - 1]]
            if size < MIN_WORDS:
                start = start[counts[document[start]] == size]
            found = _PHRASES.slices(hashes, start, start + size)
            first, last = (np.searchsorted(keys, found, side) for side in ("left", "right"))
            hits = np.flatnonzero(last > first)
            yield from {(int(document[start[i]]), p, 0) for i in hits for p in passages[first[i]: last[i]]}

    def search(self, block: Block) -> Iterator[tuple[int, int, int]]:
        """``document, passage, edits`` of each passage found; documents by their number in the block."""
        yield from self.copied_phrases(block)
        data, begins = comparable(block)
        code = grams(data)
        at = np.flatnonzero(self.filter[code >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.codes, code[at], "left")
        count = np.searchsorted(self.codes, code[at], "right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        if not len(at):
            return
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        document = np.repeat(np.searchsorted(begins, at, "right") - 1, count)
        passage, diagonal = self.passage[entry], np.repeat(at, count) - self.position[entry]
        step = self.budgets[passage] + 1
        band = (diagonal + self.lengths[passage]) // step
        pairs, pair = np.unique(passage * len(block) + document, return_inverse=True)
        key = (pair << 32) + band
        bands, shared = np.unique(np.concatenate([key, key + 1]), return_counts=True)
        band, (passage, document) = bands & 0xFFFFFFFF, np.divmod(pairs[bands >> 32], len(block))
        best: dict[tuple[int, int], int] = {}
        close = defaultdict(list)
        for i in np.flatnonzero(shared >= self.bounds[passage]):
            p, d = int(passage[i]), int(document[i])
            if (d, p) in best:
                continue
            # a band joins two steps of diagonals, so those within the budget of each other share one
            budget = int(self.budgets[p])
            low = int((band[i] - 1) * (budget + 1) - self.lengths[p] - begins[d]) - budget - 1
            region = window(data[begins[d]: begins[d + 1]], low, len(self.texts[p]) + 4 * budget + 4)
            if region.tobytes().find(self.texts[p].tobytes()) >= 0:
                best[d, p] = 0
            else:
                close[budget].append((d, p, region))
        for budget, found in close.items():
            found = [x for x in found if best.get(x[:2]) != 0]
            size = max(1, ALIGNED_CHARACTERS // max(len(region) for _, _, region in found)) if found else 1
            for part in range(0, len(found), size):
                group = found[part: part + size]
                edits = aligned_edits([self.texts[p] for _, p, _ in group], [region for _, _, region in group], budget)
                for (d, p, _), n in zip(group, edits.tolist()):
                    if n <= budget:
                        best[d, p] = min(n, best.get((d, p), n))
        yield from ((d, p, edits) for (d, p), edits in best.items())


def window(text: np.ndarray, low: int, length: int) -> np.ndarray:
    """``length`` characters of ``text`` from ``low`` on; 0 stands for those outside it."""
    found = np.zeros(length, np.uint8)
    begin, end = max(0, low), min(len(text), low + length)
    if begin < end:
        found[begin - low: end - low] = text[begin:end]
    return found


def aligned_edits(passages: list[np.ndarray], regions: list[np.ndarray], budget: int) -> np.ndarray:
    """Fewest edits between each passage and a part of its region, all side by side; some number over the budget if more.

    A region is longer than its passage by the diagonals that count. Pairs leave
    as soon as they are over the budget on every diagonal.
    """
    order = np.argsort([-len(p) for p in passages], kind="stable")
    length = np.array([len(passages[i]) for i in order])
    width = len(regions[0]) - len(passages[0])
    letters, around = np.zeros((len(order), length[0]), np.uint8), np.zeros((len(order), length[0] + width), np.uint8)
    for row, i in enumerate(order):
        letters[row, : length[row]], around[row, : len(regions[i])] = passages[i], regions[i]
    edits, rows, lane = np.full(len(order), budget + 1), np.arange(len(order)), np.arange(width)
    state = np.zeros((len(order), width), np.int32)
    for at in range(length[0]):
        more = len(rows) - np.searchsorted(length[rows][::-1], at, "right")  # longest first: those that have a letter here
        if more < len(rows):
            edits[rows[more:]] = state[more:].min(axis=1)
            rows, state = rows[:more], state[:more]
        if at % 16 == 15:
            open_ = state.min(axis=1) <= budget
            rows, state = rows[open_], state[open_]
        if not len(rows):
            break
        skipped = np.concatenate([state[:, 1:], np.full((len(rows), 1), length[0])], axis=1) + 1
        state = np.minimum(state + (around[rows, at: at + width] != letters[rows, at, None]), skipped)
        state = np.minimum.accumulate(state - lane, axis=1) + lane
    edits[rows] = state.min(axis=1) if len(rows) else 0
    result = np.empty_like(edits)
    result[order] = edits
    return result


def _groups(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[PassageIndex]:
    group, size = [], 0
    for identifier, text in benchmark.select(id_column, text_column).toLocalIterator():
        group.append((identifier, text))
        size += len(text or "")
        if size >= GROUP_CHARACTERS:
            yield PassageIndex(group)
            group, size = [], 0
    if group:
        yield PassageIndex(group)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  passage_id: str = "item_id", passage_text: str = "text") -> DataFrame:
    """One row for each document and benchmark passage in it: ids, ``edits`` and ``passage_characters``.

    Null and empty texts hold no passage, and clean documents have no row.
    Repeated documents and repeated passages are each reported. Passages under
    ``MIN_CHARACTERS`` are found where a document has exactly their words, and
    those under ``MIN_WORDS`` too where it has no others. Other columns are never read.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    docs = docs.select(id_column, text_column)
    kinds = docs.schema[id_column].dataType.simpleString(), benchmark.schema[passage_id].dataType.simpleString()
    schema = f"`{id_column}` {kinds[0]}, `{passage_id}` {kinds[1]}, edits int, passage_characters int"
    found, id_type = spark.createDataFrame([], schema), to_arrow_type(benchmark.schema[passage_id].dataType)
    for index in _groups(benchmark, passage_id, passage_text):
        shared = spark.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            index = shared.value
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    rows = list(index.search(block))
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([block.first + d for d, _, _ in rows])),
                             pa.array([index.ids[p] for _, p, _ in rows], id_type),
                             pa.array([edits for _, _, edits in rows], pa.int32()),
                             pa.array([int(index.lengths[p]) for _, p, _ in rows], pa.int32())],
                            [id_column, passage_id, "edits", "passage_characters"])

        found = found.union(docs.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", passage_id: str = "item_id",
                      passage_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Null and empty texts stay; rows that repeat are treated alike.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    at = docs.columns.index(text_column)
    for index in _groups(benchmark, passage_id, passage_text):
        shared = spark.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for block in text_blocks(batch.column(at)):
                    keep[[block.first + d for d, _, _ in shared.value.search(block)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
