"""Vectorised word handling for Arrow batches of text.

Tasks that need word positions work on a block: the UTF-8 bytes of some whole
documents, one after another, and the offsets at which each begins. Words and
their 64-bit hashes come from a few numpy passes over the bytes, so no Python
code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_A_TO_Z = np.arange(ord("A"), ord("Z") + 1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[_A_TO_Z] += 32

#: Bytes of words that ASCII white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
WORD_CHARACTER = np.zeros(256, bool)
WORD_CHARACTER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SequenceHash:
    """Polynomial hashes of any slice of a sequence from one prefix sum."""

    def __init__(self, seed: int):
        self.base = int(mix(np.array([seed], np.uint64))[0]) | 5
        self.inverse = pow(self.base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reserve(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 1 << 16)

            def table(base: int) -> np.ndarray:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps)

            self.powers, self.inverses = table(self.base), table(self.inverse)

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair of ``starts`` and ``ends``."""
        self._reserve(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_WORDS = SequenceHash(11)


@dataclass
class Block:
    """Some rows of a batch: ``first`` is the row number of the first in the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Block":
        """The same texts with A-Z in lower case."""
        return Block(self.first, LOWER[self.data], self.offsets)

    def words(self, inside: np.ndarray = NOT_SPACE) -> "Words":
        """The runs of bytes that ``inside`` admits; none crosses a document's end."""
        solid = inside[self.data]
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        head, tail = self.offsets[:-1][full], self.offsets[1:][full] - 1
        begins[head], stops[tail] = solid[head], solid[tail]
        starts = np.flatnonzero(begins)
        return Words(self, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Byte ranges of the words of a block; document i has words ``bounds[i]:bounds[i + 1]``."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return _WORDS.slices(_BYTE_CODES[self.block.data], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.block)), self.counts())


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents of about ``limit`` bytes.

    A null text counts as empty. A document longer than the limit is a block of its own.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row])
        row = end


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values, by doubling."""
    done, span = values, 1
    while span * 2 <= width:
        done, span = np.minimum(done[:-span], done[span:]), span * 2
    rest = width - span
    return np.minimum(done[:-rest], done[rest:]) if rest else done


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
