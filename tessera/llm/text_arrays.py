"""Vectorised text work on Arrow batches: blocks of texts, words, and substring hashes.

A block holds whole texts as one byte array with their bounds, and stays near a
size limit, so a task's memory follows the limit and its longest text, not the
number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, bounds): text i of the rows is ``bytes[bounds[i]:bounds[i + 1]]``.

    A null text counts as an empty one.  A text above ``limit`` bytes gets a block of its own.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield (batch.slice(at, end - at), data[bounds[at]:bounds[end]],
                   bounds[at:end + 1] - bounds[at])
            at = end


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross a bound: their starts, ends, and the
    index of each text's first run (with the number of runs at the end)."""
    n = len(inside)
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = bounds[bounds < n]
    start[edges] = inside[edges]
    edges = bounds[bounds > 0] - 1
    end[edges] = inside[edges]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def lookup(chars: bytes, dtype=bool) -> np.ndarray:
    """A table over byte values that is 1 at ``chars``."""
    table = np.zeros(256, dtype)
    table[list(chars)] = 1
    return table


NOT_SPACE = ~lookup(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return runs(NOT_SPACE[data], bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes whose hash ranks a place: those of one 64-bit number.
GRAM = 8


def gram_ranks(data: np.ndarray) -> np.ndarray:
    """A rank for each place from the ``GRAM`` bytes that start there; behind the last byte stand zeros."""
    padded = np.append(data, np.zeros(GRAM - 1, np.uint8))
    return mix(np.ndarray(len(data), "<u8", padded, strides=(1,)))


class SubstringHasher:
    """64-bit hashes of any substrings of a block in constant time each.

    Equal strings get equal hashes wherever they stand; the hash is a polynomial
    in an odd base over random byte values.
    """

    def __init__(self, seed: int, fold_case: bool = False):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(1, 2**63, 256, np.uint64)
        if fold_case:
            self.values = self.values[LOWER]
        self.base = int(rng.integers(2**40, 2**62)) * 2 + 1
        self.inverse = pow(self.base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up))
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefixes(self, items: np.ndarray) -> np.ndarray:
        """Prefix sums over bytes, or over 64-bit names of longer units."""
        self._powers(len(items))
        terms = self.values[items] if items.dtype == np.uint8 else items
        out = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(terms * self.up[:len(items)], out=out[1:])
        return out

    def spans(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``[start, end)``."""
        return mix((prefixes[ends] - prefixes[starts]) * self.down[starts])
