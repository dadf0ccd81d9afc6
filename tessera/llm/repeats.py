"""Finds which fixed-length windows of a corpus occur elsewhere, without listing all windows.

Windows are dealt to blocks by an anchor that their own content chooses, so equal windows
in any documents get the same anchor.  A block's windows share a core.  Cores that occur
once are done.  The others are refined: if the whole stretch around an anchor recurs, all
its windows do; where only the core recurs, a next round splits the stretch by closer
anchors, down to single windows.  All counting is by partial aggregation, so one passage
in a third of all documents is summed up before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stored
from tessera.llm.text_arrays import SubstringHasher, mix, text_blocks

PLACE_BITS = np.uint64(28)
PLACE = np.uint64((1 << 28) - 1)
#: Texts are hashed this many bytes at a time, as hashing holds several 64-bit numbers for each byte.
BLOCK_BYTES = 500_000
ROW = "doc_id long, first long, count long, core long, stretch long"


@dataclass
class Round:
    """Anchors are the best-ranked of ``reach`` places from ``margin`` units into a window."""

    reach: int
    margin: int = 0


#: Splits a block of texts into units: names or bytes, and each text's bounds in units.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def lowest(ranks: np.ndarray, reach: int) -> np.ndarray:
    """Place of the lowest rank among each ``reach`` places in a row; of equal ranks, the first."""
    if len(ranks) > int(PLACE):
        raise ValueError(f"a text has more than {int(PLACE)} units")
    keyed = ranks & ~PLACE | np.arange(len(ranks), dtype=np.uint64)
    size = 1
    while 2 * size <= reach:
        keyed = np.minimum(keyed[:-size], keyed[size:])
        size *= 2
    rest = reach - size
    return ((np.minimum(keyed[:len(keyed) - rest], keyed[rest:]) if rest else keyed) & PLACE).astype(np.int64)


def anchored(units: np.ndarray, bounds: np.ndarray, wanted: np.ndarray, length: int, step: Round,
             rank: Callable[[np.ndarray], np.ndarray], hashers: tuple[SubstringHasher, SubstringHasher]):
    """Groups of neighbouring wanted windows with one anchor: first window, count, core and stretch hash."""
    empty = np.zeros(0, np.int64)
    starts = np.flatnonzero(wanted)
    if not len(starts):
        return empty, empty, empty, empty
    anchors = starts if step.reach == 1 else lowest(rank(units), step.reach)[starts + step.margin]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    first, count, anchor = starts[at], np.diff(np.append(at, len(starts))), anchors[at]
    core = anchor - step.margin
    a, b = (h.spans(h.prefixes(units), s, e) for h, s, e in (
        (hashers[0], core, core + length - step.reach + 1), (hashers[1], first, first + count - 1 + length)))
    b = mix(b ^ mix((anchor - first).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)))
    return first, count, a.view(np.int64), b.view(np.int64)


def window_groups(docs: DataFrame, length: int, step: Round, split: Units,
                  rank: Callable[[np.ndarray], np.ndarray], ranged: bool) -> DataFrame:
    """Anchored window groups of whole texts or, if ``ranged``, of the windows in columns ``firsts`` and ``counts``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = SubstringHasher(21), SubstringHasher(22)
        for rows, data, byte_bounds in text_blocks(batches, limit=BLOCK_BYTES):
            units, bounds = split(data, byte_bounds)
            edges = np.zeros(len(units) + 1, np.int64)
            last = bounds[1:] - length + 1
            if ranged:
                lists = rows.column("firsts")
                owner = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
                begin = lists.flatten().to_numpy() + bounds[owner]
                end = np.minimum(begin + rows.column("counts").flatten().to_numpy(), last[owner])
            else:
                begin, end = bounds[:-1], last
            fits = end > begin
            np.add.at(edges, begin[fits], 1)
            np.add.at(edges, end[fits], -1)
            first, count, core, stretch = anchored(units, bounds, np.cumsum(edges[:-1]) > 0, length, step, rank, hashers)
            owner = np.searchsorted(bounds, first, "right") - 1
            yield pa.record_batch([rows.column(0).take(pa.array(owner)), *map(pa.array, (first - bounds[owner], count, core, stretch))],
                                  ["doc_id", "first", "count", "core", "stretch"])

    return docs.mapInArrow(scan, ROW)


def shared_cores(groups: DataFrame, earlier: bool, job: str) -> DataFrame:
    """The cores that several groups have; with ``earlier``, groups of different documents."""
    cores = groups.groupBy("core").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return stored(cores.filter("low < high" if earlier else "n > 1").select("core"), f"{job}-cores")


def repeated_windows(docs: DataFrame, length: int, rounds: list[Round], split: Units,
                     rank: Callable[[np.ndarray], np.ndarray], earlier: bool, job: str, among: DataFrame | None = None) -> DataFrame:
    """Per ``doc_id``, arrays ``firsts`` and ``counts`` of the runs of windows that occur elsewhere.

    With ``earlier``, only occurrences in documents with a smaller id count; else any
    other place does, also in the same document.  ``docs`` holds ``doc_id`` and ``text``.
    ``among`` names the windows to compare, as rows ``doc_id, first, count``; by default, all are.
    """
    found, texts, ranged = [], docs, among is not None
    if ranged:
        texts = docs.join(per_document(among), "doc_id")
    for at, step in enumerate(rounds):
        groups = window_groups(texts, length, step, split, rank, ranged)
        if at == 0 and ranged:  # most of the named windows recur, so all their groups are kept
            shared = stored(groups, f"{job}-groups")
        else:
            shared = stored(groups.join(shared_cores(groups, earlier, job), "core"), f"{job}-groups")
        stretches = shared.groupBy("core", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("one"))
        kinds = stretches.groupBy("core").agg(F.count("*").alias("kinds"))
        known = stored(stretches.join(kinds, "core").filter("copies > 1 or kinds > 1"), f"{job}-stretches")
        judged = shared.join(known, ["core", "stretch"])
        lead = F.col("doc_id") == F.col("one.doc_id")
        found.append(judged.filter(~lead if earlier else F.col("copies") > 1).select("doc_id", "first", "count"))
        if at + 1 < len(rounds):
            # One copy of each different stretch goes on, to be compared window by window.
            lead = lead if earlier else lead & (F.col("first") == F.col("one.first"))
            texts = docs.join(per_document(judged.filter(lead & (F.col("kinds") > 1))), "doc_id")
            ranged = True
    return per_document(reduce(DataFrame.unionAll, found))


def per_document(windows: DataFrame) -> DataFrame:
    """Window runs gathered per document; their number is bounded by the text's length."""
    runs = F.collect_list(F.struct("first", "count"))
    return windows.groupBy("doc_id").agg(runs.alias("runs")).select("doc_id", F.col("runs.first").alias("firsts"), F.col("runs.count").alias("counts"))


def covered(firsts: np.ndarray, counts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in any of the windows."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(firsts, size), 1)
    np.add.at(edges, np.minimum(firsts + counts - 1 + length, size), -1)
    return np.cumsum(edges[:-1]) > 0
