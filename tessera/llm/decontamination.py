"""Benchmark decontamination: find test items in documents, also with small edits.

An item that occurs with at most k edits contains at least one of its k + 1 pieces
unchanged.  Pieces are searched exactly in all texts at once, and each hit is verified
with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import documents

FOUND = "doc_id long, item_id long, edits long, end long"


def normalised(text: str) -> str:
    """Lower case, with white space runs as one space."""
    return " ".join(text.lower().split())


def budget(item: str, edit_share: float) -> int:
    """How many edits an item may have."""
    return int(edit_share * len(item))


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length that cover the item, with their positions."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def best_match(item: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """The smallest edit distance between the item and any part of ``text``, and where that part ends.

    Each text character updates a column of distance differences held in the bits of two integers.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << size - 1
    plus, minus, distance = full, 0, size
    best = (size, 0)
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance < best[0]:
                best = (distance, at)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
    return best


class ItemFinder:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, t, budget(t, edit_share)) for i, t in items]
        self.masks: dict[int, dict[str, int]] = {}
        places = defaultdict(list)
        for at, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places[piece].append((at, offset))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item id, edits, end in the normalised text) of the closest match of each item found."""
        starts = defaultdict(set)
        for end, (length, where) in self.pieces.iter(text):
            for at, offset in where:
                starts[at].add(end + 1 - length - offset)
        for at, found in starts.items():
            item, pattern, edits = self.items[at]
            if not edits:
                found = {s for s in found if not (s and text[s - 1].isalnum() or text[s + len(pattern):s + len(pattern) + 1].isalnum())}
            if at not in self.masks:
                self.masks[at] = {c: sum(1 << i for i, x in enumerate(pattern) if x == c) for c in set(pattern)}
            best, low, high = (edits + 1, 0), None, None
            for start in [*sorted(found), None]:
                if low is not None and (start is None or start > high + 2 * edits):
                    begin = max(0, low - edits)
                    distance, end = best_match(pattern, self.masks[at], text[begin:high + len(pattern) + edits])
                    best = min(best, (distance, begin + end))
                    low = None
                low, high = start if low is None else low, start
            if best[0] <= edits:
                yield item, *best


def find_items(docs: DataFrame, items: DataFrame, edit_share: float = 0.06, block_chars: int = 4_000_000) -> DataFrame:
    """One row per document and item that occurs in it: ``doc_id, item_id, edits, end``.

    Case and white space are ignored; ``edits`` is the smallest number of inserted,
    deleted and replaced characters, at most ``edit_share`` of the item's length, and
    ``end`` is where that match ends in the normalised text.  Items too short for a single
    edit count only where no letter or digit adjoins them.  Items are taken in blocks
    of about ``block_chars`` characters, each searched in all documents, so memory does
    not depend on the number of items.

    Null and empty texts and items match nothing; without any item there are no rows.
    Repeated documents and repeated items each give their own rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = sent(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, edit_share)
            for batch in batches:
                found = [(doc.as_py(), *match) for doc, text in zip(batch.column(0), batch.column(1)) if text.is_valid
                         for match in finder.find(normalised(text.as_py()))]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "end"])

        return (docs.select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(scan, FOUND))

    blocks, block, size = [], [], 0
    for item, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = normalised(text or "")
        if text:
            block.append((item, text))
            size += len(text)
        if size > block_chars:
            blocks.append(search(block))
            block, size = [], 0
    if block:
        blocks.append(search(block))
    return reduce(DataFrame.unionAll, blocks, docs.sparkSession.createDataFrame([], FOUND))


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    return find_items(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
