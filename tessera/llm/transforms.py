"""Merged Burrows-Wheeler transforms over phrases: where in a corpus equal phrase sequences stand.

Texts are cut into phrases at places that their own bytes choose, so equal passages are cut
alike.  Each shard of the corpus sorts its own suffixes, phrase by phrase, and keeps their
transform: the phrase before every suffix.  The shards' orders are then merged by refining
how they interleave.  At first all suffixes tie.  A round gives each suffix the place of its
first phrase and, among equal ones, the place that the rest of it had, so after ``h`` rounds
suffixes tie exactly if they share ``h`` phrases.  No suffix is sorted again.  A shard sends
one row for each of its ties, and suffixes without a partner leave the merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stored
from tessera.llm.repeats import BLOCK_BYTES, lowest
from tessera.llm.text_arrays import GRAM, SubstringHasher, gram_ranks, text_blocks

#: Whole phrases that every passage of the wanted length holds; also the rounds of merging.
PHRASES = 2
SHARD_BYTES = 4_000_000
TRANSFORM = "shard long, ids array<long>, text array<int>, start array<int>, size array<int>, before array<long>, previous array<int>"
TIES = "shard long, first int, count int, phrase long, rest long"


def cuts(data: np.ndarray, bounds: np.ndarray, reach: int) -> np.ndarray:
    """Where phrases start: at each text's start, and at the best-ranked of any ``reach`` places in a row."""
    start = np.zeros(len(data), bool)
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    if len(data) >= reach:
        start[lowest(gram_ranks(data), reach)] = True
    return np.flatnonzero(start)


def phrases(rows: pa.RecordBatch, reach: int, hasher: SubstringHasher) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases start in the joined texts of ``rows``, and their names.  Only a part of the texts is hashed at a time."""
    at, starts, names = 0, [], []
    for _, data, bounds in text_blocks([rows], limit=BLOCK_BYTES):
        first = cuts(data, bounds, reach)
        names.append(hasher.spans(hasher.prefixes(data), first, np.append(first[1:], len(data))))
        starts.append(first + at)
        at += len(data)
    return np.concatenate(starts), np.concatenate(names).view(np.int64)


def suffix_ranks(codes: np.ndarray) -> np.ndarray:
    """The rank of every suffix, by doubling the length that is compared; only ties are compared again."""
    n, step = len(codes), 1
    order = np.argsort(codes, kind="stable")
    keys = codes[order]
    new = np.ones(n, bool)
    new[1:] = keys[1:] != keys[:-1]
    ranks = np.empty(n, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return ranks
        places = order[tied]
        # A tied suffix goes on for at least ``step`` phrases, as ends never tie.
        keys = ranks[places] * n + ranks[places + step]
        again = np.argsort(keys, kind="stable")
        order[tied], keys = places[again], keys[again]
        new[tied[1:]] = keys[1:] != keys[:-1]
        ranks[order[tied]] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[tied]
        step *= 2


def shard_transforms(docs: DataFrame, length: int) -> DataFrame:
    """One row per shard: in suffix order, where each suffix starts, how long its first phrases are,
    the phrase before it, and the rank of the suffix that starts there (-1 at a text's start)."""
    reach = (length - GRAM + 3) // (PHRASES + 3)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher(24)
        shard = TaskContext.get().partitionId() << 32
        for rows, _, bounds in text_blocks(batches, limit=SHARD_BYTES):
            starts, names = phrases(rows, reach, hasher)
            texts = np.searchsorted(bounds, starts, "right") - 1
            # A text's phrases are followed by an end of its own, smaller than all phrases.
            place = np.arange(len(starts)) + texts
            n = len(starts) + len(rows)
            is_end = np.ones(n, bool)
            is_end[place] = False
            owner = np.cumsum(is_end) - is_end
            codes = owner.copy()
            codes[place] = len(rows) + np.unique(names, return_inverse=True)[1]
            ranks = suffix_ranks(codes)
            begin, name = bounds[owner + 1], np.zeros(n, np.int64)
            begin[place], name[place] = starts, names
            later = np.minimum(np.arange(n) + PHRASES, n - 1)
            size = np.where(owner[later] == owner, begin[later] - begin, 0)
            inner = np.zeros(n, bool)
            inner[1:] = ~is_end[:-1]
            before, previous = np.zeros(n, np.int64), np.full(n, -1)
            before[1:], previous[1:] = np.where(inner[1:], name[:-1], 0), np.where(inner[1:], ranks[:-1], -1)
            order = np.argsort(ranks)
            columns = [owner, begin - bounds[owner], size, before, previous]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.record_batch([pa.array([shard]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                                   *(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.array(c[order], t)) for c, t in zip(columns, types))],
                                  ["shard", "ids", "text", "start", "size", "before", "previous"])
            shard += 1

    return docs.mapInArrow(build, TRANSFORM)


def tied_places(ties: pa.Scalar, n: int) -> np.ndarray:
    """The number of the tie that each suffix of a shard is in, or -1."""
    numbers = np.full(n, -1)
    fields = ties.values
    first, count, number = (fields.field(k).to_numpy() for k in ("first", "count", "number"))
    skipped = np.cumsum(count) - count
    numbers[np.repeat(first - skipped, count) + np.arange(count.sum())] = np.repeat(number, count)
    return numbers


def refined(shards: DataFrame) -> DataFrame:
    """Each shard's ties after one more phrase.  Without a column ``ties``, all its suffixes tie."""
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                before, previous = (batch.column(c)[row].values.to_numpy() for c in ("before", "previous"))
                n = len(before)
                rest = tied_places(batch.column("ties")[row], n) if "ties" in batch.schema.names else np.zeros(n, np.int64)
                moved = np.flatnonzero((previous >= 0) & (rest >= 0))
                moved = moved[np.argsort(previous[moved])]
                at, phrase, rest = previous[moved], before[moved], rest[moved]
                new = np.ones(len(at), bool)
                new[1:] = (phrase[1:] != phrase[:-1]) | (rest[1:] != rest[:-1])
                lead = np.flatnonzero(new)
                count = np.diff(np.append(lead, len(at)))
                yield pa.record_batch([pa.repeat(batch.column("shard")[row], len(lead)), pa.array(at[lead], pa.int32()), pa.array(count, pa.int32()),
                                       pa.array(phrase[lead]), pa.array(rest[lead])], ["shard", "first", "count", "phrase", "rest"])

    return shards.mapInArrow(refine, TIES)


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Rows ``doc_id, first, count``: windows of ``length`` bytes that hold phrases which stand in the same order elsewhere.

    Every window that occurs at two places is among them, as it holds ``PHRASES`` whole
    phrases; the others have to be told apart by comparing them in full.
    """
    shards = stored(shard_transforms(docs, length), "transforms")
    merged = orders = shards.select("shard", "before", "previous")
    for _ in range(PHRASES):
        ties = stored(refined(merged), "ties")
        # Sorted over the partitions' ranges and within each, ties stand in the merged order; equal ones take the first one's number.
        order = ties.repartitionByRange("phrase", "rest").sortWithinPartitions("phrase", "rest").withColumn("place", F.monotonically_increasing_id())
        equal = Window.partitionBy("phrase", "rest")
        shared = order.select("shard", "first", "count", F.min("place").over(equal).alias("number"), F.sum("count").over(equal).alias("n")).filter("n > 1")
        groups = shared.groupBy("shard").agg(F.collect_list(F.struct("first", "count", "number")).alias("ties"))
        merged = orders.join(groups, "shard")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, start, size, ids = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("text", "start", "size", "ids"))
                at = np.flatnonzero(tied_places(batch.column("ties")[row], len(text)) >= 0)
                at = at[np.lexsort((start[at], text[at]))]
                text, last = text[at], start[at].astype(np.int64)
                first = np.maximum(last + size[at] - length, 0)
                # Neighbouring phrases lie in many of the same windows: join what touches.
                apart = np.ones(len(at), bool)
                apart[1:] = (text[1:] != text[:-1]) | (first[1:] > last[:-1] + 1)
                lead = np.flatnonzero(apart)
                first = np.minimum.reduceat(first, lead) if len(lead) else first
                count = last[np.append(lead[1:], len(at))[:len(lead)] - 1] - first + 1
                yield pa.record_batch([pa.array(ids[text[lead]], pa.int64()), pa.array(first), pa.array(count)], ["doc_id", "first", "count"])

    places = shards.select("shard", "ids", "text", "start", "size").join(groups, "shard")
    return places.mapInArrow(windows, "doc_id long, first long, count long").distinct()
