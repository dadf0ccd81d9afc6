"""Fill-in-the-middle: rearranges texts so that a model learns to write a missing middle part.

Texts are cut between words.  A rolling hash divides each text into chunks at places that its
own content chooses, so passages that documents share fall into equal chunks.  What a chunk
holds is counted once and remembered by its content; the counts of a text's chunks add up to
the number of its words and lead to the chunk with each cut.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import documents
from tessera.llm.text_arrays import NOT_SPACE, text_blocks

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
#: Bytes under the rolling hash, and bytes hashed at a time.
WINDOW, SLICE = 16, 1 << 20
#: Chunks are about 2 ** CHUNK_BITS bytes long, and at least SHORTEST.
CHUNK_BITS, SHORTEST = 9, 64


def chosen_places(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the ``WINDOW`` bytes before them marks the end of a chunk; never within a character."""
    values = np.random.default_rng(41).integers(1, 2**32, 256, np.uint32)
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(data), SLICE):
        part = data[at:at + SLICE + WINDOW]
        rolling, size, base = values[part], 1, 0x9E3779B1
        while size < WINDOW and len(rolling) > size:
            rolling = rolling[:-size] * np.uint32(base) + rolling[size:]
            size, base = 2 * size, base * base % 2**32
        if size == WINDOW:
            ends = np.flatnonzero(rolling[:len(part) - WINDOW] >> np.uint32(32 - CHUNK_BITS) == 0) + WINDOW
            found.append(at + ends[part[ends] & 0xC0 != 0x80])
    return np.concatenate(found)


class ChunkCounts:
    """Words and characters of chunks, and whether their first and last characters belong to a word.

    Chunks are looked up by their whole content.  About ``remember`` bytes of them are kept.
    """

    def __init__(self, remember: int = 32_000_000):
        self.seen: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.room = self.remember = remember

    def of(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self.seen.get(chunk)
        if found is None:
            found = len(chunk.split()), len(chunk.decode()), bool(NOT_SPACE[chunk[0]]), bool(NOT_SPACE[chunk[-1]])
            if self.room < len(chunk):
                self.seen.clear()
                self.room = self.remember
            if self.room >= len(chunk):
                self.seen[chunk] = found
                self.room -= len(chunk) + 200
        return found


class ChunkedText:
    """A text as chunks whose counts add up: its number of units, and where any of them ends.

    A unit is a word with the white space before it; white space after the last word is one more.
    """

    def __init__(self, data: bytes, places: list[int], counts: ChunkCounts):
        self.data, self.edges = data, [0]
        for place in places:
            if place - self.edges[-1] >= SHORTEST:
                self.edges.append(place)
        if data:
            self.edges.append(len(data))
        found = [counts.of(data[a:b]) for a, b in zip(self.edges, self.edges[1:])]
        # A word that goes on in the next chunk ends there, and counts there.
        goes_on = [a[3] and b[2] for a, b in zip(found, found[1:])] + [False]
        self.ended = list(accumulate((f[0] - on for f, on in zip(found, goes_on)), initial=0))
        self.chars = list(accumulate((f[1] for f in found), initial=0))
        self.units = self.ended[-1] + bool(data and not found[-1][3])

    def end_of(self, unit: int) -> tuple[int, int]:
        """Where the first ``unit`` units end, in bytes and in code points."""
        if unit == self.units:
            return len(self.data), self.chars[-1]
        if unit == 0:
            return 0, 0
        chunk = bisect_left(self.ended, unit) - 1
        start = self.edges[chunk]
        words = WORD.finditer(self.data, start, self.edges[chunk + 1])
        end = next(islice(words, unit - self.ended[chunk] - 1, None)).end()
        return end, self.chars[chunk] + len(self.data[start:end].decode())


def rearranged(data: bytes, places: list[int], doc: int | None, counts: ChunkCounts, seed: int, plain_share: int,
               suffix_first_share: int) -> tuple[bytes, int, str, int | None, int | None]:
    """The new text, the old one's units, the form, and the code points of prefix and middle.

    All choices follow from the seed and the document's id.
    """
    text = ChunkedText(data, places, counts)
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not data or form % 100 >= 100 - plain_share or any(mark in data for mark in MARKS):
        return data, text.units, "plain", None, None
    (a, chars), (b, more) = (text.end_of(cut) for cut in sorted((one % (text.units + 1), two % (text.units + 1))))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if order % 100 < suffix_first_share:
        return b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]), text.units, "spm", chars, more - chars
    return b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]), text.units, "psm", chars, more - chars


def fill_in_middle(docs: DataFrame, seed: int = 42, plain_share: int = 50, suffix_first_share: int = 80) -> DataFrame:
    """``docs`` with texts rearranged around a missing middle, which comes last.

    Of 100 texts, about ``plain_share`` stay as they are (form ``plain``).  Of 100 others, about
    ``suffix_first_share`` begin with the suffix (``spm``), the rest with the prefix (``psm``).  Each
    part follows its mark.  Columns ``n`` (units of the old text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) are added, or replaced where they exist.

    A null text counts as an empty one; empty texts and those that hold a mark stay plain.  Rows with
    one ``doc_id`` are cut by the same draws, and so are all rows without one.  An empty table stays empty.
    """
    new = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}
    out = docs.drop(*new).withColumns({c: F.lit(None).cast(kind) for c, kind in new.items()})
    names = out.columns

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for rows, data, bounds in text_blocks(batches):
            places = chosen_places(data)
            first = np.searchsorted(places, bounds[:-1] + WINDOW)
            last = np.searchsorted(places, bounds[1:])
            found = [rearranged(data[a:b].tobytes(), (places[i:j] - a).tolist(), doc, counts, seed, plain_share, suffix_first_share)
                     for doc, a, b, i, j in zip(rows.column("doc_id").to_pylist(), bounds, bounds[1:], first, last)]
            kinds = {"text": pa.string(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
            made = {c: pa.array(values, kind) for (c, kind), values in zip(kinds.items(), zip(*found))}
            yield pa.record_batch([made[c] if c in made else rows.column(c) for c in names], names)

    return out.mapInArrow(rearrange, out.schema)


def restored(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``."""
    part = F.split(text, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .when(form == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1))).otherwise(text))


def fill_in_middle_digest(spark, root: str) -> DataFrame:
    """Per document, where it was cut, and the SHA-256 of its new text and of the text restored from that."""
    done = fill_in_middle(documents(spark, root).select("doc_id", "text"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
