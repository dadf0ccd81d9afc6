"""Packing by cutting stock: documents' tokens into fixed-length sequences with little padding.

Documents are cut into whole sequences and at most two shorter pieces.  A linear program
over the histogram of piece lengths, solved by column generation with a knapsack as
pricing step, says how often each pattern of lengths is used; documents ranked within
their length then take the patterns' places, without any global sort.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import documents, stored

#: How byte-level tokens split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space in a longer white space run, where text can't be cut without changing its tokens.
UNSAFE = re.compile(r"\s (?=\s|\Z)")
#: The vocabulary's one special token, which is a single id wherever a text holds its string.
SPECIAL = {"<|endoftext|>": 50256}
#: Piece lengths above this are multiples of it, which keeps the linear program small.
GRID = 16


class ByteTokenizer:
    """Token ids as little-endian 32-bit bytes, with a bounded memory of words seen."""

    def __init__(self, ranks: bytes, remember: int = 200_000):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)
        self.seen: dict[str, bytes] = {}
        self.remember = remember

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text.  No token crosses from a word into the space after it, so words are encoded one by one."""
        if any(token in text for token in SPECIAL):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if UNSAFE.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        seen, out = self.seen, [self._ids(first)]
        if len(seen) > self.remember:
            seen.clear()
        for word in rest:
            ids = seen.get(word)
            if ids is None:
                ids = self._ids(" " + word)
                if len(word) < 40:
                    seen[word] = ids
            out.append(ids)
        return b"".join(out)


def piece_lengths(tokens: int, size: int) -> list[int]:
    """Whole sequences, then the largest multiple of the grid, then the rest."""
    whole, rest = divmod(tokens, size)
    return [size] * whole + [n for n in (rest - rest % GRID, rest % GRID) if n]


def best_pattern(lengths: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """The pattern of lengths within ``size`` whose prices add up to most: an unbounded knapsack."""
    value, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        n = int(np.searchsorted(lengths, room, "right"))
        value[room] = value[room - 1]
        if n:
            gains = value[room - lengths[:n]] + prices[:n]
            best = int(gains.argmax())
            if gains[best] > value[room] + 1e-12:
                value[room], choice[room] = gains[best], best
    pattern, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
    return pattern


def solve_patterns(lengths: np.ndarray, counts: np.ndarray, size: int, rounds: int = 2000) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern of lengths so that every counted piece has one place.

    The linear program's optimum is rounded down, and the few pieces left over are
    placed first-fit by falling length.
    """
    basis = np.diag(size // lengths).astype(float)
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        pattern = best_pattern(lengths, prices, size)
        if prices @ pattern <= 1 + 1e-9:
            break
        use, entering = np.linalg.solve(basis, np.stack([counts, pattern], 1)).T
        ratios = np.where(entering > 1e-9, np.maximum(use, 0) / np.where(entering > 1e-9, entering, 1), np.inf)
        basis[:, int(ratios.argmin())] = pattern
    left, plan = counts.copy(), []
    for pattern, times in zip(basis.T.astype(np.int64), np.linalg.solve(basis, counts)):
        held = pattern > 0
        times = min(int(times + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            plan.append((times, pattern))
            left -= times * pattern
    bins: list[list] = []
    for i in np.argsort(-lengths):
        for _ in range(left[i]):
            room = next((b for b in bins if b[0] >= lengths[i]), None)
            if room is None:
                bins.append(room := [size, np.zeros(len(lengths), np.int64)])
            room[0] -= lengths[i]
            room[1][i] += 1
    return plan + [(1, pattern) for _, pattern in bins]


def cut(docs: DataFrame, ranks: bytes, size: int) -> DataFrame:
    """Tokenised documents, each ended by id 0, as pieces with their checksums."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + bytes(4)
                start = 0
                for n in piece_lengths(len(ids) // 4, size):
                    rows.append((doc, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), len(ids) // 4))
                    start += n
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenise, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"))


def pack(docs: DataFrame, ranks_file: str | None = None, size: int = 1024) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` in that sequence.

    ``ranks_file`` holds the byte-level vocabulary as ranks (by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names); the string
    ``<|endoftext|>`` is its one id, 50256.  Each token lies in exactly one piece, pieces
    fill a sequence from 0 without gaps, and sequences that stay short are to be padded.

    A null or empty text is its end token alone.  Repeated rows are packed each.  An
    empty table gives no pieces.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        pieces = stored(cut(docs, f.read(), size), "token-pieces")
    histogram = Counter({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()})  # at most size / 16 + 16 rows
    lengths = np.array(sorted(histogram), np.int64)
    plan = solve_patterns(lengths, np.array([histogram[n] for n in lengths], np.int64), size) if len(lengths) else []
    times = np.array([t for t, _ in plan], np.int64)
    patterns = np.array([p for _, p in plan], np.int64).reshape(len(plan), len(lengths))
    ranks_end = np.cumsum(times[:, None] * patterns, 0)
    first_sequence = np.cumsum(times) - times
    offsets = np.cumsum(patterns * lengths, 1) - patterns * lengths

    # Ranks within a length: counted in salted groups, which start where the groups before them end.
    salts = 1 + sum(histogram.values()) // 500_000
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    groups = salted.groupBy("length", "salt").count()
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rank_from"))
    ranked = (salted.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start")))
              .join(groups, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("rank_from") - 1)
              .drop("salt", "rank_from"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            kind = np.searchsorted(lengths, length)
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for k in np.unique(kind):
                rows = np.flatnonzero(kind == k)
                p = np.searchsorted(ranks_end[:, k], rank[rows], "right")
                per = patterns[p, k]
                inside = rank[rows] - (ranks_end[p, k] - times[p] * per)
                sequence[rows] = first_sequence[p] + inside // per
                offset[rows] = offsets[p, k] + inside % per * lengths[k]
            yield pa.record_batch([*map(batch.column, names), pa.array(sequence), pa.array(offset)],
                                  [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, pieces.select(*names, F.lit(0).cast("long").alias("sequence_id"),
                                                  F.lit(0).cast("long").alias("offset")).schema)


def packed_pieces(spark, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(documents(spark, root))
