"""Substring deduplication by recompression: remove word windows seen in earlier documents.

In each round, neighbouring symbols that fall on opposite sides of a global division of
all symbols become one new symbol.  Sides and names are hashes of the symbols, so every
executor gives the same names without a shared dictionary, and equal word sequences get
equal symbols except next to their ends.  Two equal symbols never pair, so a run of one
word is parsed alike wherever it occurs.  The symbols inside a window choose its anchor;
shared ones reveal repeats, which are then verified window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import documents
from tessera.llm.repeats import Round, covered, repeated_windows
from tessera.llm.text_arrays import SubstringHasher, mix, text_blocks, words

LEVELS = 2
#: How far a symbol's name and start depend on the words before and after its first word.
BEFORE, AFTER = 2, 3


def named_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words by their 64-bit names are the units."""
    hasher = SubstringHasher(31)
    starts, ends, first = words(data, bounds)
    return hasher.spans(hasher.prefixes(data), starts, ends), first


def recompress(names: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """One round of pairing: where the new symbols start among the old, and their names."""
    side = mix(names ^ np.uint64(level)) >> np.uint64(63) == 0
    pair = np.zeros(len(names), bool)
    pair[:-1] = side[:-1] & ~side[1:]
    joined = names.copy()
    at = np.flatnonzero(pair)
    joined[at] = mix(names[at] * np.uint64(0x9E3779B97F4A7C15) + names[at + 1] + np.uint64(level))
    starts = np.ones(len(names), bool)
    starts[1:] = ~pair[:-1]
    return np.flatnonzero(starts), joined[starts]


def symbol_ranks(names: np.ndarray) -> np.ndarray:
    """A rank for each word that starts a symbol of the last level, from the symbol's name; the others come last."""
    places = np.arange(len(names))
    for level in range(1, LEVELS + 1):
        starts, names = recompress(names, level)
        places = places[starts]
    ranks = np.full(int(places[-1]) + 2 ** LEVELS if len(places) else 0, np.iinfo(np.uint64).max)
    ranks[places] = mix(names) >> np.uint64(1)
    return ranks


def remove_seen_windows(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per document, its text without words in any window of ``length`` words that a document with a smaller id holds.

    Columns: ``doc_id``, ``text`` (kept words joined by one space), ``n_words`` and
    ``n_removed``.  Windows are judged on the input, not on what is left.

    A null text has no words.  Repeated rows have one id, so none is earlier and they keep
    the same words.  Rows without a ``doc_id`` are neither earlier nor later than others.
    """
    if length < BEFORE + AFTER + 2 ** LEVELS:
        raise ValueError(f"length must be at least {BEFORE + AFTER + 2 ** LEVELS}")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rounds = [Round(length - BEFORE - AFTER, BEFORE), Round(1)]
    repeats = repeated_windows(texts.filter("doc_id is not null"), length, rounds, named_words, symbol_ranks, True, "word-repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            first = words(data, bounds)[2]
            texts, removed = [], []
            for i, (firsts, counts) in enumerate(zip(rows.column("firsts"), rows.column("counts"))):
                found = data[bounds[i]:bounds[i + 1]].tobytes().split()
                gone = 0
                if firsts.is_valid:
                    out = covered(firsts.values.to_numpy(), counts.values.to_numpy(), length, len(found))
                    gone = int(out.sum())
                    found = [found[k] for k in np.flatnonzero(~out)]
                texts.append(b" ".join(found).decode())
                removed.append(gone)
            yield pa.record_batch([rows.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(first).astype(np.int64)),
                                   pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return texts.join(repeats, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def seen_window_digest(spark, root: str) -> DataFrame:
    """Per document, the words lost to windows of earlier documents and the SHA-256 of the rest."""
    return remove_seen_windows(documents(spark, root)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
