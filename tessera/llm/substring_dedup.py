"""Repeated byte strings: remove every stretch of text that occurs elsewhere in the corpus.

Merged Burrows-Wheeler transforms tell where phrases recur in the same order; the windows
around those places are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import documents
from tessera.llm.repeats import Round, covered, repeated_windows
from tessera.llm.text_arrays import GRAM, gram_ranks
from tessera.llm.transforms import repeated_passages


def whole_bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes are the units."""
    return data, bounds


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document, its UTF-8 bytes without those in any ``length``-byte string that starts at another place too.

    Columns: ``doc_id``, ``kept`` (binary: a cut may fall within a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of separate stretches removed.  Matches stay
    within a document; other places may lie in the same document and may overlap.

    A null text has no bytes.  Repeated rows are copies of each other, so they lose all
    strings of that length.  Rows without a ``doc_id`` count as other places and stay whole.
    """
    if length <= 2 * GRAM:
        raise ValueError(f"length must exceed {2 * GRAM}")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    reach = min(128, length - GRAM)
    rounds = [Round(r) for r in (reach, 16) if r + GRAM <= length] + [Round(1)]
    # A row without an id takes a negative one from its text while places are compared.
    named = texts.withColumn("doc_id", F.coalesce("doc_id", F.least(F.xxhash64("text"), F.bitwise_not(F.xxhash64("text")))))
    repeats = repeated_windows(named, length, rounds, whole_bytes, gram_ranks, False, "byte-repeats", repeated_passages(named, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, firsts, counts in zip(batch.column("text"), batch.column("firsts"), batch.column("counts")):
                data = (text.as_py() or "").encode()
                size, removed, spans = len(data), 0, 0
                if firsts.is_valid:
                    gone = covered(firsts.values.to_numpy(), counts.values.to_numpy(), length, size)
                    removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if size else 0
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((data, size, removed, spans))
            kept, *numbers = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(repeats, "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def byte_repeat_digest(spark, root: str) -> DataFrame:
    """Per document, the bytes lost to repeats of 400 bytes, the SHA-256 of the rest, and the rest as text.

    Where a cut falls within a character, ``text`` has U+FFFD for what is left of it; the hash is of the bytes themselves.
    """
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
