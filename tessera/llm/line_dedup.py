"""Line deduplication: drop lines that many documents share, but for one copy of each.

Lines are exploded to hashes of their normalised form, documents are counted per
hash, and texts are put together again from the lines that stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import documents, fresh, stored
from tessera.llm.text_arrays import SPACES


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space and with A-Z lowered.

    None if fewer than ``min_chars`` code points are left.
    """
    line = line.strip(SPACES)
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` documents hold.

    The document with the largest ``doc_id`` among a line's holders keeps it, with
    repeats.  Lines are compared without outer white space and with A-Z lowered;
    those under ``min_chars`` code points always stay.  Columns ``n_lines`` (before
    dropping) and ``n_dropped`` are added, or replaced where they exist.

    A null text is one empty line and becomes an empty text.  Each row counts as a
    document, so repeated rows count repeatedly; rows without a ``doc_id`` count and
    keep their lines.  An empty table stays empty.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(line, min_chars) for line in (text.as_py() or "").encode().split(b"\n")}
                own.discard(None)
                ids += [doc] * len(own)
                found += own
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "line"])

    held = stored(docs.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(keys, "doc_id long, line binary"), "line-keys")
    # Stored, so that the join below exchanges both sides and a frequent line's rows can be split.
    shared = stored(held.groupBy("line").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
                    .filter(F.col("holders") >= min_docs), "shared-lines")
    drops = fresh(docs, "drops")
    dropped = (held.join(shared, "line").filter("doc_id <> keeper")
               .groupBy("doc_id").agg(F.collect_list("line").alias(drops)))

    out = docs.drop("n_lines", "n_dropped").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})
    schema, names = out.schema, out.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, drop in zip(batch.column("text"), batch.column(drops)):
                lines = (text.as_py() or "").encode().split(b"\n")
                before.append(len(lines))
                if drop.is_valid:
                    drop = set(drop.as_py())
                    lines = [line for line in lines if line_key(line, min_chars) not in drop]
                gone.append(before[-1] - len(lines))
                texts.append(b"\n".join(lines).decode())
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(before, pa.int64()),
                   "n_dropped": pa.array(gone, pa.int64())}
            yield pa.record_batch([new[n] if n in new else batch.column(n) for n in names], names)

    dropped = dropped.withColumnRenamed("doc_id", fresh(docs, "holder"))
    return (out.join(dropped, F.col("doc_id") == dropped[dropped.columns[0]], "left").drop(dropped.columns[0])
            .mapInArrow(keep, schema))


def line_dedup_digest(spark, root: str) -> DataFrame:
    """Per document, its line counts and the SHA-256 of the text that line deduplication leaves."""
    return drop_shared_lines(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
