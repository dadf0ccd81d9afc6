"""Hashed term counts.

A term's slot is its 32-bit MurmurHash3 (x86 variant, seed 42) over the UTF-8
bytes, read as a signed integer and reduced by non-negative modulo.  That is
exactly what ``pyspark.ml.feature.HashingTF`` computes, on the JVM, so the
transformer is used directly.  (The SQL ``hash`` function is a different
MurmurHash3 variant for strings and gives other slots.)
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


def hashed_counts(df: DataFrame, terms_col: str, out_col: str, slots: int) -> DataFrame:
    """Add ``out_col``: an array of ``slots`` doubles counting ``terms_col``'s terms per slot."""
    tf = HashingTF(numFeatures=slots, inputCol=terms_col, outputCol=out_col + "__vec")
    out = tf.transform(df)
    return out.withColumn(out_col, vector_to_array(out_col + "__vec")).drop(out_col + "__vec")
