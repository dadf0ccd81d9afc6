"""Stored summaries that a stream keeps up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_sums(stream: DataFrame, keys: Sequence[str], sums: dict[str, str], folder: str) -> None:
    """Sum up the distinct rows of ``stream`` per ``keys`` in ``folder`` until all available rows are read.

    ``sums`` maps each stored column to the SQL expression whose values it adds up.
    Rows equal in all columns count once, however far apart they arrive.  The rows seen so far are
    keyed state, dealt over the shuffle partitions, so a batch costs what its own rows cost.
    Each batch stores its own sums under its number; a batch that is repeated after a failure
    replaces what it had stored.  ``folder`` must be new; ``stored_sums`` reads it at any time.
    """
    def add(batch: DataFrame, number: int) -> None:
        added = batch.groupBy(*keys).agg(*[F.sum(F.expr(value)).alias(name) for name, value in sums.items()])
        added.write.mode("overwrite").parquet(f"{folder}/sums/batch={number}")

    query = (stream.dropDuplicates().writeStream.foreachBatch(add).outputMode("append")
             .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
    query.awaitTermination()


def stored_sums(stored: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The current sums per key: those of all stored batches together."""
    return stored.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names])
