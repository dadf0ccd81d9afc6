"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words, and each document an expected number of copies that
meets it.  The whole copies are certain.  For the fraction left, documents are ranked by random
odds divided by the odds of that fraction, and the first ones get one more copy, up to the size
that the source still lacks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import documents, fresh, stored

#: Ranks are counted in this many steps per source; only the step that the limit falls in is sorted.
STEPS = 1 << 12


def with_scale(df: DataFrame, within: list[str], amount: str, pull: str, total: str, most: float) -> DataFrame:
    """``df`` with ``scale``, the factor at which the amounts, each taken ``min(most, scale * pull)`` times, give ``total``.

    Rows of the largest pull reach ``most`` first, so the factor follows from running sums in that
    order.  It is null where all rows reach it, or have no amount.
    """
    group = Window.partitionBy(*within)
    order = group.orderBy(F.col(pull).desc())
    full = F.coalesce(F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col(amount) * F.col(pull)).over(order.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumns({"place": F.row_number().over(order), "scale": F.try_divide(F.col(total) - F.lit(most) * full, rest)})
    first = F.min(F.when(F.col("scale") * F.col(pull) <= most, F.struct("place", "scale"))).over(group)
    return df.withColumn("scale", first["scale"]).drop("place")


def sizes(docs: DataFrame) -> DataFrame:
    """Number and source of words per document: ``doc_id``, ``source``, ``size``; a null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [len(text.as_buffer().to_pybytes().split()) if text.is_valid else 0 for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), pa.array(words, pa.int64())], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sized: DataFrame, weights: Sequence[int], most: float) -> DataFrame:
    """Per source its number, ``source_size`` and ``target``.

    Sources in code-point order, null last, take the weights in turn and share the size of all
    documents by them; a target stops at ``most`` times its source's size and the others share the rest.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights))))
    found = found.withColumns({"number": number, "weight": weight.cast("double"), "total": F.sum("source_size").over(Window.partitionBy())})
    found = found.withColumn("pull", F.coalesce(F.try_divide(F.col("weight"), F.col("source_size")), F.lit(0.0)))
    target = F.least(F.lit(most) * F.col("source_size"), F.col("scale") * F.col("weight"))
    return with_scale(found, [], "source_size", "pull", "total", most).select("source", "number", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, length_pull: float = 0.05, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    Sizes are in words.  A source's copies come near its target (see ``source_targets``): they miss it by at
    most half of one document.  No document is taken more than ``most`` times.  Each doubling of a text's
    length adds ``length_pull`` to its share of copies, as longer texts hold more connected passages;
    with 0, all documents of a source are equally likely.

    Draws follow from the seed and ``doc_id``, so reruns agree.  Documents without words are never taken.
    A null source is a source of its own.  Repeated rows are documents of their own with equal draws.
    An empty table gives no rows.
    """
    length = F.floor(F.log2(F.col("size") + 1)).cast("int")
    sized = stored(sizes(docs), "mix-sizes")
    targets = stored(source_targets(sized, weights, most), "mix-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    # Documents of one source and length class share their expected number of copies.
    classes = sized.groupBy("source", length.alias("length")).agg(F.sum("size").alias("amount"))
    classes = classes.join(targets, same(classes, targets)).drop(classes["source"]).withColumn("pull", 1 + F.lit(length_pull) * F.col("length"))
    copies = F.when(F.col("amount") > 0, F.least(F.lit(float(most)), F.col("scale") * F.col("pull"))).otherwise(F.lit(0.0))
    classes = with_scale(classes, ["number"], "amount", "pull", "target", most).withColumn("expected", copies)
    certain = F.floor(F.col("expected") + 1e-9)
    classes = stored(classes.withColumns({"certain": certain, "chance": F.greatest(F.col("expected") - certain, F.lit(0.0))})
                     .withColumn("room", F.col("target") - F.sum(F.col("certain") * F.col("amount")).over(Window.partitionBy("number"))), "mix-classes")

    rated = sized.withColumn("length", length)
    rated = rated.join(classes, same(rated, classes) & (rated["length"] == classes["length"])).drop(classes["source"], classes["length"])
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(2**40)) + 0.5) / 2**40
    odds = lambda p: p / (1 - p)
    ratio = odds(draw) / odds(F.col("chance"))
    ranked = rated.withColumn("rank", F.when(F.col("chance") > 0, ratio / (1 + ratio))).withColumn("step", F.floor(F.col("rank") * STEPS))

    # The step in which each source's limit falls, and the words before it.
    steps = ranked.filter("step is not null").groupBy("number", "step", "room").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("number").orderBy("step")) - F.col("words")
    limits = steps.withColumn("before", before).filter("before + words > room").groupBy("number").agg(F.min(F.struct("step", "before")).alias("limit"))
    ranked = ranked.join(stored(limits, "mix-limits"), "number", "left")
    so_far = F.col("limit.before") + F.sum("size").over(Window.partitionBy("number").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    close = ranked.filter("step = limit.step").withColumn("more", so_far - F.col("size") / 2 <= F.col("room"))
    clear = ranked.filter("step is null or limit is null or step <> limit.step").withColumn(
        "more", F.coalesce(F.col("step") < F.col("limit.step"), F.col("step").isNotNull()))
    return clear.unionByName(close).select("doc_id", "source", "size", "source_size", "target",
                                           (F.col("certain") + F.col("more").cast("int")).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents that ``mix`` takes, each as often as it says; ``doc_id`` must be unique."""
    times = fresh(docs, "times")
    taken = mix.filter("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias(times))
    return docs.join(taken, "doc_id").select(*docs.columns)


def source_mix(spark, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by weights 5, 2 and 1 in turn."""
    return mix_sources(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
