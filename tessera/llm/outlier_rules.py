"""Quality rules with robust multivariate outliers: minimum-covariance-determinant estimates.

Every text gets a vector of transformed statistics.  Per language and source, the
centre and covariance of the most central three quarters of the texts are found by
concentration steps, each one pass over all vectors with sums per group and distance
bin, so that a group of any size needs no task of its own.  Texts too far from their
group's centre, by Mahalanobis distance, are rejected.  Groups too small for an estimate
are judged by that of all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import documents, stored
from tessera.llm.text_arrays import SPACES, SubstringHasher, lookup, mix, text_blocks, words

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
#: Transformed statistics, and the spread below which a difference means nothing.
FEATURES = {"log_words": 0.5, "log_word_chars": 0.1, "symbol_share": 0.1, "dup_line_share": 0.15, "repeat_share": 0.15}
CENTRAL = 0.75
BINS = 16
#: Parts over which the rows of each group are dealt, so that many tasks share a large one.
PARTS = 64
#: Texts that an estimate needs, and the group of all texts, which judges those of smaller groups.
MIN_TEXTS = 20
EVERYTHING = "all"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, repeated-line and repeated-window counts of every whole text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher(11)
        symbol = lookup(SYMBOLS)
        for rows, data, bounds in text_blocks(batches):
            starts, ends, first = words(data, bounds)
            n = np.diff(first)

            def total(flags: np.ndarray) -> np.ndarray:
                sums = np.zeros(len(flags) + 1, np.int64)
                np.cumsum(flags, out=sums[1:])
                return np.diff(sums[bounds])

            chars = total((data & 0xC0) != 0x80) - total(lookup(SPACES)[data])
            lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip(SPACES)]
                     for a, b in zip(bounds, bounds[1:])]
            names = hasher.spans(hasher.prefixes(data), starts, ends)
            repeated = np.zeros(len(names) + 4, bool)
            if len(names) >= 5:
                owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
                window = np.zeros(len(names) - 4, np.uint64)
                for k in range(5):
                    window = mix(window + names[k:len(names) - 4 + k])
                inside = np.flatnonzero(owner[:-4] == owner[4:])
                window = mix(window[inside] ^ mix(owner[inside] + np.uint64(1)))
                order = np.argsort(window)
                same = window[order[1:]] == window[order[:-1]]
                twice = inside[np.union1d(order[1:][same], order[:-1][same])]
                for k in range(5):
                    repeated[twice + k] = True
            sums = np.concatenate([[0], np.cumsum(repeated[:len(names)])])
            yield pa.record_batch(
                [rows.column(0), rows.column(1), rows.column(2), *map(pa.array, (
                    n.astype(np.int64), chars, total(symbol[data]), np.array([len(x) - len(set(x)) for x in lines], np.int64),
                    np.diff(sums[first]).astype(np.int64)))], ["doc_id", "lang", "source", *STATS])

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATS))


def features() -> list[Column]:
    """The transformed statistics, in the order of ``FEATURES``."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(n), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
            F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
            F.sqrt(F.col("n_dup_lines") / n), F.sqrt(F.col("n_repeat_words") / n)]


def chi_square(p: float, degrees: int) -> float:
    """The chi-square quantile by the Wilson-Hilferty approximation."""
    c = 2 / (9 * degrees)
    return degrees * (1 - c + NormalDist().inv_cdf(p) * math.sqrt(c)) ** 3


def distance(n: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    gap = [F.col("x")[i] - F.col("center")[i] for i in range(n)]
    return sum(gap[i] * gap[j] * F.col("precision")[i * n + j] for i in range(n) for j in range(n))


def distance_bin(d: Column) -> Column:
    """Distances on a logarithmic grid of 16 bins for each factor of two."""
    return F.floor(BINS * F.log2(F.greatest(d, F.lit(1e-6)))).cast("int")


def robust_start(vectors: DataFrame) -> DataFrame:
    """Per group, the median and quartile spread of each feature, as a first estimate."""
    n = len(FEATURES)
    counts = (vectors.select("group", F.posexplode("x").alias("i", "v"))
              .groupBy("group", "i", F.floor(F.col("v") * 64).alias("bin")).count())
    below = Window.partitionBy("group", "i").orderBy("bin")
    share = F.sum("count").over(below) / F.sum("count").over(Window.partitionBy("group", "i"))
    at = lambda q: (F.min(F.when(F.col("share") >= q, F.col("bin"))) + 0.5) / 64
    spread = counts.withColumn("share", share).groupBy("group", "i").agg(
        at(0.5).alias("mid"), ((at(0.75) - at(0.25)) / 1.349).alias("sd"))
    floors = F.array(*map(F.lit, FEATURES.values()))
    rows = spread.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("i", "mid", F.greatest("sd", floors[F.col("i")]).alias("sd")))).alias("r"))
    diagonal = F.array(*[1 / F.col("r")[i]["sd"] ** 2 if i == j else F.lit(0.0) for i in range(n) for j in range(n)])
    return rows.select("group", F.col("r.mid").alias("center"), diagonal.alias("precision"))


def with_estimate(vectors: DataFrame, state: DataFrame) -> DataFrame:
    """Vectors beside their group's estimate, each group dealt over its parts."""
    return vectors.join(state.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["group", "part"])


def concentrate(vectors: DataFrame, state: DataFrame) -> DataFrame:
    """One concentration step: the estimate over the most central share under ``state``."""
    n = len(FEATURES)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    x = F.col("x")
    sums = (with_estimate(vectors, state).groupBy("group", distance_bin(distance(n)).alias("bin"))
            .agg(F.count("*").alias("n"), F.array(*[F.sum(x[i]) for i in range(n)]).alias("s"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("ss")))
    floor = np.diag(np.square(list(FEATURES.values())))

    def estimate(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        seen = bins["n"].cumsum().to_numpy()
        bins = bins[:int(np.searchsorted(seen, CENTRAL * seen[-1])) + 1]
        total = bins["n"].sum()
        mean = np.stack(bins["s"]).sum(0) / total
        square = np.zeros((n, n))
        for (i, j), v in zip(pairs, np.stack(bins["ss"]).sum(0) / total):
            square[i, j] = square[j, i] = v
        precision = np.linalg.inv(square - np.outer(mean, mean) + floor)
        return pd.DataFrame({"group": bins["group"].iloc[:1], "center": [mean], "precision": [precision.ravel()]})

    return sums.groupBy("group").applyInPandas(estimate, "group string, center array<double>, precision array<double>")


def reject_outliers(docs: DataFrame, tail: float = 1e-6, steps: int = 6, min_group: int = 200) -> DataFrame:
    """Statistics of every document with verdicts ``base_failed`` and ``kept``.

    The base rule fails texts under 10 words and those with more than 20 % of their
    words in five-word windows that occur again.  The others are compared with their
    language and source; sources with fewer than ``min_group`` such texts in a
    language are taken together, and a group that stays under 20 texts is compared with
    all languages together.  Only where the whole table has fewer is there nothing to
    compare with, and all are kept.  ``tail`` is the share of a normal population that
    would be rejected.

    A null text has no words and fails.  Null languages and sources are values of
    their own.  Repeated rows are judged alike.  An empty table stays empty.
    """
    stats = stored(text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))), "text-statistics")
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("null"))
    own = F.concat_ws("\n", name(F.col("lang")), name(F.col("source")))
    passed = F.count_if(~F.col("base_failed"))
    sizes = (stats.groupBy(own.alias("own"), name(F.col("lang")).alias("language")).agg(passed.alias("size"))
             .select("own", "size", F.when(F.col("size") >= min_group, F.col("own")).otherwise(F.col("language")).alias("group")))
    large = sizes.groupBy("group").agg(F.sum("size").alias("total")).filter(F.col("total") >= MIN_TEXTS)
    groups = sizes.join(large, "group", "left").select("own", F.when(F.col("total").isNull(), EVERYTHING).otherwise(F.col("group")).alias("group"))
    vectors = stats.withColumns({"own": own, "x": F.array(*features())}).join(groups, "own").drop("own")
    part = F.pmod(F.xxhash64("doc_id", "x"), F.lit(PARTS)).cast("int")
    every = F.explode(F.array_distinct(F.array(F.col("group"), F.lit(EVERYTHING))))
    fit = stored(vectors.filter("not base_failed").select(every.alias("group"), part.alias("part"), "x"), "outlier-vectors")
    state = robust_start(fit)
    for _ in range(steps):
        state = concentrate(fit, state)
    state = stored(state, "group-estimates")
    n = len(FEATURES)
    counts = with_estimate(fit, state).groupBy("group", distance_bin(distance(n)).alias("bin")).count()
    size = F.sum("count").over(Window.partitionBy("group"))
    limits = (counts.withColumns({"share": F.sum("count").over(Window.partitionBy("group").orderBy("bin")) / size, "size": size})
              .filter(F.col("share") >= CENTRAL).groupBy("group")
              .agg((F.pow(F.lit(2.0), (F.min("bin") + 1) / BINS) * (chi_square(1 - tail, n) / chi_square(CENTRAL, n))).alias("limit"),
                   F.first("size").alias("members")))
    # A group tighter than the smallest meaningful spread is judged by that spread.
    limit = F.greatest(F.col("limit"), F.lit(chi_square(1 - tail, n)))
    # Stored, so that the join below meets a small table and can split the rows of large groups.
    bounds = stored(state.join(limits, "group"), "group-limits")
    judged = vectors.join(bounds, "group", "left")
    inside = F.coalesce((F.col("members") < MIN_TEXTS) | (distance(n) <= limit), F.lit(True))
    return judged.select("doc_id", *STATS, "base_failed", (~F.col("base_failed") & inside).alias("kept"),
                         distance(n).alias("distance"), "lang", "source")


def outlier_verdicts(spark, root: str) -> DataFrame:
    """Rule statistics and verdicts of every document."""
    return reject_outliers(documents(spark, root))
