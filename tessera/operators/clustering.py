"""k-means clustering and nearest-centre assignment.

Centres are model parameters (k points), so they are embedded in the
assignment expression as literals; the distance to each centre and the
minimum are computed on the JVM for every row, with no join.  Fits from many
starts go on side by side: each pass over the points serves all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Points compared with a set of centres at once; their distances fit a core's cache.
BLOCK = 4096
#: Candidates per wanted centre, from which the starts are drawn.
CANDIDATES = 4
#: A fit is done when no centre moves farther.
TOLERANCE = 1e-4


def nearest_sums(points: DataFrame, cols: Sequence[str], sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each set of centres, a row per centre about the points nearest to it.

    It holds their number, their summed squared distance and their summed
    coordinates.  The points are read once for all sets, and each task sends one
    row per centre.
    """
    names = ["n", "cost", *(f"sum{i}" for i in range(len(cols)))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(centres), len(names))) for centres in sets]
        for batch in batches:
            values = [column.to_numpy() for column in batch.columns]
            for at in range(0, len(batch), BLOCK):
                block = [v[at:at + BLOCK] for v in values]
                for own, centres in zip(sums, sets):
                    gaps = np.zeros((len(centres), len(block[0])))
                    for places, v in zip(centres.T, block):
                        gap = np.subtract.outer(places, v)
                        gaps += np.multiply(gap, gap, out=gap)
                    near = gaps.argmin(0)
                    for i, what in enumerate([None, gaps.min(0), *block]):
                        own[:, i] += np.bincount(near, what, len(centres))
        for number, own in enumerate(sums):
            yield pa.record_batch([pa.array(np.full(len(own), number)), pa.array(np.arange(len(own))), *map(pa.array, own.T.copy())],
                                  ["number", "centre", *names])

    schema = "number long, centre long, " + ", ".join(f"{name} double" for name in names)
    parts = points.select([F.col(c).cast("double") for c in cols]).mapInArrow(scan, schema)
    found = [np.zeros((len(centres), len(names))) for centres in sets]
    for number, centre, *row in parts.groupBy("number", "centre").agg(*(F.sum(name) for name in names)).collect():
        found[number][centre] = row
    return found


def means(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centre moved to the mean of its points; one without points stays."""
    return np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), centres)


def drawn_start(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int, rounds: int = 30) -> np.ndarray:
    """``k`` of the weighted candidates, drawn far from each other (k-means++) and moved to the means of those nearest."""
    rng = np.random.default_rng(seed)
    gaps, chance, chosen = np.full(len(candidates), np.inf), weights, []
    while len(chosen) < k and chance.any():
        chosen.append(rng.choice(len(candidates), p=chance / chance.sum()))
        gaps = np.minimum(gaps, ((candidates - candidates[chosen[-1]]) ** 2).sum(1))
        chance = gaps * weights
    centres = candidates[chosen]
    for _ in range(rounds):
        near = ((candidates[:, None] - centres) ** 2).sum(2).argmin(1)
        mass = np.bincount(near, weights, len(centres))
        sums = np.column_stack([np.bincount(near, weights * v, len(centres)) for v in candidates.T])
        centres = np.where(mass[:, None] > 0, sums / np.where(mass > 0, mass, 1)[:, None], centres)
    return centres


def fit_kmeans_each(
    points: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int],
    seed: int,
    max_iter: int = 100,
    restarts: int = 10,
) -> dict[int, list[tuple[float, ...]]]:
    """For each k in ``ks``, the centres of the best of ``restarts`` k-means fits on the numeric columns ``cols``.

    Lloyd's iterations converge to a local optimum that depends on the start.
    Each k is fitted from starts with seeds ``seed, seed + 1, ...`` and the fit
    with the least cost is kept, so the result is fixed by ``seed``.  One
    k-means|| search over all points finds candidates for all starts, and each
    iteration of all fits is one pass over the points; the caller should cache
    ``points``.  Fits that come to the same centres go on as one.
    """
    candidates = np.array(fit_kmeans(points, cols, CANDIDATES * max(ks), seed, max_iter=0).clusterCenters())
    weights = nearest_sums(points, cols, [candidates])[0][:, 0]

    def state(k: int, centres: np.ndarray) -> tuple[int, tuple[tuple[float, ...], ...]]:
        return k, tuple(sorted(map(tuple, centres.tolist())))

    going = dict.fromkeys(state(k, drawn_start(candidates, weights, k, seed + r)) for k in ks for r in range(max(1, restarts)))
    best: dict[int, tuple[float, tuple[tuple[float, ...], ...]]] = {}
    for left in reversed(range(max(1, max_iter))):
        fits = [(k, np.array(centres)) for k, centres in going]
        going = {}
        for (k, centres), sums in zip(fits, nearest_sums(points, cols, [c for _, c in fits])):
            moved = means(centres, sums)
            if left and ((moved - centres) ** 2).sum(1).max() > TOLERANCE ** 2:
                going[state(k, moved)] = None
            else:  # sums differ in their last digits from run to run
                done = float(f"{sums[:, 1].sum():.9e}"), state(k, moved)[1]
                best[k] = min(best.get(k, done), done)
        if not going:
            break
    return {k: list(centres) for k, (_, centres) in best.items()}


def fit_kmeans(points: DataFrame, cols: Sequence[str], k: int, seed: int, max_iter: int = 100) -> KMeansModel:
    """One seeded k-means fit on the numeric columns ``cols``."""
    vec = VectorAssembler(inputCols=list(cols), outputCol="__features").transform(points).select("__features")
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="__features").fit(vec)


def centres_of(model: KMeansModel) -> list[tuple[float, ...]]:
    """The centres of a fitted model as tuples of floats, in order of their coordinates (k points, bounded by k)."""
    return sorted(tuple(float(v) for v in c) for c in model.clusterCenters())


def nearest_centre(cols: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (distance_sq, cluster_id) of the nearest centre; ties go to the lower id."""
    cands = []
    for i, c in enumerate(centres):
        d = sum(((x.cast("double") - F.lit(float(v))) ** 2 for x, v in zip(cols, c)), F.lit(0.0))
        cands.append(F.struct(d.alias("distance_sq"), F.lit(i).alias("cluster_id")))
    return F.array_min(F.array(*cands))


def centres_frame(spark: SparkSession, centres: Sequence[Sequence[float]], names: Sequence[str]) -> DataFrame:
    """The k centres as a table (cluster_id plus one column per coordinate)."""
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType())]
                          + [T.StructField(n, T.DoubleType()) for n in names])
    return spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centres)], schema)
