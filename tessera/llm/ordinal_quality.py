"""Quality classifier: cumulative-link regression of ordered grades on hashed text.

One weight vector is shared by all grades and ordered thresholds cut its score into
grades, which gives an expected grade and the probability of reaching the top grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import documents, fresh
from tessera.llm.text_arrays import SPACES, SubstringHasher, lookup, mix, runs, text_blocks

SLOT_BITS = 20
#: Bytes of a longer word's beginnings, by which rare forms of one stem share what is learnt.
BEGINNINGS = (4, 6, 8)


def token_slots(data: np.ndarray, bounds: np.ndarray, hasher: SubstringHasher) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of each text, and the index of each text's first one.

    Features are letter runs (A-Z lowered) and their beginnings, runs of other marks, and
    coarse shares of repeated tokens and of capitals.
    """
    letters = lookup(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))[data]
    marks = ~letters & ~lookup(SPACES)[data]
    prefixes = hasher.prefixes(data)
    keys, n_tokens, stems = [], np.zeros(len(bounds) - 1, np.int64), []
    for inside in (letters, marks):
        starts, ends, first = runs(inside, bounds)
        slots = hasher.spans(prefixes, starts, ends) >> np.uint64(64 - SLOT_BITS)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        n_tokens += np.diff(first)
        keys.append(owner << SLOT_BITS | slots.astype(np.int64))
        for n in BEGINNINGS if inside is letters else ():
            longer = ends - starts > n
            slots = mix(hasher.spans(prefixes, starts[longer], starts[longer] + n) + np.uint64(n)) >> np.uint64(64 - SLOT_BITS)
            stems.append(np.unique(owner[longer] << SLOT_BITS | slots.astype(np.int64)))
    keys = np.unique(np.concatenate(keys))
    distinct = np.bincount(keys >> SLOT_BITS, minlength=len(n_tokens))
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data < 91))])
    share = np.diff(capitals[bounds]) / np.maximum(np.diff(bounds), 1)
    extra = [np.minimum(10 * distinct // np.maximum(n_tokens, 1), 10), 11 + np.minimum(10 * share, 10).astype(np.int64)]
    keys = np.unique(np.concatenate([keys, *stems, *(np.arange(len(n_tokens)) << SLOT_BITS | e for e in extra)]))
    return (keys & (1 << SLOT_BITS) - 1).astype(np.int32), np.searchsorted(keys >> SLOT_BITS, np.arange(len(bounds)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Weights of hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per text, the probability of lying above each threshold."""
        sums = np.concatenate([[0], np.cumsum(self.weights[slots], dtype=np.float64)])
        return sigmoid(np.diff(sums[first])[:, None] - self.thresholds)


TEXTS_PER_PART = 2000
#: Feature slots of some texts, and the index of each text's first one (with the number of slots at the end).
Part = tuple[np.ndarray, np.ndarray]


def fit_ordinal(parts: list[Part], grades: np.ndarray, n_grades: int, steps: int = 150, rate: float = 0.05,
                penalty: float = 1e-3, min_texts: int = 3) -> OrdinalModel:
    """Maximise the penalised cumulative-link likelihood by full-batch gradient steps.

    ``parts`` hold all texts in the order of ``grades``; each step goes through them one by one, so
    working memory follows the largest part.  The list is used up.  Features in fewer than ``min_texts`` texts get no weight;
    the bound does not grow with the number of texts, so words of rare languages count in any corpus.
    Thresholds stay ordered: the first is free and the gaps are exponentials.
    """
    size, n = 1 << SLOT_BITS, max(len(grades), 1)
    times = np.zeros(size, np.int64)
    for slots, _ in parts:
        times += np.bincount(slots, minlength=size)
    used = np.flatnonzero(times >= min_texts)
    place = np.full(size, len(used), np.int32)  # rare features share a last place, whose weight stays 0
    place[used] = np.arange(len(used), dtype=np.int32)
    size = len(used)
    for i, (slots, first) in enumerate(parts):
        parts[i] = place[slots], first
    theta = np.concatenate([np.zeros(size), [-1.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gaps = np.exp(theta[size + 1:])
        cuts = theta[size] + np.concatenate([[0], np.cumsum(gaps)])
        weights = np.append(theta[:size], 0.0)
        pull, d_cut, done = np.zeros(size + 1), np.zeros(n_grades + 1), 0
        for slots, first in parts:
            own = grades[done:done + len(first) - 1]
            done += len(own)
            sums = np.concatenate([[0], np.cumsum(weights[slots])])
            score = np.diff(sums[first])
            up = np.concatenate([np.ones((len(own), 1)), sigmoid(score[:, None] - cuts), np.zeros((len(own), 1))], 1)
            rows = np.arange(len(own))
            low, high = up[rows, own], up[rows, own + 1]  # P(grade >= own), P(grade > own)
            chance = np.maximum(low - high, 1e-9)
            d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
            np.add.at(d_cut, own, d_low / n)
            np.add.at(d_cut, own + 1, -d_high / n)
            pull += np.bincount(slots, np.repeat((d_high - d_low) / n, np.diff(first)), size + 1)
        tails = np.cumsum(d_cut[-2:0:-1])[::-1]
        gradient = np.concatenate([pull[:size] + penalty * theta[:size], tails[:1], tails[1:] * gaps])
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(theta[size + 1:])
    return OrdinalModel(np.append(theta[:size], 0.0).astype(np.float32)[place], theta[size] + np.concatenate([[0], np.cumsum(gaps)]))


def train(docs: DataFrame, grades: DataFrame, n_grades: int, max_rows: int = 20_000) -> OrdinalModel:
    """Fit on at most ``max_rows`` graded documents, chosen by a hash of their ids.

    ``grades`` holds ``doc_id`` and ``grade`` from 0, the worst, to ``n_grades - 1``.
    The bound keeps the training set small whatever the size of the corpus; only
    feature slots of the chosen texts leave the executors, and stay in the form in which they arrive.

    Null texts count as empty ones, documents without a grade in range are not used, and
    repeated documents count repeatedly.  Without any, every document gets the same grades.
    """
    chosen = (grades.filter(F.col("grade").between(0, n_grades - 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher(3, fold_case=True)
        for rows, data, bounds in text_blocks(batches):
            slots, first = token_slots(data, bounds, hasher)
            lists = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [
                None, pa.py_buffer(first.astype(np.int64) * 4), pa.py_buffer(slots)])
            yield pa.record_batch([rows.column(1), lists.cast(pa.binary())], ["grade", "slots"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
            .mapInArrow(featurise, "grade int, slots binary").toArrow())
    graded = rows.column(0).to_numpy().astype(np.int64)
    parts: list[Part] = []
    lists = [slots for batch in rows.to_batches() for slots in batch.column(1)]
    del rows
    while lists:
        own = [np.frombuffer(slots.as_buffer(), np.int32) for slots in lists[-TEXTS_PER_PART:]]
        del lists[-TEXTS_PER_PART:]
        parts.append((np.concatenate(own), np.cumsum([0, *map(len, own)])))
    return fit_ordinal(parts[::-1], graded, n_grades)


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_chance``, the probability of the top grade.

    A null text is scored as an empty one; existing columns of these names are replaced.
    An empty table stays empty.
    """
    out = docs.drop("expected_grade", "top_chance").withColumns({"expected_grade": F.lit(0.0), "top_chance": F.lit(0.0)})
    names = out.columns
    # Plain arrays, as a broadcast object's class would have to be installed on the executors.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = SubstringHasher(3, fold_case=True), OrdinalModel(*shared.value)
        for rows, data, bounds in text_blocks(batches):
            above = known.above(*token_slots(data, bounds, hasher))
            new = {"expected_grade": pa.array(above.sum(1)), "top_chance": pa.array(above[:, -1])}
            yield pa.record_batch([new[n] if n in new else rows.column(n) for n in names], names)

    return out.mapInArrow(grade, out.schema)


def grade_labels(labels: DataFrame) -> DataFrame:
    """Ordered grades from quality and toxicity marks: toxic 0, poor 1, good 2."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def quality_scores(spark, root: str) -> DataFrame:
    """Expected grade, probability of the top grade and verdict of every document."""
    docs = documents(spark, root)
    model = train(docs, grade_labels(spark.read.parquet(f"{root}/labels.parquet")), 3)
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", "top_chance", (F.col("top_chance") >= 0.5).alias("kept"))
